"""Properties of the Type 2 load over random snapshot sequences."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

DDL = ("customer_id bigint, first_name string, last_name string, email string, "
       "signup_date date, country string, state string, city string, age bigint, gender string")
CITIES = ["Austin", "Springfield", "Québec", None]

snapshots = st.lists(
    st.dictionaries(st.integers(1, 8), st.sampled_from(CITIES), max_size=8),
    min_size=1, max_size=3)


def rows(snapshot):
    return [(cid, "A", "B", None, None, "X", "Y", city, 40, "F")
            for cid, city in sorted(snapshot.items())]


# Made-up rows for the test: few keys so they repeat, with NULLs and mixed case.
dedup_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from([None, 1, 2]),
                                st.sampled_from([None, "a", "B", "ä", "b"])),
                      min_size=1, max_size=15)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dedup_rows)
def test_dedup_matches_brute_force(spark, rows):
    from storefront.operators.cleanse import dedup_latest
    df = spark.createDataFrame(rows, "k bigint, a bigint, b string") \
              .withColumn("_loaded_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in dedup_latest(df, "k", ["a", "b"])
                 .select("k", "a", "b").collect())

    def order(row):
        _, a, b = row
        return (a is None, a or 0, b is None, b or "")

    expected = sorted(min((r for r in rows if r[0] == k), key=order)
                      for k in {r[0] for r in rows})
    assert got == expected


words = st.text(alphabet=st.sampled_from(list("abcxyzÅåÉéñßöZ -'.(")), max_size=14)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(words, min_size=1, max_size=6))
def test_title_case_matches_word_rule(spark, texts):
    import re

    from storefront.functions.text import title_case

    def expected(s):
        s = s.strip(" ")
        parts = re.findall(r"[\s!-&(-/:-@\[-`{-~]+|[^\s!-&(-/:-@\[-`{-~]+", s)
        return "".join(p[:1].upper() + p[1:].lower() if p[:1] != "ß" else "Ss" + p[1:].lower()
                       for p in parts)

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [expected(t) for t in texts]
