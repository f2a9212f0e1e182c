"""Cleansing rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storefront.config import RunContext
from storefront.functions.text import title_case, trim_spaces
from storefront.operators import cleanse
from storefront.operators.cleanse import (dedup_latest, dedup_stored, floor_at_zero, row_changes,
                                          split_repeated)
from storefront.plans import silver
from storefront.sources.bronze import bronze_stamp
from storefront.sources.tables import BY_SOURCE

RUN = RunContext("t1", dt.datetime(2026, 2, 1))


def bronze(spark, table, rows):
    return bronze_stamp(spark.createDataFrame(rows, BY_SOURCE[table].schema), RUN)


def test_title_case_breaks_on_punctuation_but_not_apostrophe(spark):
    rows = [("  mary-jane o'neil ",), ("ÅSA",), ("zoë\tnúñez",), ("(abc)def",), (None,), ("",)]
    out = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(title_case("s")).collect()]
    assert out == ["Mary-Jane O'neil", "Åsa", "Zoë\tNúñez", "(Abc)Def", None, ""]


def test_trim_strips_spaces_only(spark):
    out = spark.createDataFrame([(" \nhi \t ",)], "s string").select(trim_spaces("s")).first()[0]
    assert out == "\nhi \t"


def test_floor_at_zero_keeps_null(spark):
    rows = [(Decimal("-5.00"),), (Decimal("0.00"),), (None,), (Decimal("3.25"),)]
    out = [r[0] for r in spark.createDataFrame(rows, "x decimal(10,2)")
           .select(floor_at_zero("x").cast("decimal(10,2)")).collect()]
    assert out == [Decimal("0.00"), Decimal("0.00"), None, Decimal("3.25")]


def test_dedup_tie_goes_to_first_row_by_columns_nulls_last(spark):
    rows = [(1, None, "b"), (1, 5, "z"), (1, 5, "a"), (2, None, None), (2, None, "x")]
    df = spark.createDataFrame(rows, "k bigint, a bigint, b string") \
              .withColumn("_loaded_at", F.lit(dt.datetime(2026, 1, 1)))
    out = sorted(tuple(r) for r in dedup_latest(df, "k", ["a", "b"])
                 .select("k", "a", "b").collect())
    assert out == [(1, 5, "a"), (2, None, "x")]


def test_dedup_prefers_latest_load(spark):
    rows = [(1, "old", dt.datetime(2026, 1, 1)), (1, "new", dt.datetime(2026, 1, 2))]
    df = spark.createDataFrame(rows, "k bigint, v string, _loaded_at timestamp_ntz")
    assert dedup_latest(df, "k", ["v"]).first()["v"] == "new"


def test_orders_filter_before_dedup(spark):
    ts = dt.datetime(2024, 5, 1)
    rows = [(7, 1, ts, "x", Decimal("10.00"), "paypal", None, None),
            (7, 1, ts, "x", Decimal("-1.00"), "paypal", None, None)]
    out = silver.silver_orders(bronze(spark, "shop_orders", rows), RUN).collect()
    assert [r["total_amount"] for r in out] == [Decimal("10.00")]


def test_reviews_rating_rules(spark):
    ts = dt.datetime(2024, 5, 1)
    rows = [(i, 1, 1, 1, rating, " ok\n ", ts) for i, rating in enumerate([None, 0, 3, 7])]
    out = silver.silver_reviews(bronze(spark, "reviews", rows), RUN).orderBy("review_id")
    assert [(r["review_id"], r["rating"], r["review_text"]) for r in out.collect()] == [
        (1, None, "ok\n"), (2, 3, "ok\n"), (3, None, "ok\n")]


def test_shipments_rules(spark):
    t = dt.datetime(2024, 5, 1, 23, 0)
    rows = [(1, 9, None, t, "Delivered", Decimal("-5.00"), "fast co"),
            (2, 9, None, None, " shipped ", None, "fast co"),
            (3, 9, t, t + dt.timedelta(hours=2), "delivered", Decimal("0.00"), "x-y post")]
    out = {r["shipment_id"]: r for r in
           silver.silver_shipments(bronze(spark, "shipments", rows), RUN).collect()}
    assert set(out) == {2, 3}
    assert out[2]["days_to_deliver"] is None and out[2]["shipping_status"] == "SHIPPED"
    assert out[3]["days_to_deliver"] == 1 and out[3]["carrier"] == "X-Y Post"


def test_session_seconds_count_boundaries(spark):
    start = dt.datetime(2024, 1, 1, 0, 0, 0, 900000)
    rows = [(1, None, start, start + dt.timedelta(microseconds=200000), "Google ", "cpc",
             None, "mobile"),
            (2, None, start, start - dt.timedelta(seconds=1), "x", "y", None, "z"),
            (3, None, start, None, None, None, None, None)]
    out = {r["session_id"]: r for r in
           silver.silver_web_sessions(bronze(spark, "web_sessions", rows), RUN).collect()}
    assert set(out) == {1, 3}
    assert out[1]["session_duration_sec"] == 1 and out[1]["source"] == "google"
    assert out[3]["session_duration_sec"] is None


def test_order_item_totals(spark):
    rows = [(1, 1, 1, 2, Decimal("10.00"), Decimal("1.00"), Decimal("0.50")),
            (2, 1, 1, 3, Decimal("1.00"), None, None),
            (3, 1, 1, 0, Decimal("1.00"), None, None)]
    out = {r["order_item_id"]: r for r in
           silver.silver_order_items(bronze(spark, "order_items", rows), RUN).collect()}
    assert set(out) == {1, 2}
    assert out[1]["line_total"] == Decimal("19.50")
    assert (out[2]["discount"], out[2]["tax"]) == (Decimal("0.00"), Decimal("0.00"))


def test_customer_age_and_case(spark):
    # Made-up customers for the test.
    rows = [(i, "ann", "o'keefe", " ANN@X.COM ", None, "usa", "texas", "  springfield ", age,
             " f") for i, age in enumerate([12, 13, 120, 121, None])]
    out = silver.silver_customers(bronze(spark, "customers", rows), RUN).orderBy("customer_id")
    got = [(r["age"], r["email"], r["city"], r["gender"], r["last_name"]) for r in out.collect()]
    assert [g[0] for g in got] == [None, 13, 120, None, None]
    assert got[0][1:] == ("ann@x.com", "Springfield", "F", "O'keefe")


def test_results_ignore_the_session_time_zone(spark):
    """Wall-clock values stay put under a zone with daylight saving."""
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start = dt.datetime(2024, 3, 10, 1, 30, 0, 900000)
        rows = [(1, None, start, dt.datetime(2024, 3, 10, 3, 30, 1, 100000), "a", "b", None,
                 "c")]
        out = silver.silver_web_sessions(bronze(spark, "web_sessions", rows), RUN).first()
        assert out["session_duration_sec"] == 7201
        assert out["_processed_at"] == RUN.as_of and out["_loaded_at"] == RUN.as_of
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_session_seconds_ignore_daylight_saving(spark):
    from storefront.plans.silver import session_seconds
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # The clocks of this zone go forward at two on that night.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:50:00.9' AS a, "
                        "TIMESTAMP_NTZ'2024-03-10 02:10:00.1' AS b").select(
                            session_seconds("a", "b")).first()
        assert row[0] == 1200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dedup_of_a_stored_table_keeps_the_same_rows_and_sorts_only_repeated_keys(spark, tmp_path):
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, "x"), (None, "n"), (None, "m"), (3, None)]
    (spark.createDataFrame(rows, "k bigint, v string")
     .withColumn("_loaded_at", F.lit(dt.datetime(2026, 1, 1))).write.parquet(str(tmp_path / "t")))
    stored = spark.read.parquet(str(tmp_path / "t"))
    expected = {(1, "a"), (2, "x"), (None, "m"), (3, None)}
    found = [(r["k"], r["v"]) for r in dedup_stored(stored, "k", ["v"]).collect()]
    assert len(found) == 4 and set(found) == expected
    once, again = split_repeated(stored, "k")
    assert {r["k"] for r in once.collect()} == {2, 3} and again.count() == 5


def list_once(rows):
    """The rows, of which none may come twice."""
    found = rows.collect()
    assert len(found) == len(set(found))
    return found


def test_row_changes_of_keys_and_columns_that_repeat_or_are_null(spark):
    old = [(1, "a", None), (1, "a", None), (2, None, "b"), (3, "c", "d"), (None, "e", None),
           (4, "x", "y"), (4, "x", "z")]
    new = [(1, "a", None), (2, "b", None), (3, "c", "d"), (None, None, "e"), (4, "x", "z"),
           (5, None, None), (5, None, None)]
    old, new = (spark.createDataFrame(rows, "k bigint, v string, w string") for rows in (old, new))
    added, gone = ({tuple(r) for r in rows} for rows in map(list_once, row_changes(old, new, "k")))
    assert added == {(2, "b", None), (None, None, "e"), (5, None, None)}
    assert gone == {(2, None, "b"), (None, "e", None), (4, "x", "y")}


def test_row_changes_stay_right_if_all_rows_share_a_few_bits(spark, monkeypatch):
    monkeypatch.setattr(cleanse, "FILTER_BITS", 3)
    old, new = spark.range(0, 90).toDF("k"), spark.range(10, 100).toDF("k")
    added, gone = row_changes(old, new, "k")
    assert sorted(r[0] for r in list_once(added)) == list(range(90, 100))
    assert sorted(r[0] for r in list_once(gone)) == list(range(10))


def test_row_changes_compare_few_rows_as_a_whole(spark, monkeypatch):
    compared, subtract = [], type(spark.range(1)).subtract

    def counted(self, other):
        compared.append(self.count() + other.count())
        return subtract(self, other)

    old = spark.range(5000).select(F.col("id").alias("k"), F.lit("text").alias("v"))
    new = old.withColumn("v", F.when(F.col("k") == 7, "other").otherwise(F.col("v")))
    monkeypatch.setattr(type(old), "subtract", counted)
    added, _ = row_changes(old, new, "k")
    assert [tuple(r) for r in added.collect()] == [(7, "other")]
    assert compared and max(compared) < 10
