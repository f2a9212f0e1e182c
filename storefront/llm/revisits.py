"""Resolves "not modified" captures of a web crawl.

A crawler that asks for a page again may get status 304 and no body. Such a
capture stands for the latest full response of the same URL before it, provided
that the validators agree, with the headers updated that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 response that replace those of the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary",
                   "last-modified", "age", "warning")

# Captures of one URL are matched in periods of this length, so a URL with very
# many captures is spread over many tasks.
PERIOD_SECONDS = 86_400


def canonical_url(url: Column | str) -> Column:
    """One spelling for URLs of the same page.

    Scheme and host are in lower case; user names, default ports, fragments,
    tracking parameters and a trailing slash are left out; http counts as https.
    """
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    url = F.regexp_replace(url, r"#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^(?i)https?://(?:[^/?@]*@)?([^/?:]*)", 1))
    port = F.regexp_replace(F.regexp_extract(
        url, r"^(?i)https?://(?:[^/?@]*@)?[^/?:]*(:\d+)", 1), r"^:(80|443)$", "")
    rest = F.regexp_replace(url, r"^(?i)https?://[^/?]*", "")
    rest = F.regexp_replace(rest, r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?", "")
    rest = F.regexp_replace(F.regexp_replace(rest, r"[?&]+$", ""), r"/$", "")
    return F.when(F.rlike(url, F.lit(r"^(?i)https?://")),
                  F.concat(F.lit("https://"), host, port, rest)).otherwise(url)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """The response that each capture stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` and
    ``headers``, a map with names in lower case. Returns, for every row, ``record_id``, ``url_key``
    (the canonical URL), ``status``, ``source_id`` (the record that holds the
    body), ``outcome`` and the merged ``headers``. The outcome is

    * ``full`` for status 200, and ``other`` for any status but 200 and 304,
    * ``resolved`` for a 304 that matches the latest earlier full response,
    * ``changed`` where a validator that both have differs, or they share none,
    * ``unmatched`` where no full response came before, or URL or time is NULL.

    A full response at the very time of a 304 does not count as earlier; of full
    responses at one time, the one with the largest id does.
    """
    known = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    rows = captures.select(
        "record_id", canonical_url("url").alias("url_key"), "captured_at", "status",
        F.coalesce("headers", F.expr("map()").cast("map<string,string>")).alias("headers"))
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers"))
    rows = (rows.withColumn("period", F.floor(F.unix_seconds(F.col("captured_at").cast(
        "timestamp")) / PERIOD_SECONDS)).withColumn("full", full))
    # Several steps below read these few columns; the captures are read once.
    rows = rows.checkpoint()
    timed = rows.where(known)

    # The last full response of each period serves the periods after it.
    order = F.struct("captured_at", "record_id")
    last = (timed.where("status = 200").groupBy("url_key", "period")
            .agg(F.max_by("full", order).alias("last")))
    periods = timed.select("url_key", "period").distinct().join(last, ["url_key", "period"], "left")
    before = Window.partitionBy("url_key").orderBy("period").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = periods.select("url_key", "period",
                             F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("url_key", "period").orderBy(
        "captured_at", (F.col("status") == 200).cast("int"), "record_id").rowsBetween(
            Window.unboundedPreceding, -1)
    matched = (timed.withColumn("own", F.last("full", ignorenulls=True).over(within))
               .join(carried, ["url_key", "period"])
               .withColumn("source", F.coalesce("own", "carried")).drop("own", "carried"))
    return _judged(matched.unionByName(
        rows.where(~known).withColumn("source", F.lit(None).cast(matched.schema["source"].dataType))))


def _judged(rows: DataFrame) -> DataFrame:
    mine, theirs = F.col("headers"), F.col("source.headers")
    equal = [F.trim(mine[name]) == F.trim(theirs[name]) for name in ("etag", "last-modified")]
    # An entity tag decides alone; the date counts only without one.
    agree = F.coalesce(*equal, F.lit(False))
    outcome = (F.when(F.col("status") == 200, "full")
               .when(F.coalesce(F.col("status"), F.lit(0)) != 304, "other")
               .when(F.col("source").isNull(), "unmatched")
               .when(agree, "resolved").otherwise("changed"))
    update = F.map_filter(mine, lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter(theirs, lambda name, _: ~F.array_contains(F.map_keys(update), name))
    return (rows.withColumn("outcome", outcome)
            .select("record_id", "url_key", "status",
                    F.when(F.col("outcome") == "resolved", F.col("source.record_id"))
                    .when(F.col("outcome") == "full", F.col("record_id")).alias("source_id"),
                    "outcome", F.when(F.col("outcome") == "resolved", F.map_concat(kept, update))
                    .otherwise(mine).alias("headers")))
