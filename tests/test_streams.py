"""Session streams: exactly the batch result, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storefront.config import RunContext
from storefront.functions.text import lower_trim
from storefront.plans.silver import silver_web_sessions
from storefront.sources.bronze import bronze_stamp
from storefront.sources.io import read_source
from storefront.sources.tables import BY_SOURCE
from storefront.streaming.sessions import (SESSION_BUSINESS, add_sessions, ingest_sessions,
                                           stream_hourly_sessions)

from .conftest import data_dir

RUN = RunContext("s1", dt.datetime(2026, 2, 1))


def split_sessions(folder, parts=3):
    table = pq.read_table(f"{data_dir('sf0.001')}/web_sessions.parquet")
    folder.mkdir()
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
    return str(folder)


def batch_sessions(spark):
    raw = bronze_stamp(read_source(spark, data_dir("sf0.001"), "web_sessions"), RUN)
    return silver_web_sessions(raw, RUN).select(*SESSION_BUSINESS)


def test_stream_ingest_equals_batch_and_survives_restart(spark, tmp_path):
    source = split_sessions(tmp_path / "in")
    table, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = ingest_sessions(spark, source, table, ckpt, max_files_per_trigger=1)
    expected = batch_sessions(spark)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    again = ingest_sessions(spark, source, table, ckpt, max_files_per_trigger=1)
    assert again.count() == expected.count()
    assert again.groupBy("session_id").count().where("count > 1").count() == 0


def test_hourly_counts_equal_batch(spark, tmp_path):
    source = split_sessions(tmp_path / "in")
    out = stream_hourly_sessions(spark, source, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                 max_files_per_trigger=1)
    raw = read_source(spark, data_dir("sf0.001"), "web_sessions")
    valid = raw.where(F.col("session_end").isNull()
                      | (F.col("session_end") >= F.col("session_start")))
    expected = (valid.groupBy(F.date_trunc("hour", "session_start").cast("timestamp_ntz")
                              .alias("window_start"), lower_trim("source").alias("source"))
                .agg(F.count_distinct("session_id").alias("sessions")))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_large_ids_far_dates_and_a_repeated_batch(spark, tmp_path):
    far, near = dt.datetime(9999, 12, 31, 23), dt.datetime(2024, 3, 10, 1, 50)
    schema = BY_SOURCE["web_sessions"].schema
    # Made-up sessions in two files: ids beyond doubles, NULLs, a late repeat, an invalid row.
    odd = (2 ** 53 + 1, None, far, None, " AD ", None, None, None)
    files = [[odd, (1, 2 ** 53 + 1, near, near, None, "x", 5, "tv")],
             [odd, (2, None, None, None, "ad", None, None, None), (3, 1, far, near, "ad", "", 1, "")]]
    source, table = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in files:
        (spark.createDataFrame(rows, schema).coalesce(1)
         .write.mode("append").parquet(source))
        found = ingest_sessions(spark, source, table, str(tmp_path / "ckpt"))
    assert {(r["session_id"], r["customer_id"], r["session_start"]) for r in found.collect()} == {
        (2 ** 53 + 1, None, far), (1, 2 ** 53 + 1, near), (2, None, None)}
    assert found.count() == 3
    # The last batch once more, as after a crash before its progress was saved.
    again = spark.createDataFrame(files[1], schema)
    assert add_sessions(again, 1, table).count() == 1
    assert spark.read.parquet(table).count() == 3
    hourly = stream_hourly_sessions(spark, source, str(tmp_path / "hours"), str(tmp_path / "ckpt2"))
    assert {tuple(r) for r in hourly.collect()} == {(far, "ad", 1), (near.replace(minute=0), None, 1),
                                                   (None, "ad", 1)}
