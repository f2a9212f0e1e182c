"""Structured Streaming jobs over web sessions.

Both read the session source as a file stream and keep their progress in a
checkpoint folder.  Repeated sessions are copies of each other, so the first
copy that arrives is as good as any.  Repeats can arrive years late; instead of
holding every session id in the stream's state, each micro-batch is compared
with the sessions already written for the same months.  A batch writes below
its own number, so a batch repeated after a restart replaces only itself.

A table and its checkpoint belong together: use both or start both anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..plans.silver import SILVER_RULES, session_columns
from ..sources.io import path_exists
from ..sources.tables import BY_SOURCE

# Files of one micro-batch at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000

SESSION_BUSINESS = ["session_id", "customer_id", "session_start", "session_end",
                    "session_duration_sec", "source", "medium", "campaign_id", "device"]
SESSION_SCHEMA = ("session_id bigint, customer_id bigint, session_start timestamp_ntz, "
                  "session_end timestamp_ntz, session_duration_sec bigint, source string, "
                  "medium string, campaign_id bigint, device string, start_month string")
HOURLY_SCHEMA = "window_start timestamp_ntz, source string, sessions bigint"


def session_stream(spark: SparkSession, source_path: str,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(BY_SOURCE["web_sessions"].schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path))


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the batches have written below ``path`` so far, with their numbers."""
    schema = f"{schema}, batch bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def add_sessions(batch: DataFrame, batch_id: int, table_path: str) -> DataFrame:
    """Clean the valid sessions of a micro-batch and write those that are new.

    Returns the written rows.
    """
    spark = batch.sparkSession
    cleaned = (batch.where(SILVER_RULES["web_sessions"]()).dropDuplicates(["session_id"])
               .select(*[expr.cast(dtype).alias(name) for name, expr, dtype in session_columns()])
               .withColumn("start_month", F.coalesce(year_month("session_start"), F.lit("none"))))
    months = [r[0] for r in cleaned.select("start_month").distinct().collect()]
    earlier = (_written(spark, table_path, SESSION_SCHEMA)
               .where((F.col("batch") < batch_id) & F.col("start_month").isin(months))
               .select(F.col("session_id").alias("_seen")))
    new = cleaned.join(earlier, F.col("session_id").eqNullSafe(F.col("_seen")), "left_anti")
    # One task writes a month, or part of a large one, not a piece of every month.
    (new.hint("rebalance", "start_month").write.mode("overwrite").partitionBy("start_month")
        .parquet(f"{table_path}/batch={batch_id}"))
    return _written(spark, table_path, SESSION_SCHEMA).where(F.col("batch") == batch_id)


def _drain(stream: DataFrame, checkpoint_path: str,
           publish: Callable[[DataFrame, int], None]) -> None:
    (stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(publish)
     .trigger(availableNow=True).start().awaitTermination())


def ingest_sessions(spark: SparkSession, source_path: str, table_path: str,
                    checkpoint_path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream sessions into the Silver sessions table until the source is drained."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        add_sessions(batch, batch_id, table_path)

    _drain(session_stream(spark, source_path, max_files_per_trigger), checkpoint_path, publish)
    return _written(spark, table_path, SESSION_SCHEMA).select(*SESSION_BUSINESS)


def stream_hourly_sessions(spark: SparkSession, source_path: str, table_root: str,
                           checkpoint_path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Count sessions per clock hour of the start time and traffic source as they arrive.

    Each micro-batch adds the counts of its new sessions; a late session so
    revises its hour, and the sum over the batches is the count.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        added = add_sessions(batch, batch_id, f"{table_root}/sessions")
        counts = (added.groupBy(F.date_trunc("hour", "session_start").cast("timestamp_ntz")
                                .alias("window_start"), "source")
                  .agg(F.count(F.lit(1)).alias("sessions")))
        counts.write.mode("overwrite").parquet(f"{table_root}/hourly/batch={batch_id}")

    _drain(session_stream(spark, source_path, max_files_per_trigger), checkpoint_path, publish)
    return hourly_counts(spark, table_root)


def hourly_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The counts as of the latest batch."""
    return (_written(spark, f"{table_root}/hourly", HOURLY_SCHEMA)
            .groupBy("window_start", "source").agg(F.sum("sessions").alias("sessions")))
