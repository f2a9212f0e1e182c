"""Tests of the source tables before a load, and of their copies after it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunContext
from .refresh import StageFailed, Warehouse, warehouse_refresh

# Largest share of failing rows with which a test is passed.
FAILED_SHARE = 0.05

# Columns that end in _id but name no row of another table, and those named differently there.
NOT_REFERENCES = ("transaction_id",)
REFERS_TO = {"parent_category_id": "category_id"}

# Hash ranges whose checksums are compared before any row is.
CHECKSUM_RANGES = 65_536


def _tests(tables: dict[str, DataFrame]) -> Iterator[tuple[str, str, str, DataFrame]]:
    """Table, column and kind of every test, with the values that fail it."""
    owners = {df.columns[0]: df for df in tables.values()}
    for name, df in tables.items():
        key, *others = df.columns
        yield name, key, "unique", df.groupBy(key).count().where("count > 1").select(key)
        for column in others:
            target = REFERS_TO.get(column, column)
            if column.endswith("_id") and column not in NOT_REFERENCES and target in owners:
                known = owners[target].select(F.col(target).alias(column)).distinct()
                yield name, column, "reference", (df.where(F.col(column).isNotNull())
                                                  .select(column).distinct()
                                                  .join(known, column, "left_anti"))


def quality_gate(tables: dict[str, DataFrame], share: float = FAILED_SHARE) -> DataFrame:
    """Every test of keys and references with its rows, failing rows and outcome.

    The first column of each table must hold no value twice; every other ``_id`` must be
    NULL or occur in the first column of its name.
    """
    report = None
    for name, column, test, bad in _tests(tables):
        df = tables[name]
        # Counted per value first: a value that half of all rows share is one row in the join.
        counts = df.groupBy(column).agg(F.count("*").alias("n"))
        flagged = counts.join(bad.withColumn("bad", F.lit(True)), column, "left")
        zero = F.lit(0).cast("long")
        one = flagged.agg(F.coalesce(F.sum("n"), zero).alias("row_count"),
                          F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), zero)
                          .alias("failed_rows"))
        one = one.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                         F.lit(test).alias("test"), "row_count", "failed_rows",
                         (F.col("failed_rows") <= F.col("row_count") * share).alias("passed"))
        report = one if report is None else report.unionByName(one)
    return report


def gated_refresh(wh: Warehouse, source, run: RunContext, tables: dict[str, DataFrame],
                  share: float = FAILED_SHARE) -> DataFrame:
    """Refresh the warehouse from ``source`` if ``tables``, its contents, pass every test.

    The failing rows of each test are written below ``rejected/<run id>`` with their values
    unchanged.  If a test isn't passed, nothing is loaded and StageFailed is raised.
    """
    report = quality_gate(tables, share).collect()
    for name, column, test, bad in _tests(tables):
        (tables[name].join(bad, column, "left_semi").select(*tables[name].columns).write.mode("overwrite")
         .parquet(f"{wh.root}/rejected/{run.run_id}/{name}/{column}-{test}"))
    failed = [f"{r['table_name']}.{r['column_name']} ({r['test']})" for r in report
              if not r["passed"]]
    if failed:
        raise StageFailed(f"load {run.run_id} refused: {', '.join(failed)}")
    return warehouse_refresh(wh, source, run)


def differing_rows(name: str, source: DataFrame, copy: DataFrame) -> DataFrame:
    """Keys of the rows in which a table and its copy differ, with the unpaired rows of each.

    Columns that only the copy has don't matter.  Checksums of key ranges, which don't
    depend on the order of rows, are compared first; only rows of ranges that
    differ are shuffled and compared by value.
    """
    columns = source.columns
    key = columns[0]
    both = source.withColumn("_side", F.lit(1)).unionByName(
        copy.select(*columns).withColumn("_side", F.lit(-1)))
    both = both.withColumn("_range", F.pmod(F.xxhash64(key), F.lit(CHECKSUM_RANGES)))
    # A hash skips NULLs, so their places are hashed too.
    value = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    differ = (both.groupBy("_range")
              .agg(F.sum("_side").alias("n"), F.sum(value * F.col("_side")).alias("checksum"))
              .where("n <> 0 OR checksum <> 0").select("_range"))
    # At most one row for each range, so it is safe to broadcast.
    left = (both.join(F.broadcast(differ), "_range", "left_semi").groupBy(*columns)
            .agg(F.sum("_side").alias("extra")).where("extra <> 0"))
    return left.groupBy(F.col(key).alias("key")).agg(
        F.sum(F.greatest("extra", F.lit(0))).alias("source_only"),
        F.sum(F.greatest(-F.col("extra"), F.lit(0))).alias("bronze_only")).select(
        F.lit(name).alias("table_name"), "key", "source_only", "bronze_only")
