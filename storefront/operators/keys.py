"""Surrogate keys that do not depend on partitioning.

A key is ``offset + rank of the business id`` among the rows being keyed.
A global ``row_number`` would put every row in one task, and
``monotonically_increasing_id`` changes with the partitioning.  Instead the
ids are cut into ordered ranges at approximate quantiles; each range is
numbered in its own task and shifted by the number of rows in the ranges
before it.  Any set of cut points gives the same keys, so the result is
exact whatever the quantile estimate returns.

Only the ids are numbered.  They are stored once, so that counting, cutting
and numbering don't compute the rows again, and the keys are joined back.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_dir
from .sizing import broadcast_if_small

# Rows numbered by one task; well within one executor's memory.
ROWS_PER_RANGE = 2_000_000


def sequential_keys(df: DataFrame, order_col: str, key_col: str, offset: int = 0,
                    rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``key_col`` = ``offset`` + 1, 2, ... in ascending ``order_col``.

    ``order_col`` must be unique and not NULL in ``df``.
    """
    shared_dir(df.sparkSession)  # makes sure that there is a checkpoint folder
    ids = df.select(order_col).checkpoint()
    rows = ids.count()
    numbered = _numbered(ids, rows, order_col, key_col, offset, rows_per_range)
    return df.join(broadcast_if_small(numbered, rows), order_col)


def _numbered(ids: DataFrame, rows: int, order_col: str, key_col: str, offset: int,
              rows_per_range: int) -> DataFrame:
    ranges = math.ceil(rows / rows_per_range)
    if ranges <= 1:
        w = Window.partitionBy(F.lit(0)).orderBy(order_col)
        return ids.withColumn(key_col, (F.lit(offset) + F.row_number().over(w)).cast("bigint"))

    probs = [i / ranges for i in range(1, ranges)]
    cuts = ids.approxQuantile(order_col, probs, 1.0 / (4 * ranges))
    # Any monotone assignment of ids to ranges gives the same keys, so the
    # cut points may be rounded to doubles; the bucketizer binary-searches
    # them inside the JVM.
    splits = [-math.inf] + sorted({float(c) for c in cuts}) + [math.inf]
    ranged = (Bucketizer(splits=splits, inputCol="_order", outputCol="_range")
              .transform(ids.withColumn("_order", F.col(order_col).cast("double")))
              .withColumn("_range", F.col("_range").cast("int"))
              .drop("_order"))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: bounded by the number of ranges, so broadcasting it is safe.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(order_col)
    return (ranged.join(F.broadcast(starts), "_range")
                  .withColumn(key_col, (F.lit(offset) + F.col("_start")
                                        + F.row_number().over(within)).cast("bigint"))
                  .drop("_range", "_start"))
