"""Building blocks shared by reports, measures and dashboard datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """A ratio of aggregated values as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double, from the exact sum."""
    c = F.col(c) if isinstance(c, str) else c
    return ratio(F.sum(c), F.count(c))


def dec(c: Column, precision: int, scale: int = 2) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def stack_dimensions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (input row, dimension): ``dimension`` names the column and
    ``value`` holds its text.  Grouping the result by (dimension, value)
    evaluates several groupings in a single scan and shuffle, with exact
    distinct counts per group."""
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    return df.withColumn("_dv", F.explode(pairs)).select("*", "_dv.dimension", "_dv.value") \
             .drop("_dv")


def align(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Full outer join of per-fact aggregates on their group columns, NULL
    matching NULL; a group missing from a fact gets NULL measures."""
    out = frames[0]
    for right in frames[1:]:
        tmp = right
        for c in on:
            tmp = tmp.withColumnRenamed(c, f"_r_{c}")
        cond = None
        for c in on:
            term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
            cond = term if cond is None else cond & term
        joined = out.join(tmp, cond, "full_outer")
        out = joined.select(*[F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in on],
                            *[c for c in joined.columns
                              if c not in on and not c.startswith("_r_")])
    return out


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates next to each other in one row.

    Every input has exactly one row (an ungrouped aggregate) with its own
    column names.  The rows are stacked, each leaving the others' columns
    NULL, and collapsed with ``max``: no join, so no cross product.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
