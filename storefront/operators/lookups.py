"""Dimension key lookups for fact rows.

Misses never drop a fact row: an unmatched or NULL business id gives the
unknown member's key -1.

A dimension within the broadcast bound is joined map-side.  Otherwise the
join shuffles on the id, and rows with a NULL id (guests, orders without a
campaign) would all hash to one task.  Those rows get a salt, a
deterministic value from 1 to ``NULL_SPREAD`` computed from the row itself,
and the join key is the pair (id, salt) as one struct, with salt 0 on the
dimension side; a struct keeps the optimizer from turning the constant salt
into a filter, so the salt takes part in the hash partitioning.  NULL rows
spread over many tasks and still match nothing.  Hot non-NULL ids are left
to adaptive execution, which splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sizing import is_small

UNKNOWN_KEY = -1
# Tasks over which the NULL-id rows of a shuffled lookup are spread.
NULL_SPREAD = 512


def _salt(fact: DataFrame, id_col: str) -> Column:
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(NULL_SPREAD)) + 1
    return F.when(F.col(id_col).isNull(), spread).otherwise(F.lit(0)).cast("int")


def _finish(df: DataFrame, out_col: str, drop: list[str]) -> DataFrame:
    return (df.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(UNKNOWN_KEY).cast("bigint")))
              .drop(*drop))


def lookup_key(fact: DataFrame, id_col: str, dim: DataFrame, dim_id: str, dim_key: str,
               out_col: str, dim_rows: int | None = None) -> DataFrame:
    """Type 1 lookup: the key of the dimension row with the same id, else -1."""
    keys = (dim.where(F.col(dim_id).isNotNull())
               .select(F.col(dim_id).alias("_lk_id"), F.col(dim_key).alias(out_col)))
    if is_small(dim_rows):
        joined = fact.join(F.broadcast(keys), F.col(id_col) == F.col("_lk_id"), "left")
        return _finish(joined, out_col, ["_lk_id"])
    salted = fact.withColumn("_lk_key", F.struct(F.col(id_col).alias("id"),
                                                 _salt(fact, id_col).alias("salt")))
    keys = keys.withColumn("_lk_dim_key", F.struct(F.col("_lk_id").alias("id"),
                                                   F.lit(0).alias("salt")))
    cond = F.col("_lk_key") == F.col("_lk_dim_key")
    return _finish(salted.join(keys.hint("merge"), cond, "left"), out_col,
                   ["_lk_id", "_lk_key", "_lk_dim_key"])


def lookup_point_in_time(fact: DataFrame, id_col: str, ts_col: str, dim: DataFrame,
                         dim_id: str, dim_key: str, out_col: str,
                         carry: dict[str, str] | None = None,
                         dim_rows: int | None = None) -> DataFrame:
    """Type 2 lookup: the version with ``valid_from <= ts < valid_to`` (open end
    when ``valid_to`` is NULL), else -1.  ``carry`` copies version attributes
    (dimension column -> output column), NULL when nothing matches.

    The join keeps the id equality, so it is a hash or sort-merge join with a
    range condition, never a nested loop.
    """
    carry = carry or {}
    versions = (dim.where(F.col(dim_id).isNotNull())
                   .select(F.col(dim_id).alias("_pit_id"),
                           F.col("valid_from").alias("_pit_from"),
                           F.col("valid_to").alias("_pit_to"),
                           F.col(dim_key).alias(out_col),
                           *[F.col(src).alias(dst) for src, dst in carry.items()]))
    in_range = ((F.col(ts_col) >= F.col("_pit_from"))
                & (F.col("_pit_to").isNull() | (F.col(ts_col) < F.col("_pit_to"))))
    drop = ["_pit_id", "_pit_from", "_pit_to"]
    if is_small(dim_rows):
        joined = fact.join(F.broadcast(versions), (F.col(id_col) == F.col("_pit_id")) & in_range, "left")
        return _finish(joined, out_col, drop)
    salted = fact.withColumn("_pit_key", F.struct(F.col(id_col).alias("id"),
                                                  _salt(fact, id_col).alias("salt")))
    versions = versions.withColumn("_pit_dim_key", F.struct(F.col("_pit_id").alias("id"),
                                                            F.lit(0).alias("salt")))
    cond = (F.col("_pit_key") == F.col("_pit_dim_key")) & in_range
    return _finish(salted.join(versions.hint("merge"), cond, "left"), out_col,
                   drop + ["_pit_key", "_pit_dim_key"])
