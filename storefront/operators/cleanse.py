"""Generic cleansing operators: value repair and latest-row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import col_of

# Bits of the filter of repeated keys.  At most one row per 64 bits is broadcast, 20 MB in memory.
FILTER_BITS = 1 << 25


def floor_at_zero(c: str | Column) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest``)."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def keep_within(c: str | Column, low, high) -> Column:
    """The value if it lies in ``[low, high]``, else NULL."""
    c = col_of(c)
    return F.when(c.between(low, high), c)


def _bit_filter(keys: Column, of: DataFrame) -> DataFrame:
    """The bits that the keys of some rows set, 64 a row."""
    return (of.select(F.pmod(keys, F.lit(FILTER_BITS)).alias("_bit"))
            .groupBy(F.expr("_bit div 64").alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_bits")))


def _in_filter(df: DataFrame, keys: Column, bits: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` joined with the filter, and whether the bit of a row is set."""
    marked = (df.withColumn("_bit", F.pmod(keys, F.lit(FILTER_BITS)))
              .join(F.broadcast(bits), F.expr("_bit div 64") == F.col("_word"), "left"))
    return marked, F.expr("coalesce(getbit(_bits, cast(_bit % 64 as int)), 0) = 1")


def split_repeated(df: DataFrame, key: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key occurs once, and those whose key occurs again; NULL is a key too.

    Only keys are shuffled, to count them.  Each repeated key sets one bit of a broadcast
    filter of fixed greatest size, so rows stay where they are however many there are.  A
    few rows whose key occurs once may share such a bit and are then among the second.
    ``df`` is read for each of the two and once more for the counts, so it should be a
    stored table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hashed = F.xxhash64(*keys)
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    marked, again = _in_filter(df, hashed, _bit_filter(hashed, repeated))
    return marked.where(~again).select(*df.columns), marked.where(again).select(*df.columns)


def row_changes(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The distinct rows of ``new`` that ``old`` lacks, and those of ``old`` that ``new`` lacks.

    The same as ``subtract`` both ways, for large tables of which few rows differ.  Of all
    rows only the key and a hash are shuffled.  Those found on one side alone set bits of a
    broadcast filter, and just the rows with such a bit are compared as a whole.
    """
    # Hashes pass over NULLs, so it is hashed too which columns hold one.
    row = F.xxhash64(*old.columns, F.array(*[F.col(c).isNull() for c in old.columns]))
    sides = [df.select(F.col(key).alias("_key"), row.alias("_row"), F.lit(side).alias("_side"))
             for df, side in ((old, 1), (new, 2))]
    alone = (sides[0].unionByName(sides[1]).groupBy("_key", "_row")
             .agg(F.bit_or("_side").alias("_side")).where("_side < 3"))
    bits = _bit_filter(F.col("_row"), alone).checkpoint()

    def candidates(df: DataFrame) -> DataFrame:
        marked, hit = _in_filter(df, row, bits)
        return marked.where(hit).select(*df.columns)

    return candidates(new).subtract(candidates(old)), candidates(old).subtract(candidates(new))


def dedup_latest(df: DataFrame, key: str | Sequence[str], tie_columns: Sequence[str],
                 loaded_at: str = "_loaded_at") -> DataFrame:
    """Keep one row per key: the latest load, ties going to the row first by
    ``tie_columns`` ascending with NULLs last.

    Written as ``row_number() == 1`` so the optimizer adds a partial
    per-partition group limit before the shuffle: a hot key sends at most one
    row per map partition across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(loaded_at).desc()] + [F.col(c).asc_nulls_last() for c in tie_columns]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def dedup_stored(df: DataFrame, key: str | Sequence[str],
                 tie_columns: Sequence[str]) -> DataFrame:
    """``dedup_latest`` for a stored table of which few keys repeat: nearly all rows with a
    key of their own are neither sorted nor shuffled."""
    once, again = split_repeated(df, key)
    return once.unionByName(dedup_latest(again, key, tie_columns))
