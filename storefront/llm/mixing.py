"""Mixes the sources of a corpus in given proportions.

The words of each source are counted, its share of the mix gives the rate at
which its documents repeat, and every document is taken as often as the whole
part of that rate says, plus once more with the probability of the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix for each word of the corpus.
MIX_RATIO = 1.5
# Times that a document is taken at most.
MOST_REPEATS = 2

# A table of sources within both bounds is broadcast; a larger one is shuffled.
BROADCAST_SOURCES = 50_000
BROADCAST_NAME_BYTES = 5_000_000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   ratio: float = MIX_RATIO, most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target``, the words to take, from rows of
    ``source`` and ``size``.

    The sources share ``ratio`` times all words by weight. None gets more than
    ``most`` times its own words; the others share what is left over. That is a
    common level, words per unit of weight, up to which every source is filled.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(
                   Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * F.lit(most)))
    # In the order in which sources fill up, the level is the largest that any
    # number of full ones leaves for the rest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * F.lit(ratio) - F.coalesce(
        F.sum("most").over(before), F.lit(0))
    return (sources.withColumn("level", left / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least(
                F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _with_copies(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the source's figures and ``copies`` to rows with ``mix_source`` and ``draw``."""
    targets = targets.checkpoint()
    names, size = targets.agg(F.count("*"), F.sum(F.octet_length("source"))).head()
    if names <= BROADCAST_SOURCES and (size or 0) <= BROADCAST_NAME_BYTES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (rows.join(targets, rows["mix_source"].eqNullSafe(targets["source"]))
            .withColumn("rate", rate)
            .withColumn("copies", (F.floor("rate") + (F.col("draw") < F.col("rate")
                                                      - F.floor("rate")).cast("int")).cast("int")))


def _draw(seed: int) -> Column:
    """A number from 0 up to 1 that depends on the seed, id and text alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0 ** 53)


def mix_report(documents: DataFrame, seed: int = 1) -> DataFrame:
    """What the mix takes of each document.

    Returns, for every row, ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` (words that the mix should take of its source) and ``taken``
    (words that it takes of this document, repeats counted). A NULL source is a
    source of its own. Documents without words are never taken.
    """
    rows = documents.select("doc_id", F.col("source").alias("mix_source"),
                            word_count().alias("size"), _draw(seed).alias("draw")).checkpoint()
    targets = source_targets(rows.select(F.col("mix_source").alias("source"), "size"))
    return _with_copies(rows, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns unchanged."""
    targets = source_targets(documents.select("source", word_count().alias("size")))
    rows = documents.select(F.col("source").alias("mix_source"), _draw(seed).alias("draw"),
                            F.struct("*").alias("row"))
    return (_with_copies(rows, targets).where("copies > 0")
            .select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*"))
