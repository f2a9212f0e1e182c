"""Exact copies of documents, found with a two-pass Bloom filter.

The first pass counts how often each bit of the filter is set and keeps the bits
set more than once. In the second pass, a document whose bits are all among them
may have a copy: only such rows are shuffled. All others pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the filter. At most one row per 64 bits is broadcast, 20 MB in memory.
# With far more documents than bits more rows are shuffled; results stay the same.
FILTER_BITS = 1 << 25
# Tasks over which the copies of one text are spread.
COPY_SPREAD = 128


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ").cast("binary"), 256)


def _bits(digest: str) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(i), digest), F.lit(FILTER_BITS)) for i in (1, 2)]


def _repeated_bits(digests: DataFrame) -> DataFrame:
    """The bits set more than once, 64 to a row."""
    return (digests.select(F.explode(F.array(*_bits("digest"))).alias("bit"))
            .groupBy("bit").count().where("count > 1")
            .groupBy(F.expr("bit div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")))


def _maybe_repeated(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``maybe``: whether all bits of the row's digest are set more than once."""
    for i, bit in enumerate(_bits("digest")):
        words = F.broadcast(repeated.select(F.col("word").alias(f"word{i}"),
                                            F.col("bits").alias(f"bits{i}")))
        rows = (rows.withColumn(f"bit{i}", bit)
                .join(words, F.expr(f"bit{i} div 64") == F.col(f"word{i}"), "left"))
    hit = [F.coalesce(F.expr(f"getbit(bits{i}, cast(bit{i} % 64 as int))"), F.lit(0)) == 1
           for i in (0, 1)]
    return rows.withColumn("maybe", hit[0] & hit[1])


def mark_exact_copies(documents: DataFrame) -> DataFrame:
    """Which document stays of each group with equal texts.

    Texts are equal when they are identical after each run of ASCII white space
    is replaced by one space; NULL counts as empty. Returns, for every row,
    ``doc_id``, ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Of rows that repeat the kept id, one is kept.
    A group without any id keeps one of its rows.
    """
    digests = documents.select("doc_id", text_digest("text").alias("digest")).checkpoint()
    rows = _maybe_repeated(digests, _repeated_bits(digests)).select("doc_id", "digest", "maybe")
    single = rows.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    # Rows with equal id and text differ in nothing, so their number stands for them.
    counted = (rows.where("maybe").groupBy("digest", "doc_id").agg(F.count("*").alias("repeats"))
               .withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SPREAD))))
    # A text may have any number of copies, so each share of them gets its own row to join.
    shares = counted.groupBy("digest", "share").agg(F.min("doc_id").alias("keep_id"),
                                                    F.sum("repeats").alias("group_size"))
    groups = shares.groupBy("digest").agg(F.min("keep_id").alias("keep_id"),
                                          F.sum("group_size").alias("group_size"))
    copies = (counted.join(shares.select("digest", "share").join(groups, "digest"),
                           ["digest", "share"])
              .withColumn("row", F.explode(F.expr("sequence(1L, repeats)")))
              .select("doc_id", "keep_id", "group_size",
                      (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1))
                      .alias("kept"), F.col("digest").alias("text_sha256")))
    return single.unionByName(copies)


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """Keep one document of each group with equal texts: the one with the smallest id.

    All columns pass through unchanged. Rows without an id come last, ties go by
    a hash of the other columns.
    """
    rows = documents.select(text_digest("text").alias("digest"), F.struct("*").alias("row"))
    digests = documents.select(text_digest("text").alias("digest"))
    rows = _maybe_repeated(rows, _repeated_bits(digests).checkpoint())
    # Maps have no order, but their text has a hash.
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64(F.to_json("row")))
    copies = (rows.where("maybe").groupBy("digest").agg(F.min_by("row", order).alias("row"))
              .select("row"))
    return rows.where("NOT maybe").select("row").unionByName(copies).select("row.*")
