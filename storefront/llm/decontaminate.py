"""Benchmark passages inside training documents, found by winnowing.

Every ten consecutive words of a benchmark item are a window; an item with fewer
words is one window. Of the six five-word grams in a window, the one with the
smallest hash is its fingerprint. Equal windows have equal fingerprints, so
joining the fingerprints of documents and items finds every shared window, and
comparing the words around each match confirms and extends it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.words import (ALPHANUMERIC, U64, gram_hashes, gram_starts, slices,
                                  split_words)

WINDOW = 10
GRAM = 5
# Words kept around a gram: all windows that hold the gram lie within them.
REACH = WINDOW - GRAM
CONTEXT = 2 * REACH + GRAM

# Size of the bitmap of benchmark fingerprints that goes to every task: 2 MB,
# however large the benchmark is.
FILTER_BITS = 1 << 24

_MARKS = "at array<long>, gram array<long>, size array<int>, context array<binary>"


def _winnow(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of all windows."""
    windows = gram_starts(edges, WINDOW)
    if not len(windows):
        return windows, np.zeros(0, U64)
    grams = gram_hashes(words, np.arange(len(words) - GRAM + 1), GRAM)
    least, chosen = grams[windows], windows.copy()
    for i in range(1, REACH + 1):
        other = grams[windows + i]
        smaller = other < least
        least = np.where(smaller, other, least)
        chosen[smaller] = windows[smaller] + i
    chosen = np.unique(chosen)
    return chosen, grams[chosen]


def _contexts(words: np.ndarray, edges: np.ndarray, doc: np.ndarray, at: np.ndarray,
              pad: int) -> np.ndarray:
    """The words around each gram; ``pad`` stands for those outside the text."""
    where = at[:, None] + np.arange(-REACH, GRAM + REACH)
    outside = (where < edges[doc][:, None]) | (where >= edges[doc + 1][:, None])
    found = words[np.clip(where, 0, max(len(words) - 1, 0))] if len(at) else np.zeros(
        (0, CONTEXT), U64)
    return np.where(outside, U64(pad), found)


def _fingerprints(texts: pa.Array, sizes: list[int] | None, known: np.ndarray | None,
                  pad: int) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Number of words, and the fingerprints, of each text.

    With ``sizes`` and ``known``, those of documents: also every gram of as many
    words as a short item has, and only what is in the bitmap. Without, those of items.
    """
    words, edges = split_words(texts, ALPHANUMERIC)
    counts = np.diff(edges)
    at, grams = _winnow(words, edges)
    parts = [(at, grams, np.full(len(at), WINDOW, np.int32))]
    for size in range(1, WINDOW) if sizes is None else sizes:
        at = edges[:-1][counts == size] if sizes is None else gram_starts(edges, size)
        parts.append((at, gram_hashes(words, at, size), np.full(len(at), size, np.int32)))
    if known is not None:
        kept = []
        for at, grams, size in parts:
            bit = grams % U64(FILTER_BITS)
            hit = (known[bit >> U64(6)] >> (bit & U64(63)) & U64(1)).astype(bool)
            kept.append((at[hit], grams[hit], size[hit]))
        parts = kept
    at, grams, size = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(at, kind="stable")
    at, grams, size = at[order], grams[order], size[order]
    doc = np.searchsorted(edges, at, side="right") - 1
    context = _contexts(words, edges, doc, at, pad).tobytes()
    offsets = np.searchsorted(doc, np.arange(len(counts) + 1)).astype(np.int32)
    width = CONTEXT * 8
    values = {"at": pa.array(at - edges[doc], pa.int64()), "gram": pa.array(grams.view(np.int64)),
              "size": pa.array(size), "context": pa.array(
                  [context[i:i + width] for i in range(0, len(context), width)], pa.binary())}
    return counts, {k: pa.ListArray.from_arrays(offsets, v) for k, v in values.items()}


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words on both sides of each match and keep what fills a window."""
    for batch in batches:
        mine, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), U64).reshape(
            -1, CONTEXT) for c in ("context", "item_context"))
        at, size = (batch.column(c).to_numpy() for c in ("at", "size"))
        same = mine == theirs
        left, right = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        core = np.minimum(size, GRAM)
        going = np.ones(len(at), bool)
        for i in range(1, REACH + 1):
            going = going & same[:, REACH - i]
            left += going
        going = np.ones(len(at), bool)
        rows = np.arange(len(at))
        for i in range(REACH):
            going = going & same[rows, REACH + core + i]
            right += going
        equal = (same[:, REACH:REACH + GRAM] | (np.arange(GRAM) >= core[:, None])).all(1)
        short = size < WINDOW
        start = np.where(short, at, at - left)
        end = np.where(short, at + size, at + core + right)
        hit = equal & np.where(short, core + right >= size, left + core + right >= WINDOW)
        yield pa.record_batch({
            **{c: batch.column(c) for c in ("doc_id", "text_key", "item_id")},
            "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64())}).filter(
                pa.array(hit))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document also occurs in the benchmark.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns, for every row of ``documents``, ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a shared window), ``n_items`` and ``items_sha256``
    (the items with a shared window), ``contaminated`` and ``text_key``
    (``xxhash64`` of the text).

    A text without words, or NULL, shares nothing. A repeated item counts once.
    """
    kinds = dict(documents.dtypes) | {"item_id": dict(benchmark.dtypes)["item_id"]}
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def of_items(batches):
        for batch in slices(batches, "text"):
            _, marks = _fingerprints(batch.column("text"), None, None, 1)
            yield pa.record_batch({"item_id": batch.column("item_id"), **marks})

    items = _exploded(benchmark.select("item_id", "text").mapInArrow(
        of_items, f"item_id {kinds['item_id']}, {_MARKS}"), "item_id").drop("at").distinct().checkpoint()
    sizes = [r[0] for r in items.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    bit = F.expr(f"pmod(gram, {FILTER_BITS})")
    words = (items.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow())
    known = np.zeros(FILTER_BITS // 64, np.int64)
    known[words["word"].to_numpy()] = words["bits"].to_numpy()
    known = known.view(U64)

    def of_documents(batches):
        for batch in slices(batches, "text"):
            counts, marks = _fingerprints(batch.column("text"), sizes, known, 2)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "text_key": batch.column("text_key"),
                                   "n_words": pa.array(counts, pa.int64()), **marks})

    docs = texts.mapInArrow(of_documents, f"doc_id {kinds['doc_id']}, text_key long, "
                            f"n_words long, {_MARKS}").checkpoint()
    found = _exploded(docs.dropDuplicates(["doc_id", "text_key"]), "doc_id", "text_key")
    ranges = (found.join(items.withColumnRenamed("context", "item_context"), ["gram", "size"])
              .mapInArrow(_extend, f"doc_id {kinds['doc_id']}, text_key long, "
                          f"item_id {kinds['item_id']}, start long, end long").distinct()
              .checkpoint())

    # Words of overlapping ranges count once.
    earlier = (Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = (ranges.select("doc_id", "text_key", "start", "end").distinct()
               .withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
               .groupBy("doc_id", "text_key")
               .agg(F.sum(F.expr("greatest(end - greatest(start, done), 0)")).alias("n_hit")))
    named = ranges.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    key = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    hits = covered.join(named, key(covered, named)).select(
        covered["doc_id"].alias("_id"), covered["text_key"].alias("_key"), "n_hit", "items")
    n_hit = F.coalesce("n_hit", F.lit(0))
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return (docs.join(hits, docs["doc_id"].eqNullSafe(hits["_id"])
                      & (docs["text_key"] == hits["_key"]), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.size(items_of).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated"), "text_key"))


def _exploded(marks: DataFrame, *keys: str) -> DataFrame:
    return marks.select(*keys, F.inline(F.arrays_zip("at", "gram", "size", "context")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that share no window with the benchmark, columns unchanged."""
    leaked = (benchmark_overlap(documents, benchmark).where("contaminated")
              .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    return documents.join(leaked, documents["doc_id"].eqNullSafe(leaked["_id"])
                          & (F.xxhash64(documents["text"]) == leaked["_key"]), "left_anti")
