"""Ranked lexical search by best positions in lists sorted by impact.

A document's score for an item is the sum over the item's terms of the term's weight
times the impact of its occurrences; both are whole numbers.

Documents are indexed in shards, each of them by one task. A shard lists, for every term
that is asked for, its documents from the highest impact to the lowest. A search reads
the lists of its terms side by side. Whatever it meets is looked up in all of them and
scored in full. The best position of a list is the end of its unbroken run of documents
seen so far, in whichever list they were met. No unseen document can beat the sum of
the impacts at the best positions, so the search stops once that sum is strictly below
the lowest score among the best results. Every task then returns its best results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.words import ALPHANUMERIC, slices, split_words

TOP = 10

# Characters of search items that are looked up in one pass over the documents.
ITEM_CHARS = 8_000_000

# Postings held by one shard.
SHARD_POSTINGS = 4_000_000

# Positions read in each list before the stopping rule is first tried; it then doubles.
_FIRST_READ = 64


def _count_terms(terms: np.ndarray):
    """Turns texts into their number of words and the counts of the given terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, edges = split_words(batch.column("text"), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            hit = np.flatnonzero(terms[at] == words)
            doc = np.searchsorted(edges, hit, side="right") - 1
            pairs, counts = np.unique(doc * len(terms) + at[hit], return_counts=True)
            cuts = np.searchsorted(pairs // len(terms), np.arange(batch.num_rows + 1))
            cuts = cuts.astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_terms": pa.array(np.diff(edges), pa.int64()),
                "terms": pa.ListArray.from_arrays(cuts, (pairs % len(terms)).astype(np.int32)),
                "counts": pa.ListArray.from_arrays(cuts, counts.astype(np.int64))})
    return run


def _frequencies(size: int):
    """How many documents of a partition hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(held, pa.int64()), "df": pa.array(total[held])})
    return run


class _Shard:
    """Some documents with their terms, and the list of each term by falling impact."""

    def __init__(self, edges: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        self.edges, self.terms, self.impacts = edges, terms, impacts
        self.documents = len(edges) - 1
        docs = np.repeat(np.arange(self.documents), np.diff(edges))
        order = np.lexsort((-impacts, terms))
        self.list_docs, self.list_impacts = docs[order], impacts[order]
        self.list_edges = np.searchsorted(terms[order], np.arange(size + 1))

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Full scores, from the terms of each document."""
        sizes = self.edges[docs + 1] - self.edges[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.edges[docs] - ends + sizes, sizes)
        # Every document here has a term, so no group is empty.
        return np.add.reduceat(weights[self.terms[at]] * self.impacts[at], ends - sizes)

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int,
               top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``top``, given that ``least`` must be reached."""
        lists = [(self.list_docs[a:b], self.list_impacts[a:b] * weights[t]) for t, a, b in zip(
            terms, self.list_edges[terms], self.list_edges[terms + 1]) if b > a and weights[t]]
        seen = np.zeros(self.documents, bool)
        best = [0] * len(lists)
        docs, scores, depth = [], [], _FIRST_READ
        found = np.zeros(0, np.int64)
        while lists:
            met = np.unique(np.concatenate([d[p:depth] for (d, _), p in zip(lists, best)]))
            met = met[~seen[met]]
            if len(met):
                seen[met] = True
                docs.append(met)
                scores.append(self.scores(met, weights))
                found = np.concatenate([found, scores[-1]])
                if len(found) > top:
                    found = np.partition(found, -top)[-top:]
            limit = 0
            for i, (listed, values) in enumerate(lists):
                while best[i] < len(listed):
                    gaps = np.flatnonzero(~seen[listed[best[i]:best[i] + 4096]])
                    if len(gaps):
                        best[i] += int(gaps[0])
                        break
                    best[i] = min(best[i] + 4096, len(listed))
                # The last seen position bounds what follows; an exhausted list has nothing left.
                if best[i] < len(listed):
                    limit += int(values[max(best[i] - 1, 0)])
            kth = max(least, int(found.min())) if len(found) >= top else least
            if limit < kth or limit == 0:
                break
            depth = max(2 * depth, min(best) + _FIRST_READ)
        if not docs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(docs), np.concatenate(scores)


def _search_shards(items: list[np.ndarray], weights: np.ndarray, documents: int, length: int,
                   top: int):
    """The best documents of a partition for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [pa.table({"doc_id": pa.nulls(0), "score": pa.array([], pa.int64())})] * len(items)
        waiting, postings = [], 0

        def search() -> None:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            lists, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
            sizes = np.diff(lists.offsets.to_numpy())
            n = rows.column("n_terms").to_numpy()
            # Python's whole numbers don't overflow, whatever the size of the corpus.
            norm = np.array([10 + 90 * int(x) * documents // length for x in n], np.int64)
            tf = counts.flatten().to_numpy()
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(norm, sizes))
            shard = _Shard(np.r_[0, np.cumsum(sizes)], lists.flatten().to_numpy(), impacts,
                           len(weights))
            own = np.zeros(len(weights), np.int64)
            for i, terms in enumerate(items):
                own[terms] = weights[terms]
                old = held[i].column("score")
                least = old[top - 1].as_py() if len(old) >= top else 0
                docs, scores = shard.search(terms, own, least, top)
                own[terms] = 0
                good = scores >= max(least, 1)
                docs, scores = docs[good], scores[good]
                if len(docs) > top:
                    good = scores >= np.partition(scores, -top)[-top]
                    docs, scores = docs[good], scores[good]
                if len(docs):
                    new = pa.table({"doc_id": rows.column("doc_id").take(pa.array(docs)),
                                    "score": pa.array(scores)})
                    both = pa.concat_tables([held[i], new]) if len(old) else new
                    held[i] = both.sort_by([("score", "descending"), ("doc_id", "ascending")]
                                           ).slice(0, top) if both.column("doc_id").null_count == 0 \
                        else _ranked(both, top)

        for batch in batches:
            batch = batch.filter(pa.array(batch.column("counts").value_lengths().to_numpy() > 0))
            if batch.num_rows:
                waiting.append(batch)
                postings += len(batch.column("terms").flatten())
            if postings > SHARD_POSTINGS:
                search()
                waiting, postings = [], 0
        if waiting:
            search()
        for i, best in enumerate(held):
            if len(best):
                yield from best.append_column("item", pa.array(np.full(len(best), i))) \
                    .combine_chunks().to_batches()
    return run


def _ranked(rows: pa.Table, top: int) -> pa.Table:
    """The best rows, of equal scores those with a NULL id first, then the smallest id."""
    order = sorted(range(len(rows)), key=lambda i: (
        -rows["score"][i].as_py(), rows["doc_id"][i].is_valid, rows["doc_id"][i].as_py() or 0))
    return rows.take(pa.array(order[:top]))


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP,
                   item_chars: int = ITEM_CHARS) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal scores are in
    the order of ``doc_id``, NULL first. Every row is a document or item of its own, even
    if its id repeats. Terms are runs of ASCII letters, in either case, digits, and
    all characters beyond ASCII. A NULL text has none and finds nothing.

    Items are searched together in passes of at most about ``item_chars`` characters.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = math.ceil(size / item_chars)
    results = [_one_pass(documents, items.where(F.pmod(F.xxhash64("item_id", "text"),
                                                       F.lit(passes)) == i), top)
               for i in range(passes)]
    results = [r for r in results if r is not None]
    if not results:
        return items.join(documents.select("doc_id"), F.lit(False)).select(
            "item_id", F.lit(1).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _one_pass(documents: DataFrame, items: DataFrame, top: int) -> DataFrame | None:
    asked = items.select("item_id", "text").toArrow()
    words, edges = split_words(asked.column("text").combine_chunks(), ALPHANUMERIC)
    terms = np.unique(words)
    if not len(terms):
        return None
    kind = dict(documents.dtypes)["doc_id"]
    counted = documents.select("doc_id", "text").mapInArrow(
        _count_terms(terms), f"doc_id {kind}, n_terms long, terms array<int>, "
                             "counts array<long>").checkpoint()
    total = counted.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.sum("n_terms").alias("l")).first()
    if not total["n"]:
        return None
    held = (counted.select("terms").mapInArrow(_frequencies(len(terms)), "term long, df long")
            .groupBy("term").agg(F.sum("df").alias("df")).toArrow())
    weights = np.zeros(len(terms), np.int64)
    for term, df in zip(held["term"].to_pylist(), held["df"].to_pylist()):
        weights[term] = math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * df + 1)))
    wanted = [np.searchsorted(terms, np.unique(words[a:b])) for a, b in zip(edges[:-1], edges[1:])]
    found = counted.mapInArrow(
        _search_shards(wanted, weights, total["n"], total["l"], top),
        f"doc_id {kind}, score long, item long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ids = documents.sparkSession.createDataFrame(
        asked.select(["item_id"]).append_column("item", pa.array(np.arange(len(asked)))))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(ids, "item").select("item_id", "rank", "doc_id", "score"))
