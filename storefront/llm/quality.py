"""Grades documents with an ordinal regression on hashed text.

Rated documents have one of several ordered grades. All grades share the weights
of the hashed words and byte pairs; ordered thresholds on the weighted sum
separate them (a cumulative link model). Each document gets its expected grade
and the probability of reaching the top grade, by which it is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.words import ALPHANUMERIC, U64, slices, split_words, text_bytes

WORD_SLOTS = 1 << 18
PAIR_SLOTS = 1 << 16
# Scale of the share of a byte pair in a text against the presence of a word.
PAIR_SCALE = 20.0

# Rated documents that the model is fitted on at most.
SAMPLE_DOCUMENTS = 6000
EPOCHS = 120
RATE = 0.05
DECAY = 1e-3
# Rated documents in which a slot occurs at least, to get a weight.
LEAST_DOCUMENTS = 4


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the word and pair slots, and the threshold below each higher grade."""

    words: np.ndarray
    pairs: np.ndarray
    thresholds: np.ndarray

    def reaching(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching grade 1, 2, ... for each score."""
        return 1 / (1 + np.exp(self.thresholds - scores[:, None]))


def _word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word slots of each text and the text they belong to.

    One more slot says, in powers of two, what share of the words repeat the word before.
    """
    words, edges = split_words(texts, ALPHANUMERIC)
    n, counts = len(texts), np.diff(edges)
    doc = np.repeat(np.arange(n), counts)
    again = doc[1:][(words[1:] == words[:-1]) & (doc[1:] == doc[:-1])]
    share = np.bincount(again, minlength=n) / np.maximum(counts, 1)
    level = np.minimum(-np.log2(np.maximum(share, 2.0 ** -9)), 9).astype(np.int64)
    keys = np.unique(np.r_[doc * WORD_SLOTS + (words % U64(WORD_SLOTS)).astype(np.int64),
                           np.arange(n) * WORD_SLOTS + level])
    return keys // WORD_SLOTS, keys % WORD_SLOTS


def _byte_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each pair of neighbouring bytes, and the text it belongs to."""
    data, edges = text_bytes(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(edges))
    inside = doc[1:] == doc[:-1]
    return doc[:-1][inside], (data[:-1].astype(np.int64) << 8 | data[1:])[inside]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots and values of each text; pair slots follow the word slots."""
    for batch in slices(batches, "text"):
        n = batch.num_rows
        doc, slot = _word_slots(batch.column("text"))
        pair_doc, pair = _byte_pairs(batch.column("text"))
        keys, counts = np.unique(pair_doc * PAIR_SLOTS + pair, return_counts=True)
        total = np.maximum(np.bincount(pair_doc, minlength=n), 1)
        docs = np.r_[doc, keys // PAIR_SLOTS]
        order = np.argsort(docs, kind="stable")
        slots = np.r_[slot, WORD_SLOTS + keys % PAIR_SLOTS][order]
        values = np.r_[np.ones(len(doc)), PAIR_SCALE * counts / total[keys // PAIR_SLOTS]][order]
        offsets = np.searchsorted(docs[order], np.arange(n + 1)).astype(np.int32)
        yield pa.record_batch({
            "grade": batch.column("grade"),
            "slots": pa.ListArray.from_arrays(offsets, pa.array(slots, pa.int32())),
            "values": pa.ListArray.from_arrays(offsets, pa.array(values, pa.float32()))})


def fit(documents: DataFrame, ratings: DataFrame, grades: int,
        sample: int = SAMPLE_DOCUMENTS) -> OrdinalModel:
    """Fit the model on at most ``sample`` rated documents, chosen by a hash of the id.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``grades - 1``. Of several
    ratings the lowest counts; those without an id or grade are left out.
    """
    chosen = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL")
              .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("grade", "text")
            .mapInArrow(_features, "grade int, slots array<int>, values array<float>").toArrow())
    rows = rows.combine_chunks()
    grade = rows["grade"].to_numpy().astype(np.int64)
    if not len(grade):
        return OrdinalModel(np.zeros(WORD_SLOTS), np.zeros(PAIR_SLOTS), np.zeros(grades - 1))
    lengths = np.diff(np.r_[0, np.cumsum([len(x) for x in rows["slots"].to_pylist()])])
    doc = np.repeat(np.arange(len(grade)), lengths)
    slots = rows["slots"].combine_chunks().flatten().to_numpy()
    values = rows["values"].combine_chunks().flatten().to_numpy().astype(np.float64)
    used, slots, times = np.unique(slots, return_inverse=True, return_counts=True)
    # What few of the rated documents hold says nothing about others.
    common = times >= LEAST_DOCUMENTS
    seen, used = common[slots], used[common]
    doc, slots, values = doc[seen], (np.cumsum(common) - 1)[slots[seen]], values[seen]
    weights, thresholds = _optimise(doc, slots, values, grade, len(used), grades)
    full = np.zeros(WORD_SLOTS + PAIR_SLOTS)
    full[used] = weights
    return OrdinalModel(full[:WORD_SLOTS], full[WORD_SLOTS:], thresholds)


def _optimise(doc, slots, values, grade, n_slots, grades):
    """Maximise the likelihood of the grades by adaptive gradient steps.

    The first threshold is free and each further one lies a positive gap above,
    so they stay in order.
    """
    n = len(grade)
    w, cuts = np.zeros(n_slots), np.zeros(grades - 1)
    share = np.array([np.mean(grade >= k) for k in range(1, grades)]).clip(0.01, 0.99)
    start = np.maximum.accumulate(np.log((1 - share) / share) + 1e-3 * np.arange(grades - 1))
    cuts[0], cuts[1:] = start[0], np.log(np.maximum(np.diff(start), 1e-3))
    moments = [np.zeros(n_slots), np.zeros(n_slots), np.zeros(grades - 1), np.zeros(grades - 1)]
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -35, 35)))
    rows = np.arange(n)
    for step in range(1, EPOCHS + 1):
        theta = np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])])
        score = np.bincount(doc, values * w[slots], minlength=n)
        reach = np.c_[np.ones(n), sigmoid(score[:, None] - theta), np.zeros(n)]
        slope = reach * (1 - reach)
        p = np.maximum(reach[rows, grade] - reach[rows, grade + 1], 1e-12)
        up, down = slope[rows, grade] / p, slope[rows, grade + 1] / p
        g_score = (up - down) / n
        g_theta = np.array([-np.sum(up[grade == k]) + np.sum(down[grade == k - 1])
                            for k in range(1, grades)]) / n
        g_cuts = np.cumsum(g_theta[::-1])[::-1] * np.r_[1.0, np.exp(cuts[1:])]
        g_w = np.bincount(slots, values * g_score[doc], minlength=n_slots) - DECAY * w
        for x, g, m, v in ((w, g_w, *moments[:2]), (cuts, g_cuts, *moments[2:])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w, np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])])


def grade_documents(documents: DataFrame, model: OrdinalModel,
                    least_probability: float = 0.5) -> DataFrame:
    """Every column of ``documents`` in the struct ``row``, with the model's judgement.

    ``expected_grade`` is the mean grade, ``top_probability`` the probability of
    the top grade, and ``kept`` whether that is ``least_probability`` or more. An
    empty or NULL text has no features and is judged by the thresholds alone.
    """
    def judge(batches):
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            n = batch.num_rows
            doc, slot = _word_slots(texts)
            score = np.bincount(doc, model.words[slot], minlength=n)
            doc, pair = _byte_pairs(texts)
            score += PAIR_SCALE * np.bincount(doc, model.pairs[pair], minlength=n) / np.maximum(
                np.bincount(doc, minlength=n), 1)
            reach = model.reaching(score)
            yield pa.record_batch({
                "row": batch.column("row"), "expected_grade": pa.array(reach.sum(1)),
                "top_probability": pa.array(reach[:, -1]),
                "kept": pa.array(reach[:, -1] >= least_probability)})

    rows = documents.select(F.struct("*").alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(judge, f"row {kind}, expected_grade double, "
                           "top_probability double, kept boolean")


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for toxic documents, 1 for poor ones, 2 for good ones."""
    return labels.select("doc_id", F.expr(
        "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END")
        .alias("grade"))


def drop_poor(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that more likely than not are of the top grade, columns unchanged."""
    model = fit(documents, label_grades(labels), 3)
    return grade_documents(documents, model).where("kept").select("row.*")
