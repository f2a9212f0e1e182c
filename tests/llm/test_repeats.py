"""Texts that repeat one thing very often, made up for the tests."""

from __future__ import annotations

import time

import numpy as np

from storefront.llm import personal_data
from storefront.llm.decontaminate import benchmark_overlap
from storefront.llm.exact_dedup import COPY_SPREAD, mark_exact_copies
from storefront.llm.licenses import license_report, scan_licenses


def test_one_word_over_and_over(spark):
    docs = spark.createDataFrame([(1, "ha " * 20_000), (2, "ho " * 30)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ha " * 20_000), (2, "ha " * 12)], "item_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["n_items"]) for r in benchmark_overlap(docs, items).collect()}
    assert found == {1: (20_000, 2), 2: (0, 0)}


def test_many_addresses():
    text = "".join(f"write to user{i}@mail.example today\n" for i in range(20_000))

    class Unsure:
        def probabilities(self, slots):
            return np.zeros((*slots.shape[:2], len(personal_data.KINDS)))

    started = time.monotonic()
    known, spans = personal_data.find_spans(text, Unsure())
    assert len(known) == 20_000 and spans == sorted(known)
    assert time.monotonic() - started < 60


def test_many_license_phrases(spark):
    texts = {1: "the MIT license. " * 50_000, 2: "x " * 300 + "apache license, mit license " * 130}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    started = time.monotonic()
    found = {r["doc_id"]: r for r in license_report(docs).collect()}
    assert time.monotonic() - started < 60
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (50_000, 1, 149_998)
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"]) == (260, 300, 818)
    assert found[2]["base_labels"] == "apache,mit"
    row = scan_licenses(docs.where("doc_id = 2")).first()
    for part in (row["phrases"], row["detections"]):
        assert len(part) >= 260
        assert {texts[2][p["start"]:p["end"]] for p in part} == {"apache license", "mit license"}


def test_many_copies_of_one_text(spark):
    # More copies than tasks they are spread over, some ids twice, beside pairs of other texts.
    rows = [(i % 900, "same  text") for i in range(1_000)] + [(2_000 + i, f"t{i // 2}") for i in range(20)]
    found = mark_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert COPY_SPREAD < 900 and len(found) == len(rows)
    assert {(r["keep_id"], r["group_size"]) for r in found if r["doc_id"] < 900} == {(0, 1_000)}
    assert {(r["keep_id"], r["group_size"]) for r in found if r["doc_id"] >= 2_000} == {
        (2_000 + i, 2) for i in range(0, 20, 2)}
    assert sum(r["kept"] for r in found) == 11
