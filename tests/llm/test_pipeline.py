"""The corpus pipeline keeps clean documents and drops what each stage is there for."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, _id string, row map<string,long>"


def write_tables(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, SCHEMA),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id string, text string")):
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def text(rng, words=60):
    return " ".join(f"w{rng.randrange(900)}" for _ in range(words))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents that each stage leaves of a small corpus made up for the tests."""
    rng = random.Random(11)
    texts = {i: text(rng) + (" rubbish" if i % 4 == 3 else " fine") for i in range(80)}
    item = text(rng, 14)
    texts |= {100: texts[0].replace(" ", "\t\n"), 101: texts[0], 102: texts[1] + " end",
              103: f"{texts[2][:90]} {item} {text(rng)} fine", 104: " ".join([text(rng, 20_000), "fine"])}
    documents = [(i, t, "abc"[i % 3] if i % 5 else None, None, {"x": i}) for i, t in texts.items()]
    labels = [(i, int(i % 4 != 3), 0) for i in range(80)] + [(None, 1, None), (5, None, None), (999, 0, 1)]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), documents, labels,
                          [("q1", item), ("q2", None), (None, "")])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        left[name] = docs
    return left


def ids(docs):
    return sorted(r["doc_id"] for r in docs.select("doc_id").collect())


def test_each_stage_drops_its_own(stages):
    good = [i for i in range(80) if i % 4 != 3]
    assert ids(stages["quality classifier"]) == good + [100, 101, 102, 103, 104]
    assert ids(stages["exact dedup"]) == good + [102, 103, 104]
    assert ids(stages["near dedup"]) == good + [103, 104]
    assert ids(stages["benchmark decontamination"]) == good + [104]


def test_mix_repeats_whole_documents(stages):
    before = {r["doc_id"]: r["text"] for r in stages["benchmark decontamination"].collect()}
    mixed = stages["source mix"].collect()
    assert mixed and all(before[r["doc_id"]] == r["text"] for r in mixed)
    assert max(ids(stages["source mix"]).count(i) for i in before) <= 2


def test_columns_stay(stages):
    assert {docs.schema.simpleString() for docs in stages.values()} == {
        stages["documents"].schema.simpleString()}


def test_rows_without_text_or_id(spark, tmp_path):
    # Made-up rows without anything to judge, and no labels or benchmark at all.
    rows = [(None, None, None, None, None)] * 3 + [(1, "", "a", None, None), (1, "", "a", None, None)]
    folder = write_tables(spark, tmp_path, rows, [], [])
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
    assert found.where("text <> ''").count() == 0


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count() == 0
