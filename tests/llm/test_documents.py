from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefront.llm import (decontaminate, language_model, licenses, mixing, personal_data,
                            quality)


def test_benchmark_windows(spark, odd_documents, no_documents):
    # Made-up items: a passage, a short item, one that no text holds, and empty ones.
    benchmark = spark.createDataFrame(
        [(1, "X! Two, three four five six seven eight nine ten eleven y"), (2, "short text"),
         (3, "ten nine"), (4, None), (5, "")], "item_id long, text string")
    rows = decontaminate.benchmark_overlap(odd_documents, benchmark).collect()
    assert len(rows) == odd_documents.count()
    hits = {r["doc_id"]: (r["n_hit"], r["n_items"]) for r in rows if r["doc_id"]}
    assert hits[1] == hits[2] == (10, 1) and hits[5] == hits[6] == (2, 1)
    assert all(hits[i] == (0, 0) for i in (3, 4, 7, 8, 9, 10))
    kept = decontaminate.drop_contaminated(odd_documents, benchmark)
    assert kept.schema == odd_documents.schema and kept.where("doc_id IN (1, 2, 5, 6)").count() == 0
    assert kept.count() == odd_documents.count() - 6
    assert decontaminate.benchmark_overlap(no_documents, benchmark).count() == 0
    assert decontaminate.drop_contaminated(odd_documents, benchmark.limit(0)).count() == len(rows)


def test_mix_fills_sources_up_to_their_limit(spark, odd_documents, no_documents):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 900)], "source string, size long")
    # 3000 words by weights 3, 1, 2: "a" stops at 200, the rest is shared 1 to 2, where NULL
    # stops at 1800.
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 200, "b": 1000, None: 1800})
    rows = mixing.mix_report(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(odd_documents).collect()))
    mixed = mixing.mix_sources(odd_documents)
    assert mixed.columns == odd_documents.columns
    words = sum(len((r["text"] or "").split()) for r in mixed.collect())
    assert words == sum(r["taken"] for r in rows)
    assert mixing.mix_report(no_documents).count() == mixing.mix_sources(no_documents).count() == 0


def test_quality_on_held_out_texts(spark, odd_documents):
    # Made-up ratings: one bad word makes a text poor.
    text = lambda i: f"w{i % 17} w{i % 5} good words here" + (" rubbish" if i % 3 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    ratings = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(2).alias("grade"))
    model = quality.fit(docs, ratings.where("doc_id < 300"), 3)
    assert np.all(np.diff(model.thresholds) > 0)
    judged = quality.grade_documents(docs.where("doc_id >= 300"), model).collect()
    assert all(r["kept"] == (r["row"]["doc_id"] % 3 != 0) for r in judged)
    assert quality.grade_documents(odd_documents, model).count() == odd_documents.count()
    none = quality.fit(docs, ratings.limit(0), 3)
    assert quality.grade_documents(docs.limit(0), none).count() == 0


def test_license_statements(spark, odd_documents, no_documents):
    docs = spark.createDataFrame([
        (1, "Été: Released under the MIT-License. See the Apache  License, version 2.0"),
        (2, "SPDX-License-Identifier: GPL-3.0"), (3, "permit licensee"), (4, "summit license")],
        "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licenses.license_report(docs).collect()}
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (2, 4, 8)
    assert rows[1]["base_labels"] == "apache,mit" and rows[1]["labels"] == "apache,apache-2.0,mit"
    assert rows[2]["labels"] == "gpl-3.0" and rows[2]["score"] == 1.0 and rows[2]["n_base"] == 0
    assert rows[3]["labels"] == rows[4]["labels"] == "" and rows[3]["n_words"] == 2
    assert licenses.license_report(odd_documents).where("labels = '' AND score = 0").count() == 13
    assert licenses.license_report(no_documents).count() == 0


def test_license_statements_stand_alone_and_wrap(spark):
    # Made-up statements without any other word of licensing around them.
    statements = [(label, re.sub(r"\(\?:(.*?)\|.*?\)", r"\1", text).replace(" ?", " "))
                  for label, _, text in licenses.NOTICES]
    statements += [("gpl-3.0", "released under GPLv3"), ("cc-by-sa-4.0", "CC BY-SA 4.0"),
                   ("wtfpl", "WTFPL"), ("gpl-3.0", "GNU General Public License version 3"),
                   ("cc-by-sa-4.0", "Creative Commons Attribution ShareAlike 4.0"),
                   ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
                   ("mpl-2.0", "opensource.org/licenses/MPL-2.0")]
    rows = []
    for label, text in statements:
        gaps = [i for i, c in enumerate(text) if c == " "]
        rows += [(label, text), (label, text.replace(" ", "\n * "))]
        rows += [(label, text[:i] + "\n# " + text[i + 1:]) for i in gaps]
    found = licenses.license_report(spark.createDataFrame(rows, "doc_id string, text string"))
    missed = found.where(~F.array_contains(F.split("labels", ","), F.col("doc_id")))
    assert found.count() == len(rows) and missed.collect() == []
    # Every keyword is part of what its name matches, in its shortest and longest form.
    for label, keyword, name in licenses.LICENSES:
        for form in (re.sub(r"\(\?:(?:[^()]|\(.*?\))*\)\?", "", name), name):
            assert keyword.strip() in form, label


def test_personal_data(spark, odd_documents):
    # Made-up addresses and numbers.
    text = "é jo@mail.example.com or +1 (555) 555-0100, 4111 1111 1111 1111 via 10.0.0.1 not 10.0.0.999"
    docs = spark.createDataFrame([(i, f"{text} {i}") for i in range(3)], "doc_id long, text string")
    row = personal_data.personal_data_report(docs).orderBy("doc_id").first()
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    assert row["spans"].startswith("email:2:21,phone:25:42,card:44:63,ip:68:76")
    assert personal_data.personal_data_report(odd_documents).where("n_ip = 0").count() == 13
    assert personal_data.pattern_spans("0" * 100_000) == []
    # The segments of every cut of a passage have probabilities that add up.
    model = personal_data.SegmentModel(np.zeros((personal_data.SLOTS, 4)))
    likely = model.probabilities(personal_data._segments(["7"]))
    assert likely.sum() == pytest.approx(4 / 5)


def test_passages_hold_whole_addresses():
    # Made-up addresses that reach far to either side of the @.
    for address in ("jane.doe @ mail.department.university.example.edu",
                    "bartholomew.montgomery.fitzgerald @ example.com"):
        text = f"Please write to {address} soon.\nThen wait."
        [(start, tokens)] = personal_data.passages(text)
        assert address + " soon" in "".join(tokens) and text.startswith("".join(tokens), start)
        known = [f"Please write to {address.replace(' @ ', '@')} soon {'x' * i}." for i in range(100)]
        at = text.index(address)
        assert personal_data.find_spans(text, personal_data.train(
            personal_data.examples_of(known)))[1] == [
            (at, 0, at + len(address))]


def test_rare_kinds_have_examples(spark):
    # Made-up texts: all hold digits, and one in a thousand a card number.
    docs = spark.range(3000).select(F.when(F.col("id") % 1000 == 7, F.concat(
        F.lit("card 4111 1111 1111 1111 of "), "id")).otherwise(F.concat(
            F.lit("call +1 555 555 0100 x "), "id")).alias("text"))
    kinds = Counter(kind for _, kind, *_ in personal_data.sample_spans(docs))
    assert kinds == {2: 3, 3: personal_data.EXAMPLES}


def test_text_probabilities(spark, odd_documents, no_documents):
    training = F.col("doc_id") != 5
    rows = language_model.score_texts(odd_documents, training).collect()
    assert len(rows) == odd_documents.count()
    texts = [(r["doc_id"], [w.lower() for w in (r["text"] or "").split()] + [None])
             for r in odd_documents.collect()]
    counts = Counter(w for i, ws in texts if i not in (None, 5) for w in ws)
    n, v = sum(counts.values()), len(counts)
    expected = {i: sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws) for i, ws in texts if i}
    assert {r["doc_id"]: r["base_score"] for r in rows if r["doc_id"]} == pytest.approx(expected)
    assert all(r["train_tokens"] == n and r["score"] < 0 for r in rows)
    assert language_model.score_texts(no_documents, training).count() == 0


def test_long_unknown_words_lower_the_score(spark):
    # Made-up words: the longest ones are less likely than any float can say.
    docs = spark.createDataFrame([(0, "some plain words to learn from"), (1, "q7"), (2, "q7" * 25),
                                  (3, "q7" * 500), (4, "漢字" * 500)], "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") == 0).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert score[2] < score[1] - 48 and score[3] < score[2] - 950 and score[4] < -1000


def test_letter_probabilities_add_up():
    codes = np.array([5, 64 * 5 + 6, 64 * 64 * 3 + 7, 64 ** 3 * 9 + 1])
    chances = 10 ** language_model.fit_letters(codes, np.array([3, 40, 1, 1000])).astype(float)
    whole = chances.reshape(-1, 64) @ language_model._BYTES_OF
    assert whole == pytest.approx(np.ones(64 ** 3), abs=1e-3)


def test_words_are_predicted_from_the_word_before(spark):
    # Made-up sentences; the two held-out texts have the same words, one of them in disorder.
    docs = spark.createDataFrame(
        [(i, f"the cat {i % 7} sat on a mat and the dog {i % 5} ran to a tree") for i in range(200)]
        + [(1000, "the cat 3 sat on a mat"), (1001, "mat on 3 the a sat cat")],
        "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") < 1000).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == 202 and score[1000] > score[1001] + 5


def test_probabilities_after_a_word_add_up(monkeypatch):
    # Made-up words; a small group size spreads the common ones over several groups.
    words = np.random.default_rng(1).zipf(1.5, 5000).clip(max=99).astype(np.uint64)
    keys, counts = np.unique(words, return_counts=True)
    keys, counts = keys[np.argsort(-counts)], np.sort(counts)[::-1]
    pairs = {"context": np.r_[words[-1], words[:-1]], "word": words,
             "place": np.zeros(5000, np.int32), "learnt": np.ones(5000, bool),
             "spelled": np.zeros(5000, np.float32)}
    for size in (language_model.GROUP_PAIRS, 1000):
        monkeypatch.setattr(language_model, "GROUP_PAIRS", size)
        head = language_model._Head(keys.astype(np.int64), counts, 5000)
        packed = head.packed(pairs | {k: head.codes(pairs[k]) for k in ("context", "word")}, 0).to_pylist()
        assert len(packed) == head.groups == (5 if size == 1000 else 1)
        groups = [language_model._Restaurants([row], head) for row in packed]
        opened = np.zeros(len(keys) + 1)
        for group in groups:
            group.seat(head.chances[head.places(group.words)], 0.7, None, 6)
            np.add.at(opened, group.places[group.context], group.tables)
        own, share = np.zeros(len(keys)), np.zeros(len(keys))
        for group in groups:
            group.opened = opened[group.places]
            found, rest = group.predict(group.contexts[group.context], group.words[group.word])
            np.add.at(own, group.places[group.context], found)
            share[group.places[group.context]] = rest
        assert own + share == pytest.approx(np.ones(len(keys)))
