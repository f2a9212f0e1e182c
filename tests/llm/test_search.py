"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from storefront.llm import search


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def one_by_one(documents, items):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc is not None, doc or 0, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scored)[:10], 1)]
    return out


@pytest.mark.parametrize("postings", [300, 4_000_000])
def test_ranking(spark, odd_documents, monkeypatch, postings):
    monkeypatch.setattr(search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(search, "_FIRST_READ", 2)
    pick = random.Random(3)
    word = lambda: f"W{int(pick.paretovariate(0.7)) % 200}é"
    rows = [(r["doc_id"], r["text"]) for r in odd_documents.collect()]
    rows += [(i, " ".join(word() for _ in range(pick.randint(1, 60)))) for i in range(100, 500)]
    rows += [(i, "w1é, w2é") for i in range(600, 630)]
    items = [(i, " ".join(word() for _ in range(8))) for i in range(12)]
    items += [(20, "ONE two"), (21, None), (22, ""), (23, "absent"), (None, "w1é")]
    found = search.rank_documents(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), item_chars=200)
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(one_by_one(rows, items), key=key)


def test_nothing_to_rank(odd_documents, no_documents):
    items = odd_documents.selectExpr("doc_id AS item_id", "text")
    assert search.rank_documents(no_documents, items).count() == 0
    assert search.rank_documents(odd_documents, items.limit(0)).count() == 0
