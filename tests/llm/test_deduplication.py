from __future__ import annotations

import random
from itertools import combinations

from storefront.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from storefront.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(spark):
    # Made-up texts: chains of copies with more and more words changed.
    rng, rows = random.Random(3), []
    for family in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(4, 120))]
        for _ in range(8):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = f"new{len(rows)}"
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {
        i: (len(sets[i]), group[i]) for i in range(len(rows))}


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    group = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in rows}
    assert group[2, 8] == group[None, 8] == 1 and group[6, 1] == 5 and group[8, 29_997] == 7
    assert group[3, 0] == 3 and group[4, 0] == 4 and group[None, 0] is None
    kept = drop_near_duplicates(odd_documents)
    assert kept.schema == odd_documents.schema
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"]) == [1, 3, 4, 5, 7, 9, 10]
    assert near_duplicate_groups(no_documents).count() == 0
    assert drop_near_duplicates(no_documents).count() == 0


def test_exact_copies_of_odd_rows(odd_documents, no_documents):
    rows = mark_exact_copies(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"]}
    assert by_id[2]["keep_id"] == 1 and by_id[2]["group_size"] == 4
    # NULL and empty texts are equal; white space alone is not empty.
    assert by_id[4]["keep_id"] == 3 and by_id[4]["group_size"] == 3 and by_id[9]["kept"]
    assert not by_id[6]["kept"] is by_id[5]["kept"] or by_id[6]["group_size"] == 1
    groups = {r["text_sha256"] for r in rows}
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(groups)
    assert {1, 3} <= {r["doc_id"] for r in kept.collect()}
    assert mark_exact_copies(no_documents).count() == drop_exact_copies(no_documents).count() == 0
