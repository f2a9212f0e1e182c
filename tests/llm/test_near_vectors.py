"""Near-duplicate vectors against a comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest

from storefront.llm.near_vectors import THRESHOLD, near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, row string, size int"


def every_pair(rows):
    """Links and smallest reachable id of each row, from all pairs."""
    links = [set() for _ in rows]
    unit = []
    for _, v, label, *_ in rows:
        v = np.array([np.nan if x is None else np.float32(x) for x in v or []], np.float64)
        good = label is not None and len(v) and np.isfinite(v).all() and np.linalg.norm(v) > 0
        unit.append(v / np.linalg.norm(v) if good else None)
    for i, x in enumerate(unit):
        for j in range(i):
            y = unit[j]
            if x is not None and y is not None and rows[i][2] == rows[j][2] and len(x) == len(y) \
                    and x @ y >= THRESHOLD:
                links[i].add(j)
                links[j].add(i)
    smallest = [r[0] for r in rows]
    for _ in rows:
        smallest = [min([smallest[i], *(smallest[j] for j in links[i])]) for i in range(len(rows))]
    return [(r[0], len(near), low) for r, near, low in zip(rows, links, smallest)]


def made_up_vectors():
    """Scattered vectors, a large group of near copies, a chain, and odd rows."""
    random = np.random.default_rng(5)
    out = [random.normal(size=16) for _ in range(150)]
    centre = random.normal(size=16)
    out += [centre + random.normal(size=16) * s for s in np.linspace(0.01, 0.35, 150)]
    out += [np.r_[np.cos(a), np.sin(a), np.zeros(14)] for a in np.linspace(0, 3, 12)]
    rows = [(i * 7 % 1009, [float(x) for x in v], i % 2 if i < 150 else 1)
            for i, v in enumerate(out)]
    rows += [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [], 1), (5003, [None] * 16, 1),
             (5004, [float("nan")] * 16, 1), (5005, rows[0][1], None), (5006, [1.0, 2.0], 1),
             (5007, [2.0, 4.0], 1), rows[3], rows[3]]
    return [(*r, "x", 3) for r in rows]


@pytest.mark.parametrize("tile_rows", [7, 8192])
def test_links_match_every_pair(spark, tile_rows):
    rows = made_up_vectors()
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA), tile_rows=tile_rows).collect()
    expected = sorted(every_pair(rows))
    found = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found)
    assert [r[0] for r in found] == [r[0] for r in expected]
    have, all_links = sum(r[1] for r in found), sum(r[1] for r in expected)
    # Never a link too many, and almost none missing.
    assert all(f[1] <= e[1] for f, e in zip(found, expected))
    assert have >= 0.98 * all_links
    assert np.mean([f == e for f, e in zip(found, expected)]) > 0.95


def test_no_vectors(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_link_at_the_threshold_is_missed(spark):
    """Made-up pairs just above the threshold, whose halves have different nearest pivots."""
    random = np.random.default_rng(11)
    rows = []
    for i in range(600):
        x, y = random.normal(size=(2, 16))
        x /= np.linalg.norm(x)
        y -= (y @ x) * x
        y /= np.linalg.norm(y)
        near = (THRESHOLD + 0.0005) * x + np.sqrt(1 - (THRESHOLD + 0.0005) ** 2) * y
        rows += [(2 * i, [float(v) for v in x], 1, "x", 3), (2 * i + 1, [float(v) for v in near], 1, "x", 3)]
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA), tile_rows=100).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == \
        sorted(every_pair(rows))
