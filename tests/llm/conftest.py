"""Small document tables, made up for the tests, with every kind of odd row."""

from __future__ import annotations

import pytest

BASE = "one two three four five six seven eight nine ten eleven twelve "
LONG = " ".join(f"word{i}" for i in range(30_000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Ids and texts with NULLs, repeats and extremes, and columns with clashing names."""
    rows = [(1, BASE), (2, BASE.replace(" ", "\n")), (2, BASE.replace(" ", "\n")), (3, None),
            (4, ""), (None, BASE), (5, "Short TEXT"), (6, "short  text"), (7, LONG),
            (8, LONG + " more"), (9, " \t\n"), (None, None), (10, "straße Ünïcode 漢字 " * 3)]
    return spark.createDataFrame(
        [(i, t, None if i == 5 else f"s{(i or 0) % 3}", i, "x") for i, t in rows],
        "doc_id long, text string, source string, digest long, row string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
