"""Change-detection hash of a dimension row's tracked attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: str | Column) -> Column:
    """Lower-case hex MD5 of the tracked values joined by ``|``.

    NULL becomes empty text before joining (``concat_ws`` would skip it and
    shift the fields); integers render plainly and decimals with their scale
    (``0.50``).  The separator is not escaped, so the format stays comparable
    with hashes written earlier.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in columns]
    return F.md5(F.concat_ws("|", *parts))
