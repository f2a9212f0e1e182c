"""Text standardisation as built-in Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after white space or any ASCII punctuation except the apostrophe.
_WORD_BREAK = r"([\s!-&(-/:-@\[-`{-~])"
# Marker placed after each break so that initcap, which only splits on the
# space character, also starts a word there; removed afterwards.
_MARK = "\u0001 "


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and newlines stay."""
    return F.trim(col_of(c))


def title_case(c: str | Column) -> Column:
    """Trimmed text with each word capitalised and the rest lower-cased.

    ``mary-jane o'neil`` becomes ``Mary-Jane O'neil``; case mapping follows
    Unicode rules (``ÅSA`` becomes ``Åsa``).
    """
    marked = F.regexp_replace(trim_spaces(c), _WORD_BREAK, "$1" + _MARK)
    return F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))


def upper_trim(c: str | Column) -> Column:
    return F.upper(trim_spaces(c))


def lower_trim(c: str | Column) -> Column:
    return F.lower(trim_spaces(c))
