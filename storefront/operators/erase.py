"""Taking customers out of a table that holds or refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookups import UNKNOWN_KEY, lookup_key

# Tables whose rows are about a customer and vanish; others only lose the reference.
ABOUT_CUSTOMERS = frozenset({"customers", "dim_customer", "customer_moves"})


def customer_column(rows: DataFrame) -> str | None:
    """The column by which a table refers to customers."""
    return next((c for c in ("customer_id", "customer_key") if c in rows.columns), None)


def mark_erased(rows: DataFrame, erased: DataFrame, count: int) -> DataFrame:
    """Add ``_hit``: whether a row belongs to one of the ``count`` distinct erased customers."""
    column = customer_column(rows)
    ids = erased.select(column, F.lit(1).cast("bigint").alias("_hit"))
    return (lookup_key(rows, column, ids, column, "_hit", "_hit", count)
            .withColumn("_hit", F.col("_hit") == 1))


def drop_erased(marked: DataFrame, name: str) -> DataFrame:
    """Take the marked customers out of table ``name``.

    Rows about them vanish.  Elsewhere their id becomes NULL, their key that of the unknown
    member, and the text of a review NULL.
    """
    if name in ABOUT_CUSTOMERS:
        return marked.where("NOT _hit").drop("_hit")
    column = customer_column(marked)
    blank = {column: F.lit(UNKNOWN_KEY if column == "customer_key" else None)}
    if "review_text" in marked.columns:
        blank["review_text"] = F.lit(None)
    return marked.withColumns({c: F.when(~F.col("_hit"), F.col(c)).otherwise(value)
                               for c, value in blank.items()}).drop("_hit")


def forget(rows: DataFrame, name: str, erased: DataFrame | None) -> DataFrame:
    """Rows to load into table ``name``, without the customers erased before."""
    if erased is None or customer_column(rows) is None:
        return rows
    return drop_erased(mark_erased(rows, erased, erased.count()), name).select(*rows.columns)
