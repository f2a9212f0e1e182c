"""Source rows that never reach the warehouse, kept with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleanse import dedup_latest, split_repeated
from ..sources.io import write_table
from ..sources.tables import AUDIT_BRONZE, BY_SOURCE
from .refresh import Gold, StageFailed, load_objects
from .silver import SILVER_RULES

OUTCOMES = ("invalid", "duplicate", "orphan", "loaded")


def _parents(gold: Gold, table: str) -> tuple[str, DataFrame] | None:
    """The column that leads a row to its parent, and the parents that are there."""
    orders = gold.silver("orders").select("order_id").hint("merge")
    if table in ("order_items", "payments", "shipments"):
        return "order_id", orders
    if table == "order_returns":
        lines = gold.silver("order_items").select("order_item_id", "order_id")
        return "order_item_id", (lines.join(orders, "order_id", "left_semi")
                                 .select("order_item_id").hint("merge"))
    return None


def rejected_rows(gold: Gold, table: str, bronze_path: str) -> DataFrame:
    """The rows of one Bronze table that were not loaded, with their outcome.

    ``invalid`` rows fail the rule of the table, ``duplicate`` rows lost to another
    row of their key, and ``orphan`` rows have no parent in Silver.  A row is told
    from its copies by its place in the file, so no key gathers its rows in one task.
    Only rows whose key repeats are compared with each other, and only the ids of
    parents with those in Silver.
    """
    spec = BY_SOURCE[table]
    place = ["_file", "_row"]
    rows = gold.spark.read.parquet(bronze_path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    rule = SILVER_RULES[spec.silver]
    valid = F.lit(True) if rule is None else F.coalesce(rule(), F.lit(False))
    ties = [c for c in spec.columns if c != spec.key]
    once, again = split_repeated(rows.where(valid), spec.key)
    # Paths compress to almost nothing, which hides from Spark how large they are in memory.
    kept = (dedup_latest(again, spec.key, ties + place)
            .select(*place, F.lit(True).alias("_kept")).hint("merge"))
    again = again.join(kept, place, "left")

    def rejected(found: DataFrame, outcome: str) -> DataFrame:
        return found.select(F.lit(table).alias("table_name"), F.lit(outcome).alias("outcome"),
                            *spec.columns, *AUDIT_BRONZE)

    out = (rejected(rows.where(~valid), "invalid")
           .unionByName(rejected(again.where("_kept IS NULL"), "duplicate")))
    parents = _parents(gold, table)
    if parents is None:
        return out
    column, found = parents
    missing = (rows.where(valid).select(column).distinct().join(found, column, "left_anti")
               .select(F.col(column).alias("_missing")))
    loaded = once.unionByName(again.where("_kept").drop("_kept"))
    return out.unionByName(rejected(
        loaded.join(missing, F.col(column).eqNullSafe(F.col("_missing")), "left_semi"), "orphan"))


def quarantine_rejects(gold: Gold, bronze_run_id: str) -> DataFrame:
    """Write the rejected rows of every source table and count all rows by outcome.

    The rows lie beside the run's other tables, in its ``quarantine`` stage, with all
    source values unchanged.  Every table has a count for every outcome.
    """
    wh = gold.wh
    bronze = wh.stage_tables(bronze_run_id, "bronze") or {}
    written = wh.stage_tables(bronze_run_id, "quarantine")
    if written is None:
        def load(name: str) -> tuple[str, int]:
            path = wh.new_table_path(bronze_run_id, "quarantine", name)
            return path, write_table(rejected_rows(gold, name, bronze[name][0]), path)

        results = load_objects(wh, list(bronze), load)
        errors = [f"{n}: {r[4]}" for n, r in results.items() if r[4] is not None]
        if errors:
            raise StageFailed(f"quarantine {bronze_run_id}: {'; '.join(errors)}")
        written = {n: (r[2], r[3]) for n, r in results.items()}
        wh.mark_stage(bronze_run_id, "quarantine", written)

    # All rows start as loaded; each rejected one moves to its own outcome.
    counts = gold.spark.createDataFrame(
        [(name, outcome, total if outcome == "loaded" else 0)
         for name, (_, total) in bronze.items() for outcome in OUTCOMES],
        "table_name string, outcome string, n bigint")
    for path, _ in written.values():
        moved = gold.spark.read.parquet(path).groupBy("table_name", "outcome").count()
        moves = F.array(F.struct("outcome", F.col("count").alias("n")),
                        F.struct(F.lit("loaded").alias("outcome"), (-F.col("count")).alias("n")))
        counts = counts.unionByName(moved.select("table_name", F.inline(moves)))
    return counts.groupBy("table_name", "outcome").agg(F.sum("n").alias("row_count"))
