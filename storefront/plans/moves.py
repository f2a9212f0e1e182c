"""Customer moves that are reported after they took effect.

A move enters the customer history at its true time, and the facts since then point to
the version that was valid.  All moves ever reported are kept, so the history doesn't
depend on the order in which they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunContext, shared_dir
from ..functions.dates import ntz
from ..functions.hashing import row_hash
from ..operators.erase import forget
from ..operators.scd import changes_of, moved_validity, restate_history
from ..operators.sizing import broadcast_if_small
from ..sources.io import write_table
from .dimensions import CUSTOMER_TRACKED
from .facts import FACT_BUILDERS
from .refresh import (GOLD_LOG_SCHEMA, Gold, Warehouse, gold_of_run, log_stage, rewrite_rows)

MOVES_DDL = "customer_id bigint, effective_at timestamp_ntz, city string"


def _store_moves(wh: Warehouse, customers: DataFrame, moves: DataFrame, run: RunContext) -> None:
    """Keep the reported moves, and those that the loaded history of these customers shows."""
    columns = ["customer_id", "effective_at", "city"]
    moves = forget(moves.select(*columns).dropna(), "customer_moves", wh.erased())
    loaded = changes_of(customers.join(moves, "customer_id", "left_semi"), "customer_id", "city")
    path = wh.new_table_path(run.run_id, "moves", "customer_moves")
    rows = write_table(moves.unionByName(loaded).distinct(), path)
    wh.mark_stage(run.run_id, "moves", {"customer_moves": (path, rows)})


def _rekey_facts(wh: Warehouse, base: Gold, before: DataFrame, after: DataFrame,
                 run: RunContext) -> None:
    """Give facts the customer version that now applies; all other rows stay as they are."""
    spans = moved_validity(before, after, "customer_id", "customer_key").checkpoint()
    spans = broadcast_if_small(spans, spans.count())

    def load(name: str) -> tuple[str, int]:
        event = FACT_BUILDERS[name][1]
        within = (F.col("customer_key") == F.col("_key")) & (F.col(event) >= F.col("_from")) & (
            F.col("_to").isNull() | (F.col(event) < F.col("_to")))
        now = {"customer_key": F.col("_now"), "_fact_loaded_at": ntz(run.as_of),
               "_fact_run_id": F.lit(run.run_id)}

        def mark(rows: DataFrame) -> DataFrame:
            return rows.join(spans, within, "left").withColumn("_hit", F.col("_key").isNotNull())

        def change(rows: DataFrame) -> DataFrame:
            return (rows.withColumns({c: F.when(F.col("_hit"), v).otherwise(F.col(c))
                                      for c, v in now.items()})
                    .drop("_hit", *spans.columns))

        return rewrite_rows(wh, (base.path(name), base.rows(name)),
                            wh.new_table_path(run.run_id, "gold", name), event, mark, change)

    log_stage(wh, "gold_facts", "facts", run, list(FACT_BUILDERS), load, GOLD_LOG_SCHEMA)


def enter_moves(wh: Warehouse, loaded: RunContext, moves: DataFrame, run: RunContext) -> Gold:
    """Enter ``moves`` (customer_id, effective_at, city) into the warehouse that ``loaded`` left.

    Moves with a NULL are left out.  One to the city where the customer lives already opens
    no version.  A later load whose source still has an old city moves the customer back at
    its own time.  Finished stages are skipped, so a stopped run goes on and a repeated one
    changes nothing; nor do the same moves under a new run id.
    """
    shared_dir(wh.spark)  # makes sure that there is a checkpoint folder
    b, s, d, f = (run.stage(p) for p in ("bronze", "silver", "golddim", "goldfact"))
    base = gold_of_run(wh, loaded)
    old = wh.stage_tables(base.dims_run_id, "dimensions")
    customers = base.dim_customer
    if wh.stage_tables(s.run_id, "silver") is None:
        # The run has no rows of its own in these layers and goes on from the loaded ones.
        wh.mark_stage(b.run_id, "base", {loaded.stage("bronze").run_id: ("", 0)})
        wh.mark_stage(s.run_id, "silver", wh.stage_tables(base.silver_run_id, "silver"))
    if wh.stage_tables(d.run_id, "moves") is None:
        _store_moves(wh, customers, moves, d)
    if wh.stage_tables(d.run_id, "dimensions") is None:
        known = wh.spark.read.parquet(*[t[0] for _, _, _, t in wh.all_tables("moves")])

        def load(name: str) -> tuple[str, int]:
            path = wh.new_table_path(d.run_id, "gold", name)
            return path, write_table(restate_history(customers, known, "customer_id", "customer_key",
                                                     "city", row_hash(*CUSTOMER_TRACKED), d), path)

        log_stage(wh, "gold_dimensions", "dimensions", d, ["dim_customer"], load, GOLD_LOG_SCHEMA,
                  kept=old)
    if not wh.is_promoted(d.run_id):
        wh.promote(d)
    if wh.stage_tables(f.run_id, "facts") is None:
        now = wh.stage_tables(d.run_id, "dimensions")["dim_customer"][0]
        _rekey_facts(wh, base, customers, wh.spark.read.parquet(now), f)
    return gold_of_run(wh, run)


def facts_by_customer_version(gold: Gold) -> DataFrame:
    """Rows of every fact by the customer version they point to."""
    versions = gold.dim("dim_customer", "customer_key", "customer_id", "valid_from", "city")
    found = None
    for fact in FACT_BUILDERS:
        one = (gold.table(fact).groupBy("customer_key").agg(F.count(F.lit(1)).alias("row_count"))
               .join(versions, "customer_key")
               .select(F.lit(fact).alias("fact"), "customer_id", "valid_from", "city", "row_count"))
        found = one if found is None else found.unionByName(one)
    return found
