"""Bringing a loaded warehouse up to date from new, changed and removed rows only.

A delivery goes through the same stages as a full load, but Silver tables and facts
are decided again only for the keys it touches.  Where the warehouse keeps tables in
parts, only the parts with such keys are written; all others stay where they are.
Keys are decided from all raw rows in force, so the result doesn't depend on where
deliveries were cut.  New versions of customers and products reach the facts they apply to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunContext, shared_dir
from ..functions.dates import ntz
from ..operators.cleanse import row_changes
from ..operators.erase import forget
from ..operators.scd import moved_validity
from ..sources.bronze import bronze_stamp
from ..sources.io import write_table
from ..sources.parts import ID_RANGE, MONTH, part_folders, read_table, write_part_list
from ..sources.tables import AUDIT_BRONZE, BY_SILVER, BY_SOURCE
from .facts import FACT_BUILDERS
from .refresh import (GOLD_LOG_SCHEMA, SILVER_LOG_SCHEMA, Gold, Warehouse, bronze_ingest, dim_set,
                      event_month, gold_dimensions_refresh, gold_of_run, id_range, log_stage,
                      silver_frames, write_by_id, write_fact)
from .silver import SILVER_BUILDERS

# Sources that feed facts: what a delivery brings unless told otherwise.
DELIVERED = ("shop_orders", "order_items", "payments", "shipments", "order_returns", "reviews",
             "web_sessions")
DIMENSION_SOURCES = frozenset({"categories", "suppliers", "products", "customers",
                               "marketing_campaigns", "coupons"})

# Fact -> the Silver table whose rows it holds one for one.
FACT_ROWS = {"fact_sales": "order_items", "fact_payments": "payments",
             "fact_shipments": "shipments", "fact_returns": "returns",
             "fact_reviews": "reviews", "fact_web_sessions": "web_sessions"}

# Dimension, its business id, and the Silver tables that refer to it.
REFERENCES = (("dim_customer", "customer_id", ("orders", "reviews", "web_sessions")),
              ("dim_product", "product_id", ("order_items", "reviews")),
              ("dim_campaign", "campaign_id", ("orders", "web_sessions")),
              ("dim_coupon", "coupon_id", ("orders",)))


class ChangeFeed:
    """New and removed rows by source table; a changed row is one removed and one new.

    A removed row takes all its equal copies with it.
    """

    def __init__(self, added: dict[str, DataFrame], removed: dict[str, DataFrame]):
        self.added = added
        self.gone = removed

    @classmethod
    def between(cls, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> ChangeFeed:
        """What differs between two states of the same source tables."""
        changes = {name: row_changes(old[name], new[name], BY_SOURCE[name].key) for name in old}
        return cls({name: added for name, (added, _) in changes.items()},
                   {name: gone for name, (_, gone) in changes.items()})

    def exists(self, spark, name: str) -> bool:
        return name in self.added or name in self.gone

    def read(self, spark, name: str) -> DataFrame:
        return self.added[name] if name in self.added else self.gone[name].limit(0)

    def removed(self, name: str) -> DataFrame | None:
        return self.gone.get(name)


def _part_labels(wh: Warehouse, keys: DataFrame, key: str) -> list[str]:
    """The ranges of ids that hold the keys; their number is that of parts, not of keys."""
    return [r[0] for r in keys.select(id_range(wh, key)).distinct().collect()]


def _raw_rows(wh: Warehouse, run: RunContext, source: str, keys: DataFrame,
              parts: list[str] | None) -> DataFrame:
    """The raw rows of some keys that are in force after ``run``, as if from one load.

    Of what was delivered and removed over time, the last word on a row counts.
    """
    spec = BY_SOURCE[source]
    layers, run_id = [], run.stage("bronze").run_id
    while run_id is not None:
        for stage, kept in (("bronze", True), ("removed", False)):
            tables = wh.stage_tables(run_id, stage) or {}
            if source in tables:
                layers.append((tables[source][0], kept))
        base = wh.stage_tables(run_id, "base")
        run_id = next(iter(base)) if base else None
    rows = None
    for age, (path, kept) in enumerate(layers):
        layer = wh.spark.read.parquet(path)
        if parts is not None and ID_RANGE in layer.columns:
            layer = layer.where(F.col(ID_RANGE).cast("string").isin(parts))
        layer = (layer.join(keys, spec.key, "left_semi").select(*spec.columns, *AUDIT_BRONZE)
                 .withColumns({"_age": F.lit(-age), "_kept": F.lit(kept)}))
        rows = layer if rows is None else rows.unionByName(layer)
    if not all(kept for _, kept in layers):
        last = F.max(F.struct("_age", "_kept", *AUDIT_BRONZE)).alias("_last")
        rows = (rows.groupBy(*spec.columns).agg(last).where("_last._kept")
                .select(*spec.columns, "_last.*"))
    return rows.drop("_age", "_kept").withColumn("_loaded_at", ntz(run.as_of))


def _touched(wh: Warehouse, run: RunContext) -> dict[str, DataFrame]:
    """Keys in the delivery, by Silver table."""
    found: dict[str, DataFrame] = {}
    for stage in ("bronze", "removed"):
        for name, (path, _) in (wh.stage_tables(run.stage("bronze").run_id, stage) or {}).items():
            spec = BY_SOURCE[name]
            keys = wh.spark.read.parquet(path).select(spec.key)
            found[spec.silver] = (found[spec.silver].unionByName(keys) if spec.silver in found
                                  else keys)
    return {name: keys.distinct() for name, keys in found.items()}


def _replace_rows(wh: Warehouse, stored: tuple[str, int], keys: DataFrame, key: str,
                  fresh: DataFrame, column: str, parts: list[str] | None,
                  write: Callable[[DataFrame], tuple[str, int]]) -> tuple[str, int]:
    """Put ``fresh`` in the place of the stored rows with the given keys.

    Only the parts named are read and written.  Without ``parts``, or if the stored table
    is not cut into any, the whole table is written anew.
    """
    path, total = stored
    folders = part_folders(wh.spark, path, column) if parts is not None else {}
    if not folders:
        return write(read_table(wh.spark, path).join(keys, key, "left_anti").unionByName(fresh))
    hit = [folders.pop(p) for p in parts if p in folders]
    rows, before = fresh, 0
    if hit:
        old = wh.spark.read.parquet(*hit)
        before = old.count()
        rows = old.join(keys, key, "left_anti").unionByName(fresh)
    written, count = write(rows)
    folders |= part_folders(wh.spark, written, column)
    if not folders:
        return written, count
    return write_part_list(wh.spark, written, folders), total - before + count


def _merge_silver(wh: Warehouse, loaded: RunContext, run: RunContext) -> None:
    base, stage = loaded.stage("silver").run_id, run.stage("silver")
    stored = wh.stage_tables(base, "silver")
    touched = _touched(wh, run)
    shared_dir(wh.spark)  # makes sure that there is a checkpoint folder

    def load(name: str) -> tuple[str, int]:
        spec, keys = BY_SILVER[name], touched[name]
        parts = _part_labels(wh, keys, spec.key) if wh.ids_per_part else None
        fresh = SILVER_BUILDERS[name](_raw_rows(wh, run, spec.name, keys, parts).checkpoint(), stage)
        path = wh.new_table_path(stage.run_id, "silver", name)
        if name not in stored:
            return write_by_id(wh, fresh, spec.key, path)
        return _replace_rows(wh, stored[name], keys, spec.key, fresh, ID_RANGE, parts,
                             lambda rows: write_by_id(wh, rows, spec.key, path))

    log_stage(wh, "silver", "silver", stage, list(touched), load, SILVER_LOG_SCHEMA, kept=stored)


def _stale_keys(silver: dict[str, DataFrame], touched: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys of fact rows to build again, by Silver table: rows delivered themselves
    and rows below a delivered order or order line."""
    stale = dict(touched)

    def below(name: str, parents: DataFrame | None, column: str) -> None:
        if parents is None:
            return
        key = BY_SILVER[name].key
        keys = silver[name].join(parents, column, "left_semi").select(key)
        stale[name] = (stale[name].unionByName(keys) if name in stale else keys).distinct()

    for name in ("order_items", "payments", "shipments"):
        below(name, touched.get("orders"), "order_id")
    below("returns", stale.get("order_items"), "order_item_id")
    return stale


def _add_first_seen(wh: Warehouse, silver: dict[str, DataFrame], old: dict, new: dict,
                    touched: dict[str, DataFrame]) -> None:
    """Count rows as touched that refer to a customer, product, campaign or coupon that
    the dimensions did not know before."""
    for dim, column, tables in REFERENCES:
        ids = (wh.spark.read.parquet(new[dim][0]).select(column)
               .join(wh.spark.read.parquet(old[dim][0]).select(column), column, "left_anti")
               .where(F.col(column).isNotNull()).distinct())
        for name in tables:
            keys = silver[name].join(ids, column, "left_semi").select(BY_SILVER[name].key)
            touched[name] = touched[name].unionByName(keys) if name in touched else keys


def merge_facts(wh: Warehouse, base: Gold, silver_run_id: str, dims_run_id: str, run: RunContext,
                touched: dict[str, DataFrame]) -> None:
    """Build the facts of ``run`` from those of ``base``.

    Built again are rows below the touched keys, given by Silver table, and rows to which
    another version of their customer or product applies than in ``base``.
    """
    silver = silver_frames(wh, silver_run_id, run)
    old, new = (wh.stage_tables(r, "dimensions") for r in (base.dims_run_id, dims_run_id))
    dims, before = dim_set(wh.spark, new), dim_set(wh.spark, old)
    moved = {}
    if old != new:
        touched = dict(touched)
        _add_first_seen(wh, silver, old, new, touched)
        for column, id_col, was, now in (
                ("customer_key", "customer_id", before.customer, dims.customer),
                ("product_key", "product_id", before.product, dims.product)):
            moved[column] = moved_validity(was, now, id_col, column).checkpoint()
    stale = _stale_keys(silver, touched)

    def load(name: str) -> tuple[str, int]:
        table = FACT_ROWS[name]
        key = BY_SILVER[table].key
        builder, event = FACT_BUILDERS[name]
        stored = base.table(name)
        keys = [stale[table]] if table in stale else []
        for column, spans in moved.items():
            if column in stored.columns:
                within = (F.col("_key") == F.col(column)) & (F.col(event) >= F.col("_from")) & (
                    F.col("_to").isNull() | (F.col(event) < F.col("_to")))
                keys.append(stored.join(spans, within, "left_semi").select(key))
        again = keys[0]
        for more in keys[1:]:
            again = again.unionByName(more)
        again = again.distinct().checkpoint()
        fresh = builder(silver | {table: silver[table].join(again, key, "left_semi")}, dims, run)
        months = None
        if wh.partition_facts:
            fresh = fresh.checkpoint()
            month = event_month(event)
            months = [r[0] for r in stored.join(again, key, "left_semi").select(month)
                      .union(fresh.select(month)).distinct().collect()]
        return _replace_rows(wh, (base.path(name), base.rows(name)), again, key, fresh, MONTH,
                             months, lambda rows: write_fact(wh, rows, name, run))

    names = [n for n, t in FACT_ROWS.items() if t in stale or moved]
    log_stage(wh, "gold_facts", "facts", run, names, load, GOLD_LOG_SCHEMA,
              kept=wh.stage_tables(base.facts_run_id, "facts"))


def _store_removed(wh: Warehouse, source, run: RunContext, tables: list[str]) -> None:
    """Store the removed rows of a feed beside its new ones."""
    stored = {}
    for name in tables:
        gone = source.removed(name)
        if gone is not None:
            path = wh.new_table_path(run.run_id, "removed", name)
            gone = forget(gone, name, wh.erased())
            stored[name] = (path, write_table(bronze_stamp(gone, run), path))
    wh.mark_stage(run.run_id, "removed", stored)


def deliver_to_silver(wh: Warehouse, loaded: RunContext, source, run: RunContext,
                      tables: Iterable[str] = DELIVERED) -> None:
    """Merge the rows of ``source`` into the Silver tables that ``loaded`` left.

    The merged tables belong to ``run``.  Finished stages are skipped, so a repeated
    or restarted merge changes nothing.
    """
    tables = list(tables)
    unknown = [t for t in tables if t not in BY_SOURCE]
    if unknown:
        raise ValueError(f"unknown source tables: {', '.join(unknown)}")
    b, s = run.stage("bronze"), run.stage("silver")
    if wh.stage_tables(b.run_id, "bronze") is None:
        wh.mark_stage(b.run_id, "base", {loaded.stage("bronze").run_id: ("", 0)})
        if hasattr(source, "removed"):
            _store_removed(wh, source, b, tables)
        bronze_ingest(wh, source, b, tables)
    if wh.stage_tables(s.run_id, "silver") is None:
        _merge_silver(wh, loaded, run)


def apply_delivery(wh: Warehouse, loaded: RunContext, source, run: RunContext,
                   tables: Iterable[str] = DELIVERED) -> Gold:
    """Load the rows of ``source`` on top of the warehouse that ``loaded`` left.

    ``source`` holds only new and changed rows of ``tables``, or is a ``ChangeFeed``, which
    also names removed ones.  Dimensions are brought up to date if any table feeds them.
    Finished stages are skipped, so a delivery that was stopped goes on where it
    stopped and a repeated one changes nothing; the same rows under a new run id give
    the same facts.
    """
    tables = list(tables)
    shared_dir(wh.spark)  # makes sure that there is a checkpoint folder
    deliver_to_silver(wh, loaded, source, run, tables)
    base = gold_of_run(wh, loaded)
    s, d, f = run.stage("silver"), run.stage("golddim"), run.stage("goldfact")
    feeds_dimensions = not DIMENSION_SOURCES.isdisjoint(tables)
    if wh.stage_tables(d.run_id, "dimensions") is None:
        if feeds_dimensions:
            gold_dimensions_refresh(wh, s.run_id, d)
        else:
            wh.mark_stage(d.run_id, "dimensions", wh.stage_tables(base.dims_run_id, "dimensions"))
    elif feeds_dimensions and not wh.is_promoted(d.run_id):
        # Stopped between the dimension marker and the promotion.
        wh.promote(d)
    if wh.stage_tables(f.run_id, "facts") is None:
        merge_facts(wh, base, s.run_id, d.run_id, f, _touched(wh, run))
    return gold_of_run(wh, run)


# What each fact adds up to.
FACT_AMOUNTS = {"fact_sales": "net_revenue", "fact_payments": "amount",
                "fact_shipments": "shipping_cost", "fact_returns": "refund_amount",
                "fact_reviews": "rating", "fact_web_sessions": "session_duration_sec"}


def daily_fact_totals(gold: Gold) -> DataFrame:
    """Rows, customers and amount of every fact by day, to compare two loads."""
    days = None
    for fact, amount in FACT_AMOUNTS.items():
        per_customer = (gold.table(fact).groupBy("date_key", "customer_key")
                        .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("a")))
        total = (per_customer.groupBy("date_key")
                 .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("customers"),
                      F.sum("a").cast("decimal(22,2)").alias("amount"))
                 .select(F.lit(fact).alias("fact"), "date_key", "row_count", "customers", "amount"))
        days = total if days is None else days.unionByName(total)
    return days


def customer_fact_totals(gold: Gold) -> DataFrame:
    """Rows, distinct products and amount of every fact by customer version.

    ``products`` is NULL for facts without products; sales add up their gross margin.
    """
    found = None
    for fact, amount in (FACT_AMOUNTS | {"fact_sales": "gross_margin"}).items():
        rows = gold.table(fact)
        by_product = "product_key" in rows.columns
        # By product first, so that the unknown customer's many rows spread over tasks.
        keys = ["customer_key", "product_key"] if by_product else ["customer_key"]
        parts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("a"))
        products = F.count(F.lit(1)) if by_product else F.max(F.lit(None).cast("bigint"))
        one = (parts.groupBy("customer_key")
               .agg(F.sum("n").alias("row_count"), products.alias("products"),
                    F.sum("a").cast("decimal(22,2)").alias("amount"))
               .select(F.lit(fact).alias("fact"), "customer_key", "row_count", "products", "amount"))
        found = one if found is None else found.unionByName(one)
    return found
