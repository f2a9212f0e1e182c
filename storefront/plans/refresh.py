"""The load pipeline: source -> Bronze -> Silver -> Gold dimensions -> facts -> views.

Layout under a warehouse root (a shared folder)::

    runs/<run id>/<layer>/<table>      tables written by one run
    runs/<run id>/stages/<stage>       written when a stage succeeds: its tables and counts
    logs/<layer>/log_run=<run id>      the run-log rows of one run
    state/promoted=<run id>            dimension state a later run starts from

A run only writes below its own run id, so a rerun or a restart replaces
nothing but its own earlier output.  A restart skips every stage whose
marker exists, so dimension history is never applied twice; dimension state
becomes the next run's starting point only after its stage succeeded.
Independent tables of a stage are loaded concurrently as separate Spark jobs.
"""

from __future__ import annotations

import functools
import hashlib
import os
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FIRST_RUN, MAX_ERROR_CHARS, RunContext, shared_dir, utc_now
from ..functions.dates import year_month
from ..operators.erase import forget
from ..operators.sizing import broadcast_if_small
from ..sources.bronze import bronze_stamp
from ..sources.io import (as_source, path_exists, read_bucketed, source_path, write_bucketed,
                          write_table)
from ..sources.parts import ID_RANGE, MONTH, part_folders, part_label, read_table, write_part_list
from ..sources.schema import schema_of
from ..sources.tables import BY_SILVER, BY_SOURCE, OPTIONAL_SOURCES, SOURCE_TABLES
from . import dimensions as dims_mod
from .facts import FACT_BUILDERS, DimSet
from .silver import SILVER_BUILDERS, empty_silver
from .views import vw_customer_360, vw_load_runs, vw_sales_detail

BRONZE_LOG_SCHEMA = schema_of(
    "ingestion_id string, source_system string, table_name string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, rows_extracted bigint, rows_loaded bigint, status string, "
    "error_message string")
SILVER_LOG_SCHEMA = schema_of(
    "silver_run_id string, table_name string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, row_count bigint, status string, error_message string")
GOLD_LOG_SCHEMA = schema_of(
    "gold_run_id string, object_name string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, row_count bigint, status string, error_message string")
MARKER_SCHEMA = schema_of("name string, path string, row_count bigint")
VIEW_COUNT_SCHEMA = schema_of("view_name string, row_count bigint")

DIMENSIONS = ("dim_date", "dim_campaign", "dim_coupon", "dim_customer", "dim_product")


class StageFailed(RuntimeError):
    """A stage finished with at least one failed object; its log is written."""


def _error_text(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"[:MAX_ERROR_CHARS]


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    parallelism: int = 4
    # Facts in one folder a month, and Bronze and Silver tables in one a range of so
    # many ids (0: off), so that deliveries read and write only the parts they touch.
    partition_facts: bool = False
    ids_per_part: int = 0
    # Hash buckets on order_id for Silver orders and order lines (0: off).
    order_buckets: int = 0

    BUCKETED = ("orders", "order_items")

    def catalog_name(self, path: str) -> str:
        """Catalog name of the bucketed table at ``path``."""
        return f"storefront_{hashlib.sha1(path.encode()).hexdigest()[:20]}"

    def new_table_path(self, run_id: str, layer: str, name: str) -> str:
        """A folder of its own for each attempt to write a table.

        Readers follow the stage marker, which names a new folder only once
        the whole stage succeeded, so a failed rerun leaves the old tables.
        """
        return f"{self.root}/runs/{run_id}/{layer}/{name}/{uuid.uuid4().hex}"

    def marker_path(self, run_id: str, stage: str) -> str:
        return f"{self.root}/runs/{run_id}/stages/{stage}"

    def log_root(self, layer: str) -> str:
        return f"{self.root}/logs/{layer}"

    # -- stage markers -------------------------------------------------
    def stage_tables(self, run_id: str, stage: str) -> dict[str, tuple[str, int]] | None:
        path = self.marker_path(run_id, stage)
        if not path_exists(self.spark, path):
            return None
        newer = self.replaced()
        return {r["name"]: newest(newer, (r["path"], r["row_count"]))
                for r in self.spark.read.parquet(path).collect()}

    def all_tables(self, stage: str = "*") -> list[tuple[str, str, str, tuple[str, int]]]:
        """Run id, stage, name and stored table of every finished run."""
        path = self.marker_path("*", stage)
        if not path_exists(self.spark, path):
            return []
        newer = self.replaced()
        file = F.col("_metadata.file_path")
        return [(r["run"], r["stage"], r["name"], newest(newer, (r["path"], r["row_count"])))
                for r in self.spark.read.parquet(path)
                .select(F.regexp_extract(file, "/runs/([^/]+)/stages/", 1).alias("run"),
                        F.regexp_extract(file, "/stages/([^/]+)/", 1).alias("stage"),
                        "name", "path", "row_count").collect()]

    # -- erased customers --------------------------------------------------
    def replaced(self) -> dict[str, tuple[str, int]]:
        """Tables that an erasure wrote anew: old path -> new path and rows."""
        path = f"{self.root}/erasures/replaced"
        if not path_exists(self.spark, path):
            return {}
        return {r["old"]: (r["new"], r["row_count"]) for r in self.spark.read.parquet(path).collect()}

    def erased(self) -> DataFrame | None:
        """Ids of all customers ever erased, which no load may bring back."""
        path = f"{self.root}/erasures/ids"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).select("customer_id").distinct()

    def mark_stage(self, run_id: str, stage: str, tables: dict[str, tuple[str, int]]) -> None:
        rows = [(n, p, c) for n, (p, c) in sorted(tables.items())]
        (self.spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1)
             .write.mode("overwrite").parquet(self.marker_path(run_id, stage)))

    # -- logs --------------------------------------------------------------
    def write_log(self, layer: str, run_id: str, rows: list[tuple], schema) -> DataFrame:
        df = self.spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{self.log_root(layer)}/log_run={run_id}")
        return df

    def read_log(self, layer: str) -> DataFrame | None:
        path = self.log_root(layer)
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).drop("log_run")

    # -- promoted dimension state ------------------------------------------
    def promote(self, run: RunContext) -> None:
        rows = [(run.run_id, run.as_of, utc_now())]
        (self.spark.createDataFrame(rows, "run_id string, as_of timestamp_ntz, "
                                          "promoted_at timestamp_ntz")
             .coalesce(1).write.mode("overwrite")
             .parquet(f"{self.root}/state/promoted={run.run_id}"))

    def is_promoted(self, run_id: str) -> bool:
        return path_exists(self.spark, f"{self.root}/state/promoted={run_id}")

    def previous_dimensions(self, run: RunContext) -> dict[str, tuple[str, int]] | None:
        """The dimensions that ``run`` starts from: those with the latest ``as_of``.

        A run older than these is refused, as it would close versions before
        they began.
        """
        path = f"{self.root}/state"
        if not path_exists(self.spark, path):
            return None
        latest = (self.spark.read.parquet(path).where(F.col("run_id") != run.run_id)
                  .orderBy(F.col("as_of").desc(), F.col("promoted_at").desc(),
                           F.col("run_id").desc()).first())
        if latest is None:
            return None
        if latest["as_of"] > run.as_of:
            raise StageFailed(f"gold dimensions {run.run_id}: {latest['run_id']} holds newer ones")
        return self.stage_tables(latest["run_id"], "dimensions")


def newest(replaced: dict[str, tuple[str, int]], table: tuple[str, int]) -> tuple[str, int]:
    """The table that took the place of a stored one, or the table itself."""
    while table[0] in replaced:
        table = replaced[table[0]]
    return table


def load_objects(wh: Warehouse, names: list[str], load: Callable[[str], tuple[str, int]],
                 as_of=None) -> dict[str, tuple]:
    """Load each object, concurrently; returns name -> (started, ended, path, rows, error).

    Start times are never before the run's ``as_of``."""
    results: dict[str, tuple] = {}
    lock = threading.Lock()

    def one(name: str) -> None:
        started = max(utc_now(), as_of) if as_of else utc_now()
        try:
            path, rows = load(name)
            outcome = (started, max(utc_now(), started), path, rows, None)
        except Exception as exc:
            outcome = (started, max(utc_now(), started), None, None, _error_text(exc))
        with lock:
            results[name] = outcome

    with ThreadPoolExecutor(max_workers=max(1, wh.parallelism)) as pool:
        list(pool.map(one, names))
    return results


def _status(error: str | None) -> str:
    return "SUCCESS" if error is None else "FAILED"


def log_stage(wh: Warehouse, log: str, stage: str, run: RunContext, names: list[str],
              load: Callable[[str], tuple[str, int]], schema,
              kept: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """Load the objects of a Silver or Gold stage, log each, and mark the stage done.

    ``kept`` are tables that the stage takes over as they are.  Returns the log rows;
    raises StageFailed after logging when any object failed.
    """
    results = load_objects(wh, names, load, run.as_of)
    rows = [(run.run_id, n, s, e, c, _status(err), err)
            for n in names for (s, e, _, c, err) in [results[n]]]
    written = wh.write_log(log, run.run_id, rows, schema)
    failed = [n for n in names if results[n][-1] is not None]
    if failed:
        raise StageFailed(f"{stage} {run.run_id}: failed {', '.join(failed)}")
    wh.mark_stage(run.run_id, stage,
                  dict(kept or {}) | {n: (results[n][2], results[n][3]) for n in names})
    return written


# ---------------------------------------------------------------------------
# Bronze


def sources_to_load(spark: SparkSession, source) -> list[str]:
    """All source tables but the optional ones that the source says it lacks.

    A table that must be there, or whose presence can't be told, is loaded
    all the same: that fails and is logged.
    """
    src = as_source(source)

    def absent(name: str) -> bool:
        try:
            return not src.exists(spark, name)
        except Exception:
            return False

    return [t.name for t in SOURCE_TABLES
            if t.name not in OPTIONAL_SOURCES or not absent(t.name)]


def bronze_ingest(wh: Warehouse, source, run: RunContext,
                  tables: list[str] | None = None) -> DataFrame:
    """Snapshot every source table, or those in ``tables``, into Bronze under ``run``.

    ``source`` is a folder of Parquet files or a source object such as a
    ``JdbcSource``.  Returns the run's log rows; raises StageFailed after
    logging when any table failed (the others are still loaded).
    """
    src = as_source(source)
    names = tables or sources_to_load(wh.spark, src)
    erased = wh.erased()

    def load(name: str) -> tuple[str, int]:
        path = wh.new_table_path(run.run_id, "bronze", name)
        df = bronze_stamp(forget(src.read(wh.spark, name), name, erased), run)
        return write_by_id(wh, df, BY_SOURCE[name].key, path)

    results = load_objects(wh, names, load, run.as_of)
    rows = [(run.run_id, run.source_system, n, s, e, c, c, _status(err), err)
            for n in names for (s, e, _, c, err) in [results[n]]]
    log = wh.write_log("bronze", run.run_id, rows, BRONZE_LOG_SCHEMA)
    if not names or any(r[-1] is not None for r in rows):
        raise StageFailed(f"bronze ingest {run.run_id}: failed or empty")
    wh.mark_stage(run.run_id, "bronze", {n: (results[n][2], results[n][3]) for n in names})
    return log


# ---------------------------------------------------------------------------
# Silver


def silver_refresh(wh: Warehouse, bronze_run_id: str, run: RunContext) -> DataFrame:
    """Rebuild every Silver table whose Bronze table exists in ``bronze_run_id``."""
    bronze = wh.stage_tables(bronze_run_id, "bronze") or {}
    names = [BY_SILVER_NAME[src] for src in bronze]
    if not names:
        raise StageFailed("silver refresh: no tables to build")

    def load(name: str) -> tuple[str, int]:
        src = BY_SILVER[name].name
        df = SILVER_BUILDERS[name](wh.spark.read.parquet(bronze[src][0]), run)
        path = wh.new_table_path(run.run_id, "silver", name)
        if wh.order_buckets and name in wh.BUCKETED:
            return path, write_bucketed(df, path, wh.catalog_name(path),
                                        "order_id", wh.order_buckets)
        return write_by_id(wh, df, BY_SILVER[name].key, path)

    return log_stage(wh, "silver", "silver", run, names, load, SILVER_LOG_SCHEMA)


BY_SILVER_NAME = {t.name: t.silver for t in SOURCE_TABLES}


def id_range(wh: Warehouse, key: str) -> Column:
    """The part of a Bronze or Silver table that holds an id."""
    return F.coalesce(F.floor(F.col(key) / wh.ids_per_part).cast("string"), F.lit("none"))


def write_by_id(wh: Warehouse, df: DataFrame, key: str, path: str) -> tuple[str, int]:
    """Write a Bronze or Silver table, in ranges of ids if the warehouse keeps parts."""
    if not wh.ids_per_part:
        return path, write_table(df, path)
    return write_in_parts(df.withColumn(ID_RANGE, id_range(wh, key)), path, ID_RANGE, key)


def write_in_parts(df: DataFrame, path: str, part: str, order: str) -> tuple[str, int]:
    """Write one folder for each value of ``part``, its files sorted by ``order``.

    One task writes a part, or a piece of a large one, not a piece of every part.  A
    table without rows has no parts and is stored as an empty file with its columns.
    """
    rows = write_table(df.hint("rebalance", part).sortWithinPartitions(part, order), path, [part])
    return path, rows or write_table(df.drop(part).limit(0), path)


def rewrite_rows(wh: Warehouse, stored: tuple[str, int], path: str, order: str,
                 mark: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame],
                 buckets: int = 0) -> tuple[str, int]:
    """Write a stored table anew at ``path`` with some of its rows changed or removed.

    ``mark`` adds the column ``_hit``, true for these rows, and ``change`` takes the marked
    rows to their new state.  Rows stay in their part; parts without such rows stay where
    they are, and so does a table without any.
    """
    rows = read_table(wh.spark, stored[0])
    folders = (part_folders(wh.spark, stored[0], MONTH)
               or part_folders(wh.spark, stored[0], ID_RANGE))
    if not folders:
        if mark(rows).where("_hit").isEmpty():
            return stored
        rows = change(mark(rows))
        if buckets:
            return path, write_bucketed(rows, path, wh.catalog_name(path), "order_id", buckets)
        return path, write_table(rows.sortWithinPartitions(order), path)
    hit = [r[0] for r in mark(rows.withColumn("_part", part_label())).where("_hit")
           .select("_part").distinct().collect()]
    if not hit:
        return stored
    column = MONTH if f"/{MONTH}=" in folders[hit[0]] else ID_RANGE
    old = wh.spark.read.parquet(*[folders.pop(part) for part in hit])
    before = old.count()
    _, count = write_in_parts(change(mark(old.withColumn(column, part_label()))), path, column, order)
    folders |= part_folders(wh.spark, path, column)
    if not folders:
        return path, count
    return write_part_list(wh.spark, path, folders), stored[1] - before + count


def silver_frames(wh: Warehouse, silver_run_id: str,
                  run: RunContext) -> dict[str, DataFrame]:
    """The Silver tables of a run by name; absent sources give empty typed tables."""
    tables = wh.stage_tables(silver_run_id, "silver") or {}
    frames = {n: read_table(wh.spark, p) for n, (p, _) in tables.items()}
    if wh.order_buckets:
        for name in wh.BUCKETED:
            if name in tables:
                frames[name] = read_bucketed(wh.spark, tables[name][0],
                                             wh.catalog_name(tables[name][0]), "order_id",
                                             wh.order_buckets)
    # An optional source that is not present yields an empty, typed Silver table.
    for name in SILVER_BUILDERS:
        if name not in frames:
            frames[name] = empty_silver(wh.spark, name, run)
    return frames


# ---------------------------------------------------------------------------
# Gold dimensions


def build_dimension(spark: SparkSession, name: str, silver: dict[str, DataFrame],
                    previous: DataFrame | None, run: RunContext) -> DataFrame:
    if name == "dim_date":
        return dims_mod.dim_date(spark)
    if name == "dim_campaign":
        return dims_mod.dim_campaign(spark, previous, silver["marketing_campaigns"], run)
    if name == "dim_coupon":
        return dims_mod.dim_coupon(spark, previous, silver["coupons"], run)
    if name == "dim_customer":
        return dims_mod.dim_customer(spark, previous,
                                     dims_mod.stg_dim_customer(silver["customers"]), run)
    if name == "dim_product":
        staged = dims_mod.stg_dim_product(silver["products"], silver["categories"],
                                          silver["suppliers"])
        return dims_mod.dim_product(spark, previous, staged, run)
    raise KeyError(name)


def gold_dimensions_refresh(wh: Warehouse, silver_run_id: str, run: RunContext) -> DataFrame:
    """Maintain the five dimensions from Silver, starting from the promoted state."""
    silver = silver_frames(wh, silver_run_id, run)
    previous = wh.previous_dimensions(run) or {}

    def load(name: str) -> tuple[str, int]:
        prev = wh.spark.read.parquet(previous[name][0]) if name in previous else None
        df = build_dimension(wh.spark, name, silver, prev, run)
        path = wh.new_table_path(run.run_id, "gold", name)
        return path, write_table(df, path)

    log = log_stage(wh, "gold_dimensions", "dimensions", run, list(DIMENSIONS), load,
                    GOLD_LOG_SCHEMA)
    wh.promote(run)
    return log


def dim_set(spark: SparkSession, tables: dict[str, tuple[str, int]]) -> DimSet:
    def read(name: str) -> DataFrame:
        return spark.read.parquet(tables[name][0])

    return DimSet(customer=read("dim_customer"), product=read("dim_product"),
                  campaign=read("dim_campaign"), coupon=read("dim_coupon"),
                  rows={n: c for n, (_, c) in tables.items()})


# ---------------------------------------------------------------------------
# Gold facts


def gold_facts_refresh(wh: Warehouse, silver_run_id: str, dims_run_id: str,
                       run: RunContext) -> DataFrame:
    """Rebuild the six facts from Silver and the dimensions of ``dims_run_id``."""
    silver = silver_frames(wh, silver_run_id, run)
    dims = dim_set(wh.spark, wh.stage_tables(dims_run_id, "dimensions"))

    def load(name: str) -> tuple[str, int]:
        return write_fact(wh, FACT_BUILDERS[name][0](silver, dims, run), name, run)

    return log_stage(wh, "gold_facts", "facts", run, list(FACT_BUILDERS), load, GOLD_LOG_SCHEMA)


def event_month(event_col: str) -> Column:
    """The part of a fact that holds a row."""
    return F.coalesce(year_month(event_col), F.lit("none"))


def write_fact(wh: Warehouse, df: DataFrame, name: str, run: RunContext) -> tuple[str, int]:
    """Write a fact sorted by event time; returns its path and number of rows.

    Sorted files have tight minimum and maximum values, so date filters skip row groups.
    """
    event_col = FACT_BUILDERS[name][1]
    path = wh.new_table_path(run.run_id, "gold", name)
    if wh.partition_facts:
        return write_in_parts(df.withColumn(MONTH, event_month(event_col)), path, MONTH, event_col)
    return path, write_table(df.sortWithinPartitions(event_col), path)


# ---------------------------------------------------------------------------
# Gold access and views


@dataclass
class Gold:
    """Read access to one run's Silver and Gold tables and the run logs."""

    wh: Warehouse
    silver_run_id: str
    dims_run_id: str
    facts_run_id: str
    _tables: dict[str, tuple[str, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for stage, run_id in (("silver", self.silver_run_id),
                              ("dimensions", self.dims_run_id),
                              ("facts", self.facts_run_id)):
            for name, entry in (self.wh.stage_tables(run_id, stage) or {}).items():
                key = f"silver_{name}" if stage == "silver" else name
                self._tables[key] = entry

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def path(self, name: str) -> str:
        return self._tables[name][0]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def rows(self, name: str) -> int | None:
        entry = self._tables.get(name)
        return None if entry is None else entry[1]

    def silver(self, name: str) -> DataFrame:
        return self.table(f"silver_{name}")

    def dim(self, name: str, *columns: str) -> DataFrame:
        """Columns of a dimension for joining to facts, hinted for broadcast
        when the row count recorded at write time is within the bound."""
        df = self.table(name)
        return broadcast_if_small(df.select(*columns) if columns else df, self.rows(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith(("dim_", "fact_")):
            return self.table(name)
        raise AttributeError(name)

    def logs(self) -> tuple[DataFrame | None, DataFrame | None, DataFrame | None]:
        gold = [g for g in (self.wh.read_log("gold_dimensions"), self.wh.read_log("gold_facts"))
                if g is not None]
        gold_log = gold[0].unionByName(gold[1]) if len(gold) == 2 else (gold[0] if gold else None)
        return self.wh.read_log("bronze"), self.wh.read_log("silver"), gold_log

    def vw_load_runs(self) -> DataFrame:
        return vw_load_runs(*self.logs())

    def vw_sales_detail(self) -> DataFrame:
        return vw_sales_detail(self.fact_sales, self.dim_date, self.dim("dim_customer"),
                               self.dim("dim_product"), self.dim("dim_campaign"),
                               self.dim("dim_coupon"))

    def vw_customer_360(self) -> DataFrame:
        return vw_customer_360(self.fact_sales, self.fact_returns, self.fact_reviews,
                               self.dim_customer,
                               self.dim("dim_customer", "customer_key", "customer_id"))


VIEW_NAMES = ("vw_load_runs", "vw_sales_detail", "vw_customer_360")


def gold_views_refresh(gold: Gold) -> DataFrame:
    """Define the three reporting views as temporary views and count their rows.

    Stops at the first view that fails; later views stay undefined.
    """
    counts = []
    for name in VIEW_NAMES:
        view = getattr(gold, name)()
        counts.append((name, view.count()))
        view.createOrReplaceTempView(name)
    return gold.spark.createDataFrame(counts, VIEW_COUNT_SCHEMA)


# ---------------------------------------------------------------------------
# The whole job


def warehouse_refresh(wh: Warehouse, source, run: RunContext) -> DataFrame:
    """Run the five stages in order; each starts only if the one before succeeded.

    A restart with the same run skips finished stages, so it ends with the
    same tables as one uninterrupted run.  Returns this run's load-run rows.
    """
    b, s, d, f = (run.stage("bronze"), run.stage("silver"), run.stage("golddim"),
                  run.stage("goldfact"))
    if wh.stage_tables(b.run_id, "bronze") is None:
        bronze_ingest(wh, source, b)
    if wh.stage_tables(s.run_id, "silver") is None:
        silver_refresh(wh, b.run_id, s)
    if wh.stage_tables(d.run_id, "dimensions") is None:
        gold_dimensions_refresh(wh, s.run_id, d)
    elif not wh.is_promoted(d.run_id):
        # Stopped between the dimension marker and the promotion.
        wh.promote(d)
    if wh.stage_tables(f.run_id, "facts") is None:
        gold_facts_refresh(wh, s.run_id, d.run_id, f)
    gold = Gold(wh, s.run_id, d.run_id, f.run_id)
    gold_views_refresh(gold)
    ids = [b.run_id, s.run_id, d.run_id, f.run_id]
    return gold.vw_load_runs().where(F.col("run_id").isin(ids))


def gold_of_run(wh: Warehouse, run: RunContext) -> Gold:
    return Gold(wh, run.stage("silver").run_id, run.stage("golddim").run_id,
                run.stage("goldfact").run_id)


# ---------------------------------------------------------------------------
# The packaged first load, shared by the report jobs of one session


_FIRST_RUNS: dict[tuple[str, str], Gold] = {}
_FIRST_RUN_LOCK = threading.Lock()


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Identifies the source files and this code, so a stored load is reused
    only while both are unchanged.

    Spark lists the files, on any file system, and reads nothing but their names,
    sizes and times.
    """
    names = ",".join(t.name for t in SOURCE_TABLES)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(source_path(source_dir, f"{{{names}}}")).coalesce(1)
             .agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime")
                                           .cast("decimal(38,0)"))).first())
    return hashlib.sha1(f"{source_dir}:{tuple(files)}:{_code_hash()}".encode()).hexdigest()[:16]


@functools.cache
def _code_hash() -> str:
    h = hashlib.sha1()
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for dirpath, _, files in sorted(os.walk(pkg)):
        for fname in sorted(files):
            if fname.endswith(".py"):
                with open(os.path.join(dirpath, fname), "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()


def first_run_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    partition = spark.conf.get("spark.storefront.partitionFacts", "false") == "true"
    parallelism = int(spark.conf.get("spark.storefront.loadParallelism", "4"))
    buckets = int(spark.conf.get("spark.storefront.orderBuckets", "0"))
    # The layout options are part of the folder name: a load stored one way
    # is never read back as the other.
    layout = f"p{int(partition)}-b{buckets}"
    root = (f"{shared_dir(spark)}/storefront/"
            f"first-load-{source_fingerprint(spark, source_dir)}-{layout}")
    return Warehouse(spark, root, parallelism=parallelism, partition_facts=partition,
                     order_buckets=buckets)


def first_run(spark: SparkSession, source_dir: str) -> Gold:
    """Gold of the first load of ``source_dir``, built once and reused while the
    source files stay as they are."""
    wh = first_run_warehouse(spark, source_dir)
    key = (spark.sparkContext.applicationId, wh.root)
    with _FIRST_RUN_LOCK:
        if key not in _FIRST_RUNS:
            warehouse_refresh(wh, source_dir, FIRST_RUN)
            _FIRST_RUNS[key] = gold_of_run(wh, FIRST_RUN)
        return _FIRST_RUNS[key]
