"""Run parameters, calendar bounds and session helpers."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

# Label written to every Bronze row's _source_system column.
SOURCE_SYSTEM = "postgres_ecommerce"

# The shop calendar covered by dim_date, inclusive.
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2028, 12, 31)

# First version of a Type 2 row starts here, so facts older than any load
# still find it.
HISTORY_START = dt.datetime(1900, 1, 1)

# Longest error text kept in a run-log row.
MAX_ERROR_CHARS = 1000


@dataclass(frozen=True)
class RunContext:
    """One run of a pipeline stage: its id and the single clock reading it uses.

    Every timestamp a run writes (load, processing, validity bounds) is
    ``as_of``; using one reading for closing and opening versions leaves no gap
    in which a point-in-time lookup could miss.
    """

    run_id: str
    as_of: dt.datetime
    source_system: str = SOURCE_SYSTEM

    def stage(self, prefix: str) -> "RunContext":
        """The same run under a stage-specific id such as ``silver_<id>``."""
        return replace(self, run_id=f"{prefix}_{self.run_id}")


# Run id and clock of the first load that the packaged jobs build.
FIRST_RUN = RunContext("r1", dt.datetime(2026, 2, 1))


def utc_now() -> dt.datetime:
    """Wall-clock time in UTC without a zone, for run-log start and end times."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def build_session(master: str | None = None, app_name: str = "storefront",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the warehouse jobs expect.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; ANSI mode makes a bad cast fail its table.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Independent table loads run as concurrent jobs; share the
               # executors between them instead of queueing behind the largest.
               .config("spark.scheduler.mode", "FAIR")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for materialised tables and stream state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither set gets a folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="storefront-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
