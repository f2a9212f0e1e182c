"""Reading and writing warehouse tables.

Every table is Parquet.  A write reports its row count through an
observation collected while writing, so no second pass is needed.
Run outputs live under a run-specific folder, so a rerun only ever replaces
what the same run wrote earlier.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .tables import BY_SOURCE


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str,
                declared: bool = True) -> DataFrame:
    """One raw source table; with ``declared`` the schema is fixed, not inferred."""
    reader = spark.read
    if declared and name in BY_SOURCE:
        reader = reader.schema(BY_SOURCE[name].schema)
    return reader.parquet(source_path(source_dir, name))


class ParquetSource:
    """Source tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, folder: str):
        self.folder = folder

    def exists(self, spark: SparkSession, name: str) -> bool:
        return path_exists(spark, source_path(self.folder, name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_source(spark, self.folder, name)


class JdbcSource:
    """Source tables in a relational database, read in parallel.

    Each table is split into ``partitions`` ranges of its key between the
    key's minimum and maximum, so executors read slices concurrently and no
    row passes through the driver.  Only the two bounds are fetched first.
    ``names`` gives the database's own name for a table that is called
    differently there.  Values and columns arrive as the database has them.
    """

    # SQL states and words with which databases say that a table is not there.
    ABSENT = ("42P01", "42S02", "does not exist", "doesn't exist", "no such table",
              "table not found")

    def __init__(self, url: str, properties: dict[str, str], partitions: int = 64,
                 schema: str | None = None, fetch_size: int = 10_000,
                 names: dict[str, str] | None = None):
        self.url = url
        self.properties = dict(properties, fetchsize=str(fetch_size))
        self.partitions = partitions
        self.schema = schema
        self.names = names or {}

    def _qualified(self, name: str) -> str:
        name = self.names.get(name, name)
        return f"{self.schema}.{name}" if self.schema else name

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            spark.read.jdbc(self.url, f"(SELECT 1 AS x FROM {self._qualified(name)} WHERE 1 = 0) t",
                            properties=self.properties).schema
            return True
        except Exception as error:
            if any(words.lower() in str(error).lower() for words in self.ABSENT):
                return False
            raise

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        key = BY_SOURCE[name].key
        table = self._qualified(name)
        bounds = spark.read.jdbc(
            self.url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
            properties=self.properties).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(self.url, table, properties=self.properties)
        return spark.read.jdbc(self.url, table, column=key, lowerBound=int(bounds["lo"]),
                               upperBound=int(bounds["hi"]) + 1, numPartitions=self.partitions,
                               properties=self.properties)


def as_source(source) -> "ParquetSource | JdbcSource":
    """A folder path means Parquet files; source objects pass through."""
    return ParquetSource(source) if isinstance(source, str) else source


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table.

    Spark looks the path up, so any file system works.  A write cut short
    leaves no data files in place and counts as absent.  Errors other than a
    missing table are raised.
    """
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def stream_glob(source_dir: str, name: str) -> str:
    """A path pattern matching exactly one source file, for a file stream
    (stream sources watch a folder or a pattern, not a single file)."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_bucketed(df: DataFrame, path: str, table: str, column: str, buckets: int) -> int:
    """Replace the table at ``path`` with ``buckets`` hash buckets on ``column``,
    registered in the session catalog as ``table`` so that joins on
    ``column`` between tables with the same bucketing need no shuffle.
    One shuffle here (into the buckets) saves one per later join."""
    obs = Observation()
    observed = df.repartition(buckets, column).observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite").bucketBy(buckets, column).sortBy(column)
        .option("path", path).saveAsTable(table))
    return int(obs.get["rows"])


def read_bucketed(spark: SparkSession, path: str, table: str, column: str,
                  buckets: int) -> DataFrame:
    """A bucketed table by catalog name, registered over ``path`` first when
    this session has not seen it."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet "
                  f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")
    return spark.table(table)
