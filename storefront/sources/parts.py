"""Tables stored in parts, such as months, of which a change rewrites only those it touches.

A full load writes all parts below one folder.  After a change a list names the folder
of each part; parts that the change left alone stay where an earlier run wrote them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import schema_of

# Facts are cut into months of their event time, Silver tables into ranges of ids.
MONTH = "event_month"
ID_RANGE = "id_range"

LISTED = "-parts"
LIST_SCHEMA = schema_of("part string, path string")


def _listed(spark: SparkSession, path: str) -> dict[str, str]:
    return {r["part"]: r["path"] for r in spark.read.parquet(path).collect()}


def part_folders(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """The folder of each part of a stored table; none if it isn't cut into parts."""
    if path.endswith(LISTED):
        return _listed(spark, path)
    table = spark.read.parquet(path)
    if column not in table.columns:
        return {}
    return {r[0]: f"{path}/{column}={r[0]}"
            for r in table.select(F.col(column).cast("string")).distinct().collect()}


def part_label() -> Column:
    """The part that a row just read from a stored table comes from."""
    return F.regexp_extract("_metadata.file_path", f"/({MONTH}|{ID_RANGE})=([^/]*)/", 2)


def write_part_list(spark: SparkSession, path: str, folders: dict[str, str]) -> str:
    """Store which folder holds each part; returns the path under which to read the table."""
    (spark.createDataFrame(sorted(folders.items()), LIST_SCHEMA).coalesce(1)
          .write.mode("overwrite").parquet(path + LISTED))
    return path + LISTED


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table without the column that names its parts."""
    if path.endswith(LISTED):
        return spark.read.parquet(*sorted(_listed(spark, path).values()))
    return spark.read.parquet(path).drop(MONTH, ID_RANGE)
