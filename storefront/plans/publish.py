"""One current warehouse under fixed table names.

A refresh works in folders of its own.  Only once all its stages have succeeded does
one small write make its Silver and Gold tables current, all together; readers see
the tables published before until then, and still do after a refresh that failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunContext
from ..sources.io import path_exists
from ..sources.parts import read_table
from .refresh import Gold, StageFailed, Warehouse, gold_of_run, newest, warehouse_refresh

PUBLISHED_STAGES = (("SILVER", "silver", "silver"), ("GOLD", "golddim", "dimensions"),
                    ("GOLD", "goldfact", "facts"))


class CurrentWarehouse(Warehouse):
    """A warehouse whose readers ask for a table by name, never by run."""

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, **options)
        # Folders written by this object, by the run they belong to.
        self._written: dict[str, list[str]] = {}

    def new_table_path(self, run_id: str, layer: str, name: str) -> str:
        path = super().new_table_path(run_id, layer, name)
        self._written.setdefault(run_id, []).append(path)
        return path

    def _latest(self):
        root = f"{self.root}/published"
        if not path_exists(self.spark, root):
            return None
        return self.spark.read.parquet(root).orderBy(F.col("refresh").desc()).first()

    def published(self) -> DataFrame:
        """The current tables: layer, object_name, path, and the refresh they came with."""
        latest = self._latest()
        if latest is None:
            raise LookupError("nothing has been published yet")
        return self.spark.read.parquet(f"{self.root}/published").where(
            F.col("refresh") == latest["refresh"])

    def read(self, layer: str, name: str) -> DataFrame:
        """A current table, such as ``read("GOLD", "fact_sales")``."""
        found = self.published().where((F.col("layer") == layer)
                                       & (F.col("object_name") == name)).first()
        if found is None:
            raise LookupError(f"no {layer} table {name} is published")
        return read_table(self.spark, newest(self.replaced(), (found["path"], 0))[0])

    def gold(self) -> Gold:
        """The current tables for reports, measures and dashboards."""
        latest = self._latest()
        if latest is None:
            raise LookupError("nothing has been published yet")
        return gold_of_run(self, RunContext(latest["run_id"], latest["as_of"]))

    def previous_dimensions(self, run: RunContext) -> dict[str, tuple[str, int]] | None:
        """Dimensions go on from those last published, not from a refresh that failed later."""
        latest = self._latest()
        if latest is None:
            return None
        return self.stage_tables(f"golddim_{latest['run_id']}", "dimensions")

    def refresh(self, source, run: RunContext) -> int:
        """Run a whole refresh and publish it; returns its number.

        A run that is already current changes nothing, and one older than the current
        tables is refused.  Any failed stage raises and leaves the current tables.
        """
        latest = self._latest()
        if latest is not None and latest["run_id"] == run.run_id:
            return latest["refresh"]
        if latest is not None and latest["as_of"] > run.as_of:
            raise StageFailed(f"refresh {run.run_id}: {latest['run_id']} is newer")
        warehouse_refresh(self, source, run)
        number = 1 if latest is None else latest["refresh"] + 1
        rows = [(layer, name, path, run.run_id, run.as_of)
                for layer, prefix, stage in PUBLISHED_STAGES
                for name, (path, _) in self.stage_tables(run.stage(prefix).run_id, stage).items()]
        (self.spark.createDataFrame(rows, "layer string, object_name string, path string, "
                                          "run_id string, as_of timestamp_ntz")
             .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/published/refresh={number}"))
        self._retire(run)
        return number

    def _retire(self, current: RunContext) -> None:
        """Delete the tables that this object wrote for earlier runs."""
        keep = {current.stage(p).run_id for p in ("bronze", "silver", "golddim", "goldfact")}
        for run_id in [r for r in self._written if r not in keep]:
            for written in self._written.pop(run_id):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(written)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def current_tables(wh: CurrentWarehouse) -> DataFrame:
    """Every current table with the refresh it came with and its number of rows."""
    counts = None
    for row in wh.published().select("layer", "object_name", "refresh").collect():
        one = wh.read(row["layer"], row["object_name"]).agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(row["layer"]).alias("layer"),
                         F.lit(row["object_name"]).alias("object_name"),
                         F.lit(row["refresh"]).cast("int").alias("refresh"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
