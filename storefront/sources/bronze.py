"""Bronze: an audited, unmodified snapshot of every source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunContext
from ..functions.dates import ntz


def bronze_stamp(df: DataFrame, run: RunContext) -> DataFrame:
    """Lower-case the column names and add the three audit columns.

    Values are never cast, trimmed or deduplicated here.
    """
    renamed = df.toDF(*[c.lower() for c in df.columns])
    return renamed.withColumns({
        "_loaded_at": ntz(run.as_of),
        "_ingestion_id": F.lit(run.run_id),
        "_source_system": F.lit(run.source_system),
    })
