"""Dimension maintenance: unknown member, Type 1 upsert and Type 2 history.

Each operator maps (previous state, new source snapshot, run) to the next
state as a new DataFrame; nothing is updated in place, so the previous
state stays readable until the caller promotes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..config import HISTORY_START, RunContext
from ..functions.dates import ntz
from .keys import sequential_keys
from .sizing import broadcast_if_small

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "Unknown"


def unknown_row(spark: SparkSession, schema: StructType, key_col: str,
                overrides: dict | None = None) -> DataFrame:
    """The one-row unknown member: key -1, 'Unknown' text, NULL elsewhere."""
    values = {}
    for field in schema.fields:
        if field.name == key_col:
            values[field.name] = UNKNOWN_KEY
        elif isinstance(field.dataType, StringType) and not field.name.startswith("_"):
            values[field.name] = UNKNOWN_TEXT
        else:
            values[field.name] = None
    values.update(overrides or {})
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


def with_unknown(dim: DataFrame, unknown: DataFrame, key_col: str) -> DataFrame:
    """Add the unknown member unless a row with key -1 is already there."""
    missing = unknown.join(dim.select(key_col).where(F.col(key_col) == UNKNOWN_KEY),
                           key_col, "left_anti")
    return dim.unionByName(missing)


def _max_key(dim: DataFrame, key_col: str) -> int:
    """Largest key in use, at least 0 (one scalar to the driver)."""
    top = dim.agg(F.max(key_col)).first()[0]
    return max(int(top or 0), 0)


def scd1_upsert(previous: DataFrame | None, source: DataFrame, business_key: str,
                key_col: str, unknown: DataFrame, run: RunContext) -> DataFrame:
    """Type 1 load.

    A source id with a row gets every attribute overwritten, NULLs included,
    and the run's audit values, even when nothing changed; its key stays.
    A new id gets ``largest key + rank`` among the new ids.  Rows whose id
    is missing from the source keep their values.  NULL ids are not loaded.
    """
    columns = unknown.columns
    source = source.where(F.col(business_key).isNotNull())
    audit = {"_dim_run_id": F.lit(run.run_id),
             "_updated_at": ntz(run.as_of)}
    if previous is None:
        fresh = sequential_keys(source.withColumns(audit), business_key, key_col, 0)
        return fresh.select(*columns).unionByName(unknown.withColumns(audit))
    prev_keys = previous.where(F.col(business_key).isNotNull()).select(business_key, key_col)
    joined = source.join(prev_keys, business_key, "left")
    matched = joined.where(F.col(key_col).isNotNull()).withColumns(audit).select(*columns)
    fresh = joined.where(F.col(key_col).isNull()).drop(key_col).withColumns(audit)
    fresh = sequential_keys(fresh, business_key, key_col, _max_key(previous, key_col))
    kept = previous.join(source.select(business_key), business_key, "left_anti")
    result = kept.select(*columns).unionByName(matched).unionByName(fresh.select(*columns))
    return with_unknown(result, unknown.withColumns(audit), key_col)


def scd2_apply(previous: DataFrame | None, staged: DataFrame, business_key: str,
               key_col: str, unknown: DataFrame, run: RunContext,
               hash_col: str = "row_hash") -> DataFrame:
    """Type 2 load.

    A current row whose hash differs from its staged row is closed at
    ``as_of``.  Every staged id left without a current row gets a new
    version from ``as_of`` (from 1900-01-01 if the id never had a row) with
    key ``largest key + rank``.  Ids missing from the snapshot and changes to
    untracked columns leave rows as they were.
    """
    columns = unknown.columns
    as_of = ntz(run.as_of)
    staged = staged.where(F.col(business_key).isNotNull())
    unknown = unknown.withColumn("_dim_run_id", F.lit(run.run_id))
    if previous is None:
        # Every id is new and starts its history at the beginning of time.
        opened = staged.withColumns({
            "valid_from": ntz(HISTORY_START),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
            "_dim_run_id": F.lit(run.run_id)})
        keyed = sequential_keys(opened, business_key, key_col, 0)
        return keyed.select(*columns).unionByName(unknown)

    # Keys count up from 1, so the largest bounds the number of versions.
    top = _max_key(previous, key_col)
    current = previous.where(F.col("is_current") & F.col(business_key).isNotNull())
    hashes = current.select(business_key, key_col, F.col(hash_col).alias("_old_hash"))
    changed = (broadcast_if_small(hashes, top)
                      .join(staged.select(business_key, F.col(hash_col).alias("_new_hash")),
                            business_key)
                      .where(~F.col("_old_hash").eqNullSafe(F.col("_new_hash")))
                      .select(key_col, F.lit(True).alias("_closing")))
    changed = broadcast_if_small(changed, top)
    closed = (previous.join(changed, key_col, "left")
                      .withColumn("valid_to", F.when(F.col("_closing"), as_of)
                                              .otherwise(F.col("valid_to")))
                      .withColumn("is_current", F.when(F.col("_closing"), F.lit(False))
                                                .otherwise(F.col("is_current")))
                      .select(*columns))

    still_current = current.join(changed, key_col, "left_anti").select(business_key)
    known_ids = (previous.where(F.col(business_key).isNotNull())
                         .select(business_key).distinct()
                         .withColumn("_seen", F.lit(True)))
    opened = (staged.join(broadcast_if_small(still_current, top), business_key, "left_anti")
                    .join(broadcast_if_small(known_ids, top), business_key, "left")
                    .withColumn("valid_from",
                                F.when(F.col("_seen"), as_of)
                                 .otherwise(ntz(HISTORY_START)))
                    .withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
                    .withColumn("is_current", F.lit(True))
                    .withColumn("_dim_run_id", F.lit(run.run_id))
                    .drop("_seen"))
    opened = sequential_keys(opened, business_key, key_col, top)
    result = closed.unionByName(opened.select(*columns))
    return with_unknown(result, unknown, key_col)


def moved_validity(before: DataFrame, after: DataFrame, business_key: str,
                   key_col: str) -> DataFrame:
    """Times at which another version of an id applies than before.

    Returns ``_key``, the key that applied, ``_now``, the one that applies, and the interval
    from ``_from`` until ``_to`` (NULL: open) in which facts need the new one.  Histories must
    have no gaps, so ids that only one of the two knows give nothing.
    """
    def versions(dim: DataFrame, prefix: str) -> DataFrame:
        return (dim.where(F.col(business_key).isNotNull())
                .select(business_key, F.col(key_col).alias(f"{prefix}_key"),
                        F.col("valid_from").alias(f"{prefix}_from"),
                        F.col("valid_to").alias(f"{prefix}_to")))

    start = F.greatest("_old_from", "_new_from")
    # Skips NULLs, so the earlier end counts, and an open one only if both are.
    end = F.least("_old_to", "_new_to")
    return (versions(before, "_old").join(versions(after, "_new"), business_key)
            .where(F.col("_old_key") != F.col("_new_key"))
            .select(F.col("_old_key").alias("_key"), F.col("_new_key").alias("_now"),
                    start.alias("_from"), end.alias("_to"))
            .where(F.col("_to").isNull() | (F.col("_from") < F.col("_to"))))


def changes_of(dim: DataFrame, business_key: str, column: str) -> DataFrame:
    """The value of ``column`` that each id starts with and every later change of it, with
    the time of effect as ``effective_at``."""
    by_time = Window.partitionBy(business_key).orderBy("valid_from")
    return (dim.where(F.col(business_key).isNotNull())
            .withColumns({"_nth": F.row_number().over(by_time), "_was": F.lag(column).over(by_time)})
            .where((F.col("_nth") == 1) | ~F.col("_was").eqNullSafe(F.col(column)))
            .select(business_key, F.col("valid_from").alias("effective_at"), column))


def restate_history(dim: DataFrame, events: DataFrame, business_key: str, key_col: str,
                    column: str, row_hash: Column, run: RunContext) -> DataFrame:
    """Enter changes of one column into a Type 2 history at their times of effect.

    ``events`` holds the id, ``effective_at`` and the value of ``column`` from then on: every
    change known so far, including those ``changes_of`` found in earlier states.  Their order
    of arrival doesn't matter; of several at one time the largest value counts.  All other
    columns keep the course they had.  A version starts where the row hash changes, so an
    event that changes nothing opens none.  Versions that start when one did before keep its
    key, new ones get ``largest key + rank``.  Ids without events keep their rows, and events
    before the first version of an id have no effect.
    """
    ids = events.select(business_key).distinct()
    versions = dim.join(ids, business_key, "left_semi")
    known = events.unionByName(changes_of(versions, business_key, column))
    values = (known.groupBy(business_key, "effective_at")
              .agg(F.max(F.struct(column)).alias("_value")))
    line = (versions.select(business_key, F.col("valid_from").alias("effective_at"),
                            F.struct(*dim.columns).alias("_version"))
            .join(values, [business_key, "effective_at"], "full"))
    by_time = Window.partitionBy(business_key).orderBy("effective_at")
    state = line.withColumns({"_state": F.last("_version", ignorenulls=True).over(by_time),
                              "_value": F.last("_value", ignorenulls=True).over(by_time)})
    own = {column: F.col("_value")[column], "valid_from": F.col("effective_at"),
           key_col: F.col("_version")[key_col],
           "_dim_run_id": F.coalesce(F.col("_version")["_dim_run_id"], F.lit(run.run_id))}
    rows = (state.where(F.col("_state").isNotNull())
            .select(*[own.get(c, F.col("_state")[c]).alias(c) for c in dim.columns])
            .withColumn("row_hash", row_hash)
            .withColumn("_was", F.lag("row_hash").over(Window.partitionBy(business_key)
                                                       .orderBy("valid_from")))
            .where(F.col("_was").isNull() | (F.col("_was") != F.col("row_hash"))))
    starts = Window.partitionBy(business_key).orderBy("valid_from")
    rows = (rows.withColumn("valid_to", F.lead("valid_from").over(starts))
            .withColumn("is_current", F.col("valid_to").isNull())
            # Unique and in order of id and time, to number new versions by.
            .withColumn("_order", (F.col(business_key).cast("decimal(20,0)") * 1_000_000_000
                                   + F.row_number().over(starts)).cast("decimal(38,0)"))
            .checkpoint())
    opened = sequential_keys(rows.where(F.col(key_col).isNull()).drop(key_col), "_order", key_col,
                             _max_key(dim, key_col))
    return (dim.join(ids, business_key, "left_anti")
            .unionByName(rows.where(F.col(key_col).isNotNull()).select(*dim.columns))
            .unionByName(opened.select(*dim.columns)))
