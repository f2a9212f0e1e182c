"""Reconciliation, audits and run analytics.

Row counts of many tables are taken in one job: each table contributes a
one-row count and the rows are unioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.io import path_exists, read_source, source_path
from ..sources.tables import SOURCE_TABLES
from .common import ratio, side_by_side
from .refresh import BY_SILVER_NAME, Gold, Warehouse

EXPECTED_SOURCES = tuple(t.name for t in SOURCE_TABLES)


def _counts(spark: SparkSession, tables: dict[str, DataFrame], name_col: str,
            count_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col),
                                                               count_col)
             for n, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], f"{name_col} string, {count_col} bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_inventory(spark: SparkSession, source_dir: str,
                     expected: Sequence[str] = EXPECTED_SOURCES) -> DataFrame:
    """Row count of every expected source table; absent tables are flagged."""
    present = {n: read_source(spark, source_dir, n, declared=False)
               for n in expected if path_exists(spark, source_path(source_dir, n.lower()))}
    counts = _counts(spark, present, "table_name", "row_count")
    names = spark.createDataFrame([(n.lower(),) for n in expected], "table_name string")
    return (names.join(counts, "table_name", "left")
            .select("table_name", F.col("row_count").isNotNull().alias("present"),
                    F.col("row_count").cast("bigint")))


def reconcile_bronze(spark: SparkSession, source_dir: str, bronze: dict[str, str]) -> DataFrame:
    """Source rows against Bronze rows per source table, and whether all match."""
    present = [t.name for t in SOURCE_TABLES if path_exists(spark, source_path(source_dir, t.name))]
    src = _counts(spark, {n: read_source(spark, source_dir, n, declared=False) for n in present},
                  "table_name", "source_rows")
    brz = _counts(spark, {n: spark.read.parquet(p) for n, p in bronze.items()},
                  "table_name", "bronze_rows")
    joined = (src.join(brz, "table_name", "left")
              .withColumn("bronze_rows", F.coalesce("bronze_rows", F.lit(0)).cast("bigint"))
              .withColumn("diff", F.col("bronze_rows") - F.col("source_rows"))
              .withColumn("status", F.when(F.col("diff") == 0, "OK").otherwise("MISMATCH")))
    # One row per table: a window over the whole (tiny) result is cheap.
    everything = Window.partitionBy()
    return joined.select("table_name", "source_rows", "bronze_rows", "diff", "status",
                         F.bool_and(F.col("status") == "OK").over(everything).alias("all_match"))


def reconcile_silver(spark: SparkSession, bronze: dict[str, str],
                     silver: dict[str, str]) -> DataFrame:
    """Bronze rows against Silver rows per Silver table, with the share kept."""
    brz = _counts(spark, {BY_SILVER_NAME[n]: spark.read.parquet(p) for n, p in bronze.items()},
                  "table_name", "bronze_rows")
    slv = _counts(spark, {n: spark.read.parquet(p) for n, p in silver.items()},
                  "table_name", "silver_rows")
    return (slv.join(brz, "table_name", "left")
            .select("table_name",
                    F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
                    "silver_rows")
            .select("table_name", "bronze_rows", "silver_rows",
                    (F.col("silver_rows") - F.col("bronze_rows")).alias("diff"),
                    F.coalesce(ratio(100 * F.col("silver_rows"), F.col("bronze_rows")),
                               F.lit(0.0)).alias("pct_kept")))


def audit_static_dims(gold: Gold) -> DataFrame:
    parts = [gold.table(name).agg(F.count(F.lit(1)).alias("row_count"),
                                  F.max(F.col(key) == -1).alias("has_unknown"))
             .select(F.lit(name).alias("dimension"), "row_count",
                     F.coalesce("has_unknown", F.lit(False)).alias("has_unknown"))
             for name, key in (("dim_date", "date_key"), ("dim_campaign", "campaign_key"),
                               ("dim_coupon", "coupon_key"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def audit_scd2_dims(dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    def one(name: str, dim: DataFrame, business_key: str) -> DataFrame:
        return dim.agg(F.count(F.lit(1)).alias("total_rows"),
                       F.count_if(F.col("is_current")).alias("current_rows"),
                       F.count_if(~F.col("is_current")).alias("historical_rows"),
                       F.count_distinct(business_key).alias("distinct_ids")) \
                  .select(F.lit(name).alias("dimension"), "*")
    return one("dim_customer", dim_customer, "customer_id").unionByName(
        one("dim_product", dim_product, "product_id"))


# Fact -> its dimension-key columns, in report order.
FACT_KEYS = {
    "fact_sales": ("date_key", "customer_key", "product_key", "campaign_key", "coupon_key"),
    "fact_payments": ("date_key", "customer_key"),
    "fact_shipments": ("date_key", "customer_key"),
    "fact_returns": ("date_key", "customer_key", "product_key"),
    "fact_reviews": ("date_key", "customer_key", "product_key"),
    "fact_web_sessions": ("date_key", "customer_key", "campaign_key"),
}
EXPECTED_ORPHANS = ("campaign_key", "coupon_key")


def audit_orphans(gold: Gold) -> DataFrame:
    """Count and share of unknown-member keys for every fact and key: one
    aggregate per fact, unpivoted."""
    parts = []
    for fact, keys in FACT_KEYS.items():
        agg = gold.table(fact).agg(F.count(F.lit(1)).alias("total_rows"),
                                   *[F.count_if(F.col(k) == -1).alias(k) for k in keys])
        long = agg.unpivot("total_rows", list(keys), "key_column", "orphan_rows")
        parts.append(long.select(F.lit(fact).alias("fact"), "key_column", "total_rows",
                                 "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "fact", "key_column", "total_rows", "orphan_rows",
        F.coalesce(ratio(100 * F.col("orphan_rows"), F.col("total_rows")),
                   F.lit(0.0)).alias("orphan_pct"),
        (F.col("key_column").isin(*EXPECTED_ORPHANS) & (F.col("orphan_rows") > 0))
        .alias("expected"))


def run_summary(log: DataFrame, n: int = 5, run_col: str = "ingestion_id",
                rows_col: str = "rows_loaded") -> DataFrame:
    """The latest ``n`` runs of a run log (Bronze by default; pass
    ``silver_run_id``/``row_count`` for Silver)."""
    return (log.groupBy(F.col(run_col).alias("run_id"))
            .agg(F.count(F.lit(1)).alias("tables_processed"),
                 F.sum(rows_col).cast("bigint").alias("total_rows"),
                 F.min("started_at").alias("run_start"), F.max("ended_at").alias("run_end"),
                 F.count_if(F.col("status") == "SUCCESS").alias("successes"),
                 F.count_if(F.col("status") == "FAILED").alias("failures"))
            .orderBy(F.col("run_start").desc(), F.col("run_id").asc())
            .limit(n))


def layer_summary(load_runs: DataFrame) -> DataFrame:
    return (load_runs.groupBy("layer")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.sum("row_count").cast("bigint").alias("total_rows"),
                 F.count_if(F.col("status") == "SUCCESS").alias("ok"),
                 F.count_if(F.col("status") == "FAILED").alias("failed"),
                 F.max("ended_at").alias("last_run"))
            .orderBy("layer"))


def lineage_summary(silver_table: DataFrame) -> DataFrame:
    return (silver_table.groupBy("_ingestion_id", "_loaded_at", "_silver_run_id",
                                 "_processed_at")
            .agg(F.count(F.lit(1)).alias("rows")))


def find_uncastable(raw: DataFrame, column: str, target_type: str,
                    id_col: str) -> DataFrame:
    """Rows whose value, rendered as text, does not convert to ``target_type``
    (rows already NULL included)."""
    text = F.col(column).cast("string")
    return (raw.select(F.col(id_col), text.alias("raw_value"))
            .where(F.col("raw_value").try_cast(target_type).isNull()))


def scd2_history(dim_customer: DataFrame, customer_id: int) -> DataFrame:
    """One customer's versions in validity order."""
    return (dim_customer.where((F.col("customer_id") == F.lit(customer_id))
                               & (F.col("customer_key") != -1))
            .select("customer_key", "customer_id", "city", "row_hash", "valid_from",
                    "valid_to", "is_current")
            .orderBy("valid_from", "customer_key"))


def audit_date_coverage(gold: Gold) -> DataFrame:
    days = gold.dim_date.where(F.col("date_key") != -1).select("full_date")
    bounds = days.agg(F.min("full_date").alias("calendar_start"),
                      F.max("full_date").alias("calendar_end"))
    orders = gold.silver("orders").select("order_date")
    order_range = orders.agg(F.min("order_date").alias("min_order_date"),
                             F.max("order_date").alias("max_order_date"))
    # Calendar days are a bounded list, broadcast for the anti join.
    outside = (orders.withColumn("full_date", F.to_date("order_date"))
               .join(F.broadcast(days), "full_date", "left_anti")
               .agg(F.count(F.lit(1)).alias("orders_outside")))
    cust = gold.dim_customer.agg(F.min("valid_from").alias("min_customer_valid_from"))
    prod = gold.dim_product.agg(F.min("valid_from").alias("min_product_valid_from"))
    return (side_by_side(order_range, bounds, outside, cust, prod)
            .select("min_order_date", "max_order_date", "calendar_start", "calendar_end",
                    "orders_outside", "min_customer_valid_from", "min_product_valid_from"))


def audit_view_grain(gold: Gold) -> DataFrame:
    spark = gold.spark
    counts = _counts(spark, {
        "sales_expected": gold.fact_sales,
        "sales_actual": gold.vw_sales_detail(),
        "c360_expected": gold.dim_customer.where(F.col("is_current")
                                                 & (F.col("customer_key") != -1)),
        "c360_actual": gold.vw_customer_360(),
    }, "name", "n")
    wide = counts.groupBy().pivot("name", ["sales_expected", "sales_actual", "c360_expected",
                                           "c360_actual"]).agg(F.first("n"))
    rows = wide.select(F.explode(F.array(
        F.struct(F.lit("sales_detail").alias("check"),
                 F.col("sales_expected").alias("expected_rows"),
                 F.col("sales_actual").alias("actual_rows")),
        F.struct(F.lit("customer_360").alias("check"),
                 F.col("c360_expected").alias("expected_rows"),
                 F.col("c360_actual").alias("actual_rows")))).alias("c")).select("c.*")
    return rows.withColumn("ok", F.col("expected_rows") == F.col("actual_rows"))


def bronze_tables(wh: Warehouse, bronze_run_id: str) -> dict[str, str]:
    return {n: p for n, (p, _) in (wh.stage_tables(bronze_run_id, "bronze") or {}).items()}


def silver_tables(wh: Warehouse, silver_run_id: str) -> dict[str, str]:
    return {n: p for n, (p, _) in (wh.stage_tables(silver_run_id, "silver") or {}).items()}
