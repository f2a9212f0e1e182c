"""Silver: typed, standardised, validated tables with one row per key.

Each builder filters on raw Bronze values, keeps one row per key (the
latest load; within one load the row first by the raw non-key columns in
table order, ascending, NULLs last), then projects the cleaned columns and
the audit trail.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunContext
from ..functions.dates import ntz
from ..functions.text import lower_trim, title_case, trim_spaces, upper_trim
from ..operators.cleanse import dedup_stored, floor_at_zero, keep_within
from ..sources.tables import AUDIT_BRONZE, BY_SILVER

SilverBuilder = Callable[[DataFrame, RunContext], DataFrame]


def _build(bronze: DataFrame, table: str, columns: list[tuple[str, Column, str]],
           run: RunContext) -> DataFrame:
    spec = BY_SILVER[table]
    rule = SILVER_RULES[table]
    rows = bronze if rule is None else bronze.where(rule())
    tie = [c for c in spec.columns if c != spec.key]
    rows = dedup_stored(rows, spec.key, tie)
    return rows.select(
        *[expr.cast(dtype).alias(name) for name, expr, dtype in columns],
        *AUDIT_BRONZE,
        ntz(run.as_of).alias("_processed_at"),
        F.lit(run.run_id).alias("_silver_run_id"),
    )


c = F.col

# What a raw row must meet to enter its Silver table; NULL counts as not met.
SILVER_RULES: dict[str, Callable[[], Column] | None] = {
    "categories": None,
    "suppliers": None,
    "products": lambda: (c("unit_price") > 0) & (c("cost") >= 0),
    "inventory": None,
    "customers": None,
    "marketing_campaigns": lambda: c("end_date") >= c("start_date"),
    "coupons": lambda: c("discount_value") > 0,
    "orders": lambda: c("total_amount") >= 0,
    "order_items": lambda: (c("quantity") > 0) & (c("unit_price") >= 0),
    "payments": lambda: c("amount") >= 0,
    "shipments": lambda: c("delivery_date").isNull() | (c("delivery_date") >= c("shipped_date")),
    "returns": None,
    "reviews": lambda: c("rating").isNotNull(),
    "web_sessions": lambda: c("session_end").isNull() | (c("session_end") >= c("session_start")),
}


def silver_categories(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "categories", [
        ("category_id", c("category_id"), "bigint"),
        ("category_name", title_case("category_name"), "string"),
        ("parent_category_id", c("parent_category_id"), "bigint"),
    ], run)


def silver_suppliers(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "suppliers", [
        ("supplier_id", c("supplier_id"), "bigint"),
        ("supplier_name", title_case("supplier_name"), "string"),
        ("country", title_case("country"), "string"),
        ("lead_time_days", floor_at_zero("lead_time_days"), "bigint"),
    ], run)


def silver_products(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "products", [
        ("product_id", c("product_id"), "bigint"),
        ("product_name", trim_spaces("product_name"), "string"),
        ("category_id", c("category_id"), "bigint"),
        ("brand", title_case("brand"), "string"),
        ("unit_price", c("unit_price"), "decimal(10,2)"),
        ("cost", c("cost"), "decimal(10,2)"),
        ("unit_margin", c("unit_price") - c("cost"), "decimal(10,2)"),
        ("supplier_id", c("supplier_id"), "bigint"),
    ], run)


def silver_inventory(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "inventory", [
        ("inventory_id", c("inventory_id"), "bigint"),
        ("product_id", c("product_id"), "bigint"),
        ("warehouse", upper_trim("warehouse"), "string"),
        ("stock_qty", floor_at_zero("stock_qty"), "bigint"),
        ("restock_date", c("restock_date"), "date"),
    ], run)


def silver_customers(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "customers", [
        ("customer_id", c("customer_id"), "bigint"),
        ("first_name", title_case("first_name"), "string"),
        ("last_name", title_case("last_name"), "string"),
        ("email", lower_trim("email"), "string"),
        ("signup_date", c("signup_date"), "date"),
        ("country", title_case("country"), "string"),
        ("state", title_case("state"), "string"),
        ("city", title_case("city"), "string"),
        ("age", keep_within("age", 13, 120), "bigint"),
        ("gender", upper_trim("gender"), "string"),
    ], run)


def silver_marketing_campaigns(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "marketing_campaigns", [
        ("campaign_id", c("campaign_id"), "bigint"),
        ("campaign_name", trim_spaces("campaign_name"), "string"),
        ("channel", title_case("channel"), "string"),
        ("start_date", c("start_date"), "date"),
        ("end_date", c("end_date"), "date"),
        ("budget", c("budget"), "decimal(12,2)"),
        ("duration_days", F.datediff("end_date", "start_date"), "bigint"),
    ], run)


def silver_coupons(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "coupons", [
        ("coupon_id", c("coupon_id"), "bigint"),
        ("code", upper_trim("code"), "string"),
        ("discount_type", upper_trim("discount_type"), "string"),
        ("discount_value", c("discount_value"), "decimal(10,2)"),
        ("start_date", c("start_date"), "date"),
        ("end_date", c("end_date"), "date"),
    ], run)


def silver_orders(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "orders", order_columns(), run)


def order_columns() -> list[tuple[str, Column, str]]:
    return [
    ("order_id", c("order_id"), "bigint"),
    ("customer_id", c("customer_id"), "bigint"),
    ("order_date", c("order_date"), "timestamp_ntz"),
    ("status", upper_trim("status"), "string"),
    ("total_amount", c("total_amount"), "decimal(12,2)"),
    ("payment_method", upper_trim("payment_method"), "string"),
    ("coupon_id", c("coupon_id"), "bigint"),
    ("campaign_id", c("campaign_id"), "bigint"),
    ]


def silver_order_items(bronze: DataFrame, run: RunContext) -> DataFrame:
    discount = F.coalesce(c("discount"), F.lit(0))
    tax = F.coalesce(c("tax"), F.lit(0))
    return _build(bronze, "order_items", [
        ("order_item_id", c("order_item_id"), "bigint"),
        ("order_id", c("order_id"), "bigint"),
        ("product_id", c("product_id"), "bigint"),
        ("quantity", floor_at_zero("quantity"), "bigint"),
        ("unit_price", c("unit_price"), "decimal(10,2)"),
        ("discount", discount, "decimal(10,2)"),
        ("tax", tax, "decimal(10,2)"),
        ("line_total", c("quantity") * c("unit_price") - discount + tax, "decimal(12,2)"),
    ], run)


def silver_payments(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "payments", [
        ("payment_id", c("payment_id"), "bigint"),
        ("order_id", c("order_id"), "bigint"),
        ("payment_date", c("payment_date"), "timestamp_ntz"),
        ("amount", c("amount"), "decimal(12,2)"),
        ("payment_status", upper_trim("payment_status"), "string"),
        ("method", upper_trim("method"), "string"),
        ("transaction_id", trim_spaces("transaction_id"), "string"),
    ], run)


def silver_shipments(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "shipments", [
        ("shipment_id", c("shipment_id"), "bigint"),
        ("order_id", c("order_id"), "bigint"),
        ("shipped_date", c("shipped_date"), "timestamp_ntz"),
        ("delivery_date", c("delivery_date"), "timestamp_ntz"),
        ("shipping_status", upper_trim("shipping_status"), "string"),
        ("shipping_cost", floor_at_zero("shipping_cost"), "decimal(10,2)"),
        ("carrier", title_case("carrier"), "string"),
        ("days_to_deliver", F.datediff(F.to_date("delivery_date"), F.to_date("shipped_date")),
         "bigint"),
    ], run)


def silver_returns(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "returns", [
        ("return_id", c("return_id"), "bigint"),
        ("order_item_id", c("order_item_id"), "bigint"),
        ("return_date", c("return_date"), "timestamp_ntz"),
        ("reason", title_case("reason"), "string"),
        ("refund_amount", floor_at_zero("refund_amount"), "decimal(10,2)"),
    ], run)


def silver_reviews(bronze: DataFrame, run: RunContext,
                   drop_out_of_range: bool = False) -> DataFrame:
    """Reviews with a rating.  A rating outside 1-5 becomes NULL and the review
    stays; ``drop_out_of_range`` drops such reviews instead."""
    if drop_out_of_range:
        bronze = bronze.where(c("rating").between(1, 5))
    return _build(bronze, "reviews", [
        ("review_id", c("review_id"), "bigint"),
        ("order_id", c("order_id"), "bigint"),
        ("product_id", c("product_id"), "bigint"),
        ("customer_id", c("customer_id"), "bigint"),
        ("rating", keep_within("rating", 1, 5), "bigint"),
        ("review_text", trim_spaces("review_text"), "string"),
        ("review_date", c("review_date"), "timestamp_ntz"),
    ], run)


def session_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds between two times, both cut to the second; NULL if either is NULL.

    Taken from the fields of the wall-clock values, so the session time zone and its
    daylight-saving jumps never change the result.
    """
    def seconds(ts: str | Column) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (F.unix_date(F.to_date(ts)) * F.lit(86_400).cast("bigint")
                + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))

    return seconds(end) - seconds(start)


def session_columns() -> list[tuple[str, Column, str]]:
    return [
    ("session_id", c("session_id"), "bigint"),
    ("customer_id", c("customer_id"), "bigint"),
    ("session_start", c("session_start"), "timestamp_ntz"),
    ("session_end", c("session_end"), "timestamp_ntz"),
    ("session_duration_sec", session_seconds("session_start", "session_end"), "bigint"),
    ("source", lower_trim("source"), "string"),
    ("medium", lower_trim("medium"), "string"),
    ("campaign_id", c("campaign_id"), "bigint"),
    ("device", title_case("device"), "string"),
    ]


def silver_web_sessions(bronze: DataFrame, run: RunContext) -> DataFrame:
    return _build(bronze, "web_sessions", session_columns(), run)


# Silver table name -> builder, in load order.
SILVER_BUILDERS: dict[str, SilverBuilder] = {
    "categories": silver_categories,
    "suppliers": silver_suppliers,
    "products": silver_products,
    "inventory": silver_inventory,
    "customers": silver_customers,
    "marketing_campaigns": silver_marketing_campaigns,
    "coupons": silver_coupons,
    "orders": silver_orders,
    "order_items": silver_order_items,
    "payments": silver_payments,
    "shipments": silver_shipments,
    "returns": silver_returns,
    "reviews": silver_reviews,
    "web_sessions": silver_web_sessions,
}


def empty_silver(spark: SparkSession, table: str, run: RunContext) -> DataFrame:
    """The typed, empty Silver table for a source that is not present."""
    spec = BY_SILVER[table]
    bronze = spark.createDataFrame([], spec.schema)
    bronze = bronze.withColumns({
        "_loaded_at": ntz(run.as_of),
        "_ingestion_id": F.lit(None).cast("string"),
        "_source_system": F.lit(None).cast("string"),
    })
    return SILVER_BUILDERS[table](bronze, run)
