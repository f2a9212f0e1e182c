"""Gold facts: one row per valid child row, with dimension keys and measures.

A child whose parent row was rejected drops (inner join); a dimension miss
gives key -1.  Customer and product keys are point-in-time: the version
valid at the fact's own event time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunContext
from ..functions.dates import date_key, ntz
from ..operators.lookups import lookup_key, lookup_point_in_time


@dataclass
class DimSet:
    """Dimension tables of one load, with row counts when known."""

    customer: DataFrame
    product: DataFrame
    campaign: DataFrame
    coupon: DataFrame
    rows: dict[str, int]

    def count(self, name: str) -> int | None:
        return self.rows.get(name)


def _audit(run: RunContext) -> list:
    return [ntz(run.as_of).alias("_fact_loaded_at"),
            F.lit(run.run_id).alias("_fact_run_id")]


def _customer_at(df: DataFrame, id_col: str, ts_col: str, dims: DimSet) -> DataFrame:
    return lookup_point_in_time(df, id_col, ts_col, dims.customer, "customer_id",
                                "customer_key", "customer_key",
                                dim_rows=dims.count("dim_customer"))


def _product_at(df: DataFrame, id_col: str, ts_col: str, dims: DimSet,
                carry: dict[str, str] | None = None) -> DataFrame:
    return lookup_point_in_time(df, id_col, ts_col, dims.product, "product_id",
                                "product_key", "product_key", carry=carry,
                                dim_rows=dims.count("dim_product"))


def fact_sales(silver: dict[str, DataFrame], dims: DimSet, run: RunContext) -> DataFrame:
    orders = silver["orders"].select(
        "order_id", F.col("customer_id").alias("_customer_id"), "order_date",
        F.col("campaign_id").alias("_campaign_id"), F.col("coupon_id").alias("_coupon_id"))
    # All lines of an order share these keys, so they are looked up once an order.
    orders = _customer_at(orders, "_customer_id", "order_date", dims)
    orders = lookup_key(orders, "_campaign_id", dims.campaign, "campaign_id", "campaign_key",
                        "campaign_key", dims.count("dim_campaign"))
    orders = lookup_key(orders, "_coupon_id", dims.coupon, "coupon_id", "coupon_key",
                        "coupon_key", dims.count("dim_coupon"))
    lines = silver["order_items"].select(
        "order_item_id", "order_id", F.col("product_id").alias("_product_id"), "quantity",
        "unit_price", "discount", "tax")
    keys = ("order_id", "order_date", "customer_key", "campaign_key", "coupon_key")
    f = lines.join(orders.select(*keys).hint("merge"), "order_id")
    f = _product_at(f, "_product_id", "order_date", dims, carry={"cost": "_cost"})
    q, p = F.col("quantity"), F.col("unit_price")
    gross = (q * p).cast("decimal(12,2)")
    net = (q * p - F.col("discount")).cast("decimal(12,2)")
    cost = (q * F.coalesce(F.col("_cost"), F.lit(0))).cast("decimal(12,2)")
    return f.select(
        "order_item_id", "order_id", date_key("order_date").alias("date_key"),
        "customer_key", "product_key", "campaign_key", "coupon_key", "quantity", "unit_price",
        gross.alias("gross_revenue"),
        F.col("discount").alias("discount_amt"), F.col("tax").alias("tax_amt"),
        net.alias("net_revenue"), cost.alias("cost_amt"),
        (net - cost).cast("decimal(12,2)").alias("gross_margin"),
        "order_date", *_audit(run))


def _order_customers(silver: dict[str, DataFrame]) -> DataFrame:
    """Customers of orders.  Two narrow columns of millions of orders look small enough to
    broadcast, yet take hundreds of MB of the driver's memory, so they are merged."""
    return (silver["orders"].select("order_id", F.col("customer_id").alias("_customer_id"))
            .hint("merge"))


def fact_payments(silver: dict[str, DataFrame], dims: DimSet, run: RunContext) -> DataFrame:
    f = silver["payments"].join(_order_customers(silver), "order_id")
    f = _customer_at(f, "_customer_id", "payment_date", dims)
    return f.select("payment_id", "order_id", "transaction_id",
                    date_key("payment_date").alias("date_key"), "customer_key", "amount",
                    "payment_status", F.col("method").alias("payment_method"), "payment_date",
                    *_audit(run))


def fact_shipments(silver: dict[str, DataFrame], dims: DimSet, run: RunContext) -> DataFrame:
    f = silver["shipments"].join(_order_customers(silver), "order_id")
    f = _customer_at(f, "_customer_id", "shipped_date", dims)
    return f.select("shipment_id", "order_id", date_key("shipped_date").alias("date_key"),
                    "customer_key", "shipping_status", "carrier", "shipping_cost",
                    "days_to_deliver", "shipped_date", "delivery_date", *_audit(run))


def fact_returns(silver: dict[str, DataFrame], dims: DimSet, run: RunContext) -> DataFrame:
    lines = silver["order_items"].select("order_item_id", "order_id",
                                         F.col("product_id").alias("_product_id")).hint("merge")
    f = (silver["returns"].join(lines, "order_item_id")
                          .join(_order_customers(silver), "order_id"))
    f = _customer_at(f, "_customer_id", "return_date", dims)
    f = _product_at(f, "_product_id", "return_date", dims)
    return f.select("return_id", "order_item_id", "order_id",
                    date_key("return_date").alias("date_key"), "customer_key", "product_key",
                    "reason", "refund_amount", "return_date", *_audit(run))


def fact_reviews(silver: dict[str, DataFrame], dims: DimSet, run: RunContext) -> DataFrame:
    f = silver["reviews"].select("review_id", "order_id",
                                 F.col("customer_id").alias("_customer_id"),
                                 F.col("product_id").alias("_product_id"),
                                 "rating", "review_date")
    f = _customer_at(f, "_customer_id", "review_date", dims)
    f = _product_at(f, "_product_id", "review_date", dims)
    return f.select("review_id", "order_id", date_key("review_date").alias("date_key"),
                    "customer_key", "product_key", "rating", "review_date", *_audit(run))


def fact_web_sessions(silver: dict[str, DataFrame], dims: DimSet,
                      run: RunContext) -> DataFrame:
    f = silver["web_sessions"].select(
        "session_id", F.col("customer_id").alias("_customer_id"),
        F.col("campaign_id").alias("_campaign_id"), "source", "medium", "device",
        "session_duration_sec", "session_start")
    f = _customer_at(f, "_customer_id", "session_start", dims)
    f = lookup_key(f, "_campaign_id", dims.campaign, "campaign_id", "campaign_key",
                   "campaign_key", dims.count("dim_campaign"))
    return f.select("session_id", date_key("session_start").alias("date_key"),
                    "customer_key", "campaign_key", "source", "medium", "device",
                    "session_duration_sec", "session_start", *_audit(run))


# Fact name -> (builder, event-time column used to partition the stored table by month).
FACT_BUILDERS = {
    "fact_sales": (fact_sales, "order_date"),
    "fact_payments": (fact_payments, "payment_date"),
    "fact_shipments": (fact_shipments, "shipped_date"),
    "fact_returns": (fact_returns, "return_date"),
    "fact_reviews": (fact_reviews, "review_date"),
    "fact_web_sessions": (fact_web_sessions, "session_start"),
}
