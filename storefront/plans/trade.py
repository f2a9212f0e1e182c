"""Analyses for the people who buy, price, promote and collect.

Each amount is summed on its own key before anything is joined, so a second
payment, return or line of an order never repeats another amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.scd import UNKNOWN_KEY
from .common import dec, ratio
from .refresh import Gold


def coupon_performance(gold: Gold, coupons: DataFrame) -> DataFrame:
    """Orders, revenue, discount and margin of every coupon in ``coupons``.

    A sale counts for the coupon that its order names; without one, or with one that
    the dimension lacks, for the unknown member.  Coupons that nobody used show 0.
    """
    per_order = (gold.fact_sales.groupBy("order_id")
                 .agg(F.sum("net_revenue").alias("_net"), F.sum("discount_amt").alias("_disc"),
                      F.sum("gross_margin").alias("_margin")))
    per_coupon = (per_order.join(gold.silver("orders").select("order_id", "coupon_id"), "order_id")
                  .groupBy("coupon_id")
                  .agg(F.count(F.lit(1)).alias("_orders"), F.sum("_net").alias("_net"),
                       F.sum("_disc").alias("_disc"), F.sum("_margin").alias("_margin")))
    keys = (coupons.where((F.col("coupon_key") != UNKNOWN_KEY) & F.col("coupon_id").isNotNull())
            .select("coupon_id", "coupon_key"))
    sales = (per_coupon.join(keys, "coupon_id", "left")
             .groupBy(F.coalesce("coupon_key", F.lit(UNKNOWN_KEY)).alias("coupon_key"))
             .agg(*[F.sum(c).alias(c) for c in ("_orders", "_net", "_disc", "_margin")]))

    def amount(column: str):
        return dec(F.coalesce(column, F.lit(0)), 22)

    return (coupons.select("coupon_key", "code", "discount_type").join(sales, "coupon_key", "left")
            .select("coupon_key", "code", "discount_type",
                    F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
                    amount("_net").alias("net_revenue"), amount("_disc").alias("discount"),
                    amount("_margin").alias("gross_margin")))


def order_settlement(gold: Gold) -> DataFrame:
    """Each order's total beside its lines, completed payments and refunds.

    A positive balance is still owed, a negative one was paid too much.
    """
    lines = gold.silver("order_items")
    refunds = (gold.silver("returns").groupBy("order_item_id")
               .agg(F.sum("refund_amount").alias("refunded"))
               .join(lines.select("order_item_id", "order_id"), "order_item_id"))
    payments = gold.silver("payments").where(F.col("payment_status") == "COMPLETED")
    # Stacked instead of joined: one shuffle brings all three sums together.
    amounts = (lines.select("order_id", F.col("line_total").alias("lines_total"))
               .unionByName(payments.select("order_id", F.col("amount").alias("paid")),
                            allowMissingColumns=True)
               .unionByName(refunds.select("order_id", "refunded"), allowMissingColumns=True)
               .groupBy("order_id")
               .agg(*[F.sum(c).alias(c) for c in ("lines_total", "paid", "refunded")]))
    joined = (gold.silver("orders").select("order_id", "status",
                                           F.col("total_amount").alias("order_total"))
              .join(amounts, "order_id", "left"))
    sums = {c: dec(F.coalesce(c, F.lit(0)), 22) for c in ("lines_total", "paid", "refunded")}
    return (joined.withColumns(sums)
            .select("order_id", "status", "order_total", "lines_total", "paid", "refunded",
                    dec(F.col("order_total") - F.col("paid"), 22).alias("balance")))


def products_bought_together(gold: Gold) -> DataFrame:
    """Pairs of products that share orders, and how far each pair exceeds chance.

    ``lift`` is the pair's number of orders against the number expected if the two
    products sold independently.  Versions of a product count as one.  Orders are
    joined with themselves on their id, so a very long order is split like any other
    skewed key and never gathered in one place.
    """
    products = gold.dim("dim_product", "product_key", "product_id")
    bought = (gold.fact_sales.where(F.col("product_key") != UNKNOWN_KEY)
              .select("order_id", "product_key").join(products, "product_key")
              .select("order_id", "product_id").distinct())
    pairs = (bought.withColumnRenamed("product_id", "product_a")
             .join(bought.withColumnRenamed("product_id", "product_b"), "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = bought.agg(F.count_distinct("order_id")).scalar()
    return (pairs.join(sold.toDF("product_a", "_a"), "product_a")
            .join(sold.toDF("product_b", "_b"), "product_b")
            .select("product_a", "product_b", "orders",
                    ratio(F.col("orders").cast("double") * all_orders,
                          F.col("_a").cast("double") * F.col("_b")).alias("lift")))


def stock_cover(gold: Gold, inventory: DataFrame, days: int = 30) -> DataFrame:
    """How many days each product's stock lasts at the pace of its latest sales.

    The pace is that of the ``days`` days up to the latest sale of any product.
    Without sales in them, or without a known stock, the cover is NULL.
    """
    last_day = gold.fact_sales.agg(F.to_date(F.max("order_date"))).scalar()
    recent = gold.fact_sales.where(
        F.col("order_date") >= F.date_sub(last_day, days - 1).cast("timestamp_ntz"))
    products = gold.dim_product.where(F.col("product_key") != UNKNOWN_KEY)
    units = (recent.groupBy("product_key").agg(F.sum("quantity").alias("_q"))
             .join(products.select("product_key", "product_id"), "product_key")
             .groupBy("product_id").agg(F.sum("_q").alias("_units")))
    names = products.where("is_current").select("product_id", "product_name")
    stock = (inventory.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.sum("stock_qty").cast("bigint").alias("stock"),
                  F.min(F.when(F.col("restock_date") > last_day, F.col("restock_date")))
                   .alias("next_restock")))
    sold = F.coalesce("_units", F.lit(0)).cast("bigint")
    return (stock.join(names, "product_id", "left").join(units, "product_id", "left")
            .select("product_id", "product_name", "stock", sold.alias("units_sold"),
                    ratio(F.col("stock") * F.lit(days), sold).alias("days_of_cover"),
                    "next_restock"))
