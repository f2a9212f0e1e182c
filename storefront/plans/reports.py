"""Business reports over Gold, plus analyses for large scales.

Facts are aggregated on their dimension key before joining the dimension,
so each join sees one row per key instead of one per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import dec, ratio
from .refresh import Gold
from .views import vw_customer_360


def _calendar(gold: Gold) -> DataFrame:
    # 2,558 rows whatever the data size: always safe to broadcast.
    return F.broadcast(gold.dim_date)


def monthly_revenue_margin(gold: Gold) -> DataFrame:
    """Net revenue and gross margin per calendar month, in date order; sales
    before the calendar or undated form the 'Unknown' group, first."""
    per_day = (gold.fact_sales.groupBy("date_key")
               .agg(F.sum("net_revenue").alias("n"), F.sum("gross_margin").alias("m")))
    joined = per_day.join(_calendar(gold), "date_key")
    return (joined.groupBy("year", "month_num", "month_name")
            .agg(dec(F.sum("n"), 22).alias("net_revenue"),
                 dec(F.sum("m"), 22).alias("gross_margin"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("month_num").asc_nulls_first()))


def _revenue_by_product(gold: Gold, *group: str) -> DataFrame:
    per_key = (gold.fact_sales.groupBy("product_key")
               .agg(F.sum("net_revenue").alias("r"), F.sum("quantity").alias("u")))
    products = gold.dim("dim_product", "product_key", "product_name", "category_name")
    return (per_key.join(products, "product_key").groupBy(*group)
            .agg(dec(F.sum("r"), 22).alias("revenue"), F.sum("u").cast("bigint").alias("units")))


def top_products(gold: Gold, n: int = 10) -> DataFrame:
    """Top product names with their category by net revenue, with units."""
    return (_revenue_by_product(gold, "product_name", "category_name")
            .orderBy(F.col("revenue").desc(), F.col("product_name").asc_nulls_last(),
                     F.col("category_name").asc_nulls_last())
            .limit(n))


def revenue_by_country(gold: Gold) -> DataFrame:
    """Distinct orders and net revenue by the customer's country at order time."""
    per_order = (gold.fact_sales.groupBy("customer_key", "order_id")
                 .agg(F.sum("net_revenue").alias("r")))
    customers = gold.dim("dim_customer", "customer_key", "country")
    return (per_order.join(customers, "customer_key").groupBy("country")
            .agg(F.count_distinct("order_id").alias("orders"),
                 dec(F.sum("r"), 22).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("country").asc_nulls_last()))


def category_sales_vs_refunds(gold: Gold) -> DataFrame:
    """Revenue and refunds per category, returns joined to sales on order and
    product key the way the published report does: a sale with two matching
    returns counts twice.  Returns are pre-aggregated per (order, product
    key), which gives the same sums without materialising the fan-out."""
    returns = (gold.fact_returns.groupBy("order_id", "product_key")
               .agg(F.count(F.lit(1)).alias("_matches"), F.sum("refund_amount").alias("_ref")))
    sales = gold.fact_sales.select("order_id", "product_key", "net_revenue")
    joined = sales.join(returns, ["order_id", "product_key"], "left")
    per_key = (joined.groupBy("product_key")
               .agg(F.sum(F.col("net_revenue") * F.coalesce("_matches", F.lit(1))).alias("s"),
                    F.sum("_ref").alias("f")))
    products = gold.dim("dim_product", "product_key", "category_name")
    return (per_key.join(products, "product_key").groupBy("category_name")
            .agg(dec(F.sum("s"), 22).alias("sales_revenue"),
                 dec(F.coalesce(F.sum("f"), F.lit(0)), 20).alias("refunds"))
            .orderBy(F.col("sales_revenue").desc(), F.col("category_name").asc_nulls_last()))


def top_customers_lifetime(gold: Gold, n: int = 10) -> DataFrame:
    """Top current customers by lifetime net revenue from the customer 360 view.

    Revenue alone decides who they are; the other figures are computed for them only.
    """
    keys = gold.dim("dim_customer", "customer_key", "customer_id")
    revenue = (gold.fact_sales.groupBy("customer_key").agg(F.sum("net_revenue").alias("_revenue"))
               .join(keys, "customer_key").groupBy("customer_id").agg(F.sum("_revenue").alias("_revenue")))
    top = (gold.dim_customer.where("is_current AND customer_key <> -1").select("customer_id")
           .join(revenue, "customer_id", "left")
           .orderBy(F.coalesce("_revenue", F.lit(0)).desc(), F.col("customer_id").asc())
           .limit(n).select("customer_id"))
    customers = gold.dim_customer.where(F.col("customer_id").isin([r[0] for r in top.collect()]))
    return (vw_customer_360(gold.fact_sales, gold.fact_returns, gold.fact_reviews, customers)
            .orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
            .limit(n)
            .select("customer_id", "full_name", "country", "total_orders", "total_revenue",
                    "total_returns", "avg_rating"))


def sales_control_totals(gold: Gold) -> DataFrame:
    """Whole-fact totals that every sales measure must agree with."""
    return gold.fact_sales.agg(
        dec(F.sum("net_revenue"), 22).alias("total_revenue"),
        dec(F.sum("gross_margin"), 22).alias("gross_margin"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_qty"))


def approx_active_customers_monthly(silver_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++ sketches,
    merged map-side, so no customer list is ever shuffled)."""
    return (silver_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")))


def order_values(gold: Gold) -> DataFrame:
    """Net revenue per order with the order's calendar month ('Unknown' off the calendar)."""
    per_order = (gold.fact_sales.groupBy("order_id", "date_key")
                 .agg(F.sum("net_revenue").alias("order_value")))
    months = _calendar(gold).select("date_key", "year_month")
    return per_order.join(months, "date_key")


def approx_order_value_quantiles(gold: Gold, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    The percentile sketch keeps about ``accuracy`` samples per group, so the
    rank error stays within 1/accuracy of the group size at any scale.
    """
    q = F.percentile_approx(F.col("order_value").cast("double"),
                            F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (order_values(gold).groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("year_month", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def cohort_retention_monthly(gold: Gold) -> DataFrame:
    """Share of each first-order-month cohort buying again in each later month.

    One pass over the sales: each customer's months with a purchase, the
    first of them by a window over the customer, then counts per (cohort,
    period).  Every customer buys in their cohort month, so period 0 holds
    the cohort size.
    """
    ids = gold.dim("dim_customer", "customer_key", "customer_id") \
              .where(F.col("customer_key") != -1)
    months = _calendar(gold).where(F.col("date_key") != -1).select(
        "date_key", (F.col("year") * 12 + F.col("month_num") - 1).alias("m"))
    active = (gold.fact_sales.where((F.col("customer_key") != -1) & (F.col("date_key") != -1))
              .select("customer_key", "date_key").distinct()
              .join(months, "date_key").join(ids, "customer_key")
              .select("customer_id", "m").distinct())
    first = F.min("m").over(Window.partitionBy("customer_id"))
    periods = (active.withColumn("cohort_m", first)
               .groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).alias("period"))
               .agg(F.count(F.lit(1)).alias("active_customers")))
    # At most (months x months) rows here, so the window over a cohort is small.
    size = F.max(F.when(F.col("period") == 0, F.col("active_customers"))) \
            .over(Window.partitionBy("cohort_m"))
    label = F.format_string("%04d-%02d", (F.col("cohort_m") / 12).cast("int"),
                            (F.col("cohort_m") % 12 + 1).cast("int"))
    return (periods.withColumn("cohort_size", size)
            .select(label.alias("cohort"), F.col("period").cast("int").alias("period"),
                    F.col("cohort_size").cast("bigint"),
                    F.col("active_customers").cast("bigint"),
                    ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"))
            .orderBy("cohort", "period"))


def revenue_by_ship_date(gold: Gold) -> DataFrame:
    """Net revenue by the month in which each order first shipped (a second
    date role beside the order date); orders never shipped form 'Unshipped'."""
    first_ship = (gold.fact_shipments.where(F.col("shipped_date").isNotNull())
                  .groupBy("order_id").agg(F.min("shipped_date").alias("first_shipped")))
    per_order = gold.fact_sales.groupBy("order_id").agg(F.sum("net_revenue").alias("r"))
    joined = per_order.join(first_ship, "order_id", "left")
    month = F.coalesce(F.date_format("first_shipped", "yyyy-MM"), F.lit("Unshipped"))
    return (joined.groupBy(month.alias("ship_month"))
            .agg(F.count(F.lit(1)).alias("orders"), dec(F.sum("r"), 22).alias("revenue"))
            .orderBy("ship_month"))
