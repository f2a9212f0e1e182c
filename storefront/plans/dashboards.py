"""Datasets behind the dashboard pages (executive, customer, operations, marketing)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import align, dec, mean, ratio, side_by_side, stack_dimensions
from .measures import (_returns_totals, _sales_totals, _web_totals,
                       revenue_yoy, revenue_yoy_latest_year)
from .refresh import Gold
from .reports import _revenue_by_product


def _with_customer(gold: Gold, fact: DataFrame, *cols: str) -> DataFrame:
    return fact.join(gold.dim("dim_customer", "customer_key", *cols), "customer_key")


def _with_product(gold: Gold, fact: DataFrame, *cols: str) -> DataFrame:
    return fact.join(gold.dim("dim_product", "product_key", *cols), "product_key")


def _with_campaign(gold: Gold, fact: DataFrame, *cols: str) -> DataFrame:
    return fact.join(gold.dim("dim_campaign", "campaign_key", *cols), "campaign_key")


# -- executive -----------------------------------------------------------------


def exec_kpis(gold: Gold, all_dates: Gold | None = None) -> DataFrame:
    """Headline figures.  Growth is taken from ``all_dates`` where given, as facts cut
    to one year would leave nothing to compare with."""
    t = _sales_totals(gold).select(
        dec(F.col("_net"), 22).alias("total_revenue"),
        ratio(F.col("_margin"), F.col("_net")).alias("gross_margin_pct"),
        F.col("_orders").alias("total_orders"),
        ratio(F.col("_net"), F.col("_orders")).alias("avg_order_value"),
        F.col("_cust").alias("active_customers"))
    return side_by_side(t, revenue_yoy_latest_year(all_dates or gold).select("yoy_pct"))


def exec_kpis_by_year_category(gold: Gold) -> DataFrame:
    """Headline figures for every (year, category) slicer pair in one pass.

    An order has one customer key, so counting orders per customer and then
    customers per pair is exact and never multiplies rows as distinct counts do."""
    cal = F.broadcast(gold.dim_date.select("date_key", "year"))
    f = _with_product(gold, gold.fact_sales.join(cal, "date_key"), "category_name")
    pair = ["year", "category_name"]
    amounts = [F.sum("_net").alias("_net"), F.sum("_margin").alias("_margin")]
    agg = (f.groupBy(*pair, "customer_key", "order_id")
           .agg(F.sum("net_revenue").alias("_net"), F.sum("gross_margin").alias("_margin"))
           .groupBy(*pair, "customer_key").agg(*amounts, F.count(F.lit(1)).alias("_orders"))
           .groupBy(*pair).agg(*amounts, F.sum("_orders").alias("total_orders"),
                               F.count(F.lit(1)).alias("active_customers")))
    return agg.select(
        F.col("year").cast("int"), "category_name",
        dec(F.col("_net"), 22).alias("total_revenue"),
        ratio(F.col("_margin"), F.col("_net")).alias("gross_margin_pct"),
        "total_orders",
        ratio(F.col("_net"), F.col("total_orders")).alias("avg_order_value"),
        "active_customers")


def exec_revenue_trend(gold: Gold) -> DataFrame:
    return revenue_yoy(gold).select("year_month", "revenue", "revenue_py")


def exec_top_products(gold: Gold, n: int = 10) -> DataFrame:
    return (_revenue_by_product(gold, "product_name").select("product_name", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("product_name").asc_nulls_last())
            .limit(n))


def exec_revenue_by_category(gold: Gold) -> DataFrame:
    return (_revenue_by_product(gold, "category_name").select("category_name", "revenue")
            .orderBy(F.col("revenue").desc()))


def _revenue_by_customer_attr(gold: Gold, *cols: str) -> DataFrame:
    per_key = gold.fact_sales.groupBy("customer_key").agg(F.sum("net_revenue").alias("_r"))
    return _with_customer(gold, per_key, *cols)


def exec_revenue_by_country(gold: Gold) -> DataFrame:
    return (_revenue_by_customer_attr(gold, "country").groupBy("country")
            .agg(dec(F.sum("_r"), 22).alias("revenue"))
            .orderBy(F.col("revenue").desc()))


# -- customers -----------------------------------------------------------------


def customer_kpis(gold: Gold) -> DataFrame:
    return _sales_totals(gold).select(
        F.col("_cust").alias("active_customers"),
        ratio(F.col("_net"), F.col("_cust")).alias("revenue_per_customer"),
        ratio(F.col("_net"), F.col("_orders")).alias("avg_order_value"),
        ratio(F.col("_qty"), F.col("_orders")).alias("avg_items_per_order"))


def customer_demographics(gold: Gold) -> DataFrame:
    """Net revenue by age band and, separately, by gender."""
    stacked = stack_dimensions(_revenue_by_customer_attr(gold, "age_band", "gender"),
                               ["age_band", "gender"])
    return (stacked.groupBy("dimension", "value")
            .agg(dec(F.sum("_r"), 22).alias("revenue"))
            .orderBy("dimension", F.col("revenue").desc()))


def customer_ranking(gold: Gold) -> DataFrame:
    """Customers by (full name, country): sales and rating aligned per group.

    Facts shrink to one row per customer key before names are joined.  An order has
    one customer key, so its orders add up."""
    per_order = (gold.fact_sales.groupBy("customer_key", "order_id")
                 .agg(F.sum("net_revenue").alias("_r")))
    per_key = per_order.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.sum("_r").alias("_r"))
    sales = (_with_customer(gold, per_key, "full_name", "country")
             .groupBy("full_name", "country")
             .agg(F.sum("_n").alias("total_orders"),
                  dec(F.sum("_r"), 22).alias("total_revenue"),
                  F.count(F.lit(1)).alias("_keys")))
    ratings = gold.fact_reviews.groupBy("customer_key").agg(F.sum("rating").alias("_s"),
                                                            F.count("rating").alias("_c"))
    reviews = (_with_customer(gold, ratings, "full_name", "country")
               .groupBy("full_name", "country")
               .agg(ratio(F.sum("_s"), F.sum("_c")).alias("avg_rating")))
    out = align([sales, reviews], ["full_name", "country"])
    return (out.select("full_name", "country", "total_orders", "total_revenue",
                       ratio(F.col("total_revenue"), F.col("_keys")).alias("revenue_per_customer"),
                       "avg_rating")
            .orderBy(F.col("total_revenue").desc_nulls_last(),
                     F.col("full_name").asc_nulls_last(), F.col("country").asc_nulls_last()))


def customer_geography(gold: Gold) -> DataFrame:
    """Active customers (distinct customer keys with sales) by state and by city."""
    keys = gold.fact_sales.select("customer_key").distinct()
    stacked = stack_dimensions(_with_customer(gold, keys, "state", "city"), ["state", "city"])
    return (stacked.groupBy("dimension", "value")
            .agg(F.count_distinct("customer_key").alias("active_customers"))
            .orderBy("dimension", F.col("active_customers").desc()))


def customer_timeline(gold: Gold, customer_id: int) -> DataFrame:
    """One customer's orders, returns and reviews as one time-ordered history."""
    keys = gold.dim_customer.where(F.col("customer_id") == F.lit(customer_id)) \
                            .select("customer_key")
    orders = (gold.fact_sales.join(keys, "customer_key", "left_semi")
              .groupBy("order_id")
              .agg(F.min("order_date").alias("event_time"),
                   F.sum("net_revenue").alias("amount"))
              .select(F.lit("order").alias("event_type"), "event_time",
                      F.col("order_id").alias("event_id"), dec(F.col("amount"), 22).alias("amount"),
                      F.lit(None).cast("bigint").alias("rating")))
    returns = (gold.fact_returns.join(keys, "customer_key", "left_semi")
               .select(F.lit("return").alias("event_type"),
                       F.col("return_date").alias("event_time"),
                       F.col("return_id").alias("event_id"),
                       dec(F.col("refund_amount"), 22).alias("amount"),
                       F.lit(None).cast("bigint").alias("rating")))
    reviews = (gold.fact_reviews.join(keys, "customer_key", "left_semi")
               .select(F.lit("review").alias("event_type"),
                       F.col("review_date").alias("event_time"),
                       F.col("review_id").alias("event_id"),
                       F.lit(None).cast("decimal(22,2)").alias("amount"), "rating"))
    return (orders.unionByName(returns).unionByName(reviews)
            .orderBy(F.col("event_time").asc_nulls_last(), "event_type", "event_id"))


# -- operations ----------------------------------------------------------------


def ops_kpis(gold: Gold) -> DataFrame:
    sales = gold.fact_sales.agg(F.count(F.lit(1)).alias("_lines"))
    ship = gold.fact_shipments.agg(mean("days_to_deliver").alias("avg_days_to_deliver"),
                                   mean("shipping_cost").alias("avg_shipping_cost"))
    rev = gold.fact_reviews.agg(mean("rating").alias("avg_rating"))
    both = side_by_side(_returns_totals(gold), sales, ship, rev)
    return both.select(ratio(F.col("total_returns"), F.col("_lines")).alias("return_rate"),
                       "total_refunds", "avg_days_to_deliver", "avg_rating",
                       "avg_shipping_cost")


def ops_return_rate_by_category(gold: Gold) -> DataFrame:
    def per_category(fact: DataFrame, name: str) -> DataFrame:
        per_key = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("_n"))
        return (_with_product(gold, per_key, "category_name").groupBy("category_name")
                .agg(F.sum("_n").cast("bigint").alias(name)))

    out = align([per_category(gold.fact_returns, "returns"),
                 per_category(gold.fact_sales, "order_lines")], ["category_name"])
    return out.select("category_name", "returns", "order_lines",
                      ratio(F.col("returns"), F.col("order_lines")).alias("return_rate"))


def ops_return_reasons(gold: Gold) -> DataFrame:
    return (gold.fact_returns.groupBy("reason").agg(F.count(F.lit(1)).alias("returns"))
            .orderBy(F.col("returns").desc()))


def ops_delivery_trend(gold: Gold) -> DataFrame:
    per_day = gold.fact_shipments.groupBy("date_key").agg(
        F.sum("days_to_deliver").alias("_s"), F.count("days_to_deliver").alias("_c"))
    cal = F.broadcast(gold.dim_date.select("date_key", "year_month"))
    return (per_day.join(cal, "date_key").groupBy("year_month")
            .agg(ratio(F.sum("_s"), F.sum("_c")).alias("avg_days_to_deliver"))
            .orderBy("year_month"))


def ops_ratings(gold: Gold) -> DataFrame:
    by_rating = (gold.fact_reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
                 .select(F.lit("rating").alias("dimension"),
                         F.col("rating").cast("string").alias("value"), "reviews",
                         F.lit(None).cast("double").alias("avg_rating")))
    per_key = gold.fact_reviews.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"), F.count("rating").alias("_c"))
    by_category = (_with_product(gold, per_key, "category_name").groupBy("category_name")
                   .agg(F.sum("_n").cast("bigint").alias("reviews"),
                        ratio(F.sum("_s"), F.sum("_c")).alias("avg_rating"))
                   .select(F.lit("category_name").alias("dimension"),
                           F.col("category_name").alias("value"), "reviews", "avg_rating"))
    return by_rating.unionByName(by_category).orderBy("dimension", "value")


def ops_carriers(gold: Gold) -> DataFrame:
    return (gold.fact_shipments.groupBy("carrier")
            .agg(mean("days_to_deliver").alias("avg_days_to_deliver"),
                 mean("shipping_cost").alias("avg_shipping_cost"),
                 F.count(F.lit(1)).alias("shipments"))
            .orderBy(F.col("shipments").desc()))


# -- marketing -----------------------------------------------------------------


def marketing_kpis(gold: Gold) -> DataFrame:
    orders = gold.fact_sales.agg(F.count_distinct("order_id").alias("total_orders"))
    both = side_by_side(_web_totals(gold), orders)
    return both.select(
        "total_sessions",
        ratio(F.col("total_orders"), F.col("total_sessions")).alias("conversion_rate"),
        (ratio(F.col("_secs"), F.col("total_sessions")) / 60).alias("avg_session_minutes"),
        "total_orders")


def marketing_traffic(gold: Gold) -> DataFrame:
    stacked = stack_dimensions(gold.fact_web_sessions.select("source", "medium", "device"),
                               ["source", "medium", "device"])
    return (stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy("dimension", F.col("sessions").desc()))


def marketing_campaign_roi(gold: Gold) -> DataFrame:
    group = ["campaign_name", "channel", "budget"]
    sessions = (gold.fact_web_sessions.groupBy("campaign_key")
                .agg(F.count(F.lit(1)).alias("_n")))
    sessions = (_with_campaign(gold, sessions, *group).groupBy(*group)
                .agg(F.sum("_n").cast("bigint").alias("sessions")))
    revenue = gold.fact_sales.groupBy("campaign_key").agg(F.sum("net_revenue").alias("_r"))
    revenue = (_with_campaign(gold, revenue, *group).groupBy(*group)
               .agg(dec(F.sum("_r"), 22).alias("revenue")))
    out = align([sessions, revenue], group)
    return (out.select("campaign_name", "channel", "budget", "sessions", "revenue",
                       ratio(F.col("revenue"), F.col("budget")).alias("roi"))
            .orderBy(F.col("revenue").desc_nulls_last()))


def marketing_channel_revenue(gold: Gold) -> DataFrame:
    per_key = gold.fact_sales.groupBy("campaign_key").agg(F.sum("net_revenue").alias("_r"))
    return (_with_campaign(gold, per_key, "channel").groupBy("channel")
            .agg(dec(F.sum("_r"), 22).alias("revenue"))
            .orderBy(F.col("revenue").desc()))
