"""Runnable jobs: each takes a SparkSession and the folder of source tables.

Report jobs read the Gold layer of the first load of that folder, built
once per session (and reused from the shared folder while the sources and
this code are unchanged).  Load jobs run their stage into a warehouse of
their own, so rerunning one never disturbs the tables other jobs read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import FIRST_RUN, shared_dir
from .plans import audience, dashboards, gate, measures, quality, reports, trade
from .plans import dimensions as dims
from .plans.refresh import (Gold, Warehouse, bronze_ingest as _bronze_ingest, first_run,
                            gold_dimensions_refresh as _gold_dims,
                            gold_facts_refresh as _gold_facts,
                            gold_views_refresh as _gold_views,
                            silver_refresh as _silver_refresh, source_fingerprint,
                            warehouse_refresh as _warehouse_refresh)
from .plans.quarantine import quarantine_rejects as _quarantine_rejects
from .plans.silver import SILVER_BUILDERS
from .plans.slicers import refresh_pages
from .sources.bronze import bronze_stamp
from .sources.io import source_path, stream_glob
from .sources.tables import BY_SOURCE
from .streaming import sessions as streams


def _gold(spark: SparkSession, sf_dir: str) -> Gold:
    return first_run(spark, sf_dir)


def job_warehouse(spark: SparkSession, sf_dir: str, job: str) -> Warehouse:
    root = f"{shared_dir(spark)}/storefront/{job}-{source_fingerprint(spark, sf_dir)}"
    return Warehouse(spark, root)


# -- load stages -----------------------------------------------------------------


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot every source table into Bronze; the run's log rows."""
    wh = job_warehouse(spark, sf_dir, "bronze_ingest")
    return _bronze_ingest(wh, sf_dir, FIRST_RUN.stage("bronze"))


def _through_bronze(spark: SparkSession, sf_dir: str, job: str) -> Warehouse:
    wh = job_warehouse(spark, sf_dir, job)
    b = FIRST_RUN.stage("bronze")
    if wh.stage_tables(b.run_id, "bronze") is None:
        _bronze_ingest(wh, sf_dir, b)
    return wh


def silver_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild every Silver table from Bronze; the run's log rows."""
    wh = _through_bronze(spark, sf_dir, "silver_refresh")
    return _silver_refresh(wh, FIRST_RUN.stage("bronze").run_id, FIRST_RUN.stage("silver"))


def _through_silver(spark: SparkSession, sf_dir: str, job: str) -> Warehouse:
    wh = _through_bronze(spark, sf_dir, job)
    s = FIRST_RUN.stage("silver")
    if wh.stage_tables(s.run_id, "silver") is None:
        _silver_refresh(wh, FIRST_RUN.stage("bronze").run_id, s)
    return wh


def gold_dimensions_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the five dimensions from Silver; the run's log rows."""
    wh = _through_silver(spark, sf_dir, "gold_dimensions_refresh")
    return _gold_dims(wh, FIRST_RUN.stage("silver").run_id, FIRST_RUN.stage("golddim"))


def gold_facts_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the six facts; the run's log rows."""
    wh = _through_silver(spark, sf_dir, "gold_facts_refresh")
    d = FIRST_RUN.stage("golddim")
    if wh.stage_tables(d.run_id, "dimensions") is None:
        _gold_dims(wh, FIRST_RUN.stage("silver").run_id, d)
    return _gold_facts(wh, FIRST_RUN.stage("silver").run_id, d.run_id,
                       FIRST_RUN.stage("goldfact"))


def gold_views_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Define the three reporting views; each view's row count."""
    return _gold_views(_gold(spark, sf_dir))


def warehouse_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source to views as one job; this run's load-run rows."""
    wh = job_warehouse(spark, sf_dir, "warehouse_refresh")
    return _warehouse_refresh(wh, sf_dir, FIRST_RUN)


# -- Silver ------------------------------------------------------------------------


def _silver(name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return _gold(spark, sf_dir).silver(name)
    job.__name__ = f"silver_{name}"
    job.__doc__ = f"The cleaned Silver {name} table of the first load."
    return job


silver_categories = _silver("categories")
silver_suppliers = _silver("suppliers")
silver_products = _silver("products")
silver_customers = _silver("customers")
silver_marketing_campaigns = _silver("marketing_campaigns")
silver_orders = _silver("orders")
silver_order_items = _silver("order_items")
silver_payments = _silver("payments")
silver_shipments = _silver("shipments")
silver_returns = _silver("returns")
silver_reviews = _silver("reviews")
silver_web_sessions = _silver("web_sessions")


def _extra_table(spark: SparkSession, sf_dir: str, file: str, name: str) -> DataFrame:
    """A Silver table from a file that is not part of the warehouse's own load."""
    raw = spark.read.schema(BY_SOURCE[name].schema).parquet(source_path(sf_dir, file))
    return SILVER_BUILDERS[name](bronze_stamp(raw, FIRST_RUN.stage("bronze")),
                                 FIRST_RUN.stage("silver"))


def silver_coupons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid coupons with a positive value, one row per coupon."""
    return _extra_table(spark, sf_dir, "shop_coupons", "coupons")


def silver_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stock of each product in each warehouse, one row per inventory id."""
    return _extra_table(spark, sf_dir, "shop_inventory", "inventory")


# -- dimensions (first load, run r1) -------------------------------------------------


def stg_dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims.stg_dim_customer(_gold(spark, sf_dir).silver("customers"))


def stg_dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return dims.stg_dim_product(g.silver("products"), g.silver("categories"),
                                g.silver("suppliers"))


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims.dim_customer(spark, None, stg_dim_customer(spark, sf_dir), FIRST_RUN)


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims.dim_product(spark, None, stg_dim_product(spark, sf_dir), FIRST_RUN)


def dim_campaign(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims.dim_campaign(spark, None, _gold(spark, sf_dir).silver("marketing_campaigns"),
                             FIRST_RUN)


def dim_coupon(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims.dim_coupon(spark, None, silver_coupons(spark, sf_dir), FIRST_RUN)


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).dim_date


# -- facts and views -------------------------------------------------------------------


def _fact(name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return _gold(spark, sf_dir).table(name)
    job.__name__ = name
    job.__doc__ = f"The {name} table of the first load."
    return job


fact_sales = _fact("fact_sales")
fact_payments = _fact("fact_payments")
fact_shipments = _fact("fact_shipments")
fact_returns = _fact("fact_returns")
fact_reviews = _fact("fact_reviews")
fact_web_sessions = _fact("fact_web_sessions")


def vw_sales_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).vw_sales_detail()


def vw_customer_360(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).vw_customer_360()


def vw_load_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _gold(spark, sf_dir).vw_load_runs()


# -- reconciliation and audits --------------------------------------------------------


def source_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.source_inventory(spark, sf_dir)


def reconcile_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return quality.reconcile_bronze(spark, sf_dir, quality.bronze_tables(
        g.wh, FIRST_RUN.stage("bronze").run_id))


def reconcile_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return quality.reconcile_silver(
        spark, quality.bronze_tables(g.wh, FIRST_RUN.stage("bronze").run_id),
        quality.silver_tables(g.wh, g.silver_run_id))


def audit_static_dims(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.audit_static_dims(_gold(spark, sf_dir))


def audit_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.audit_orphans(_gold(spark, sf_dir))


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.run_summary(_gold(spark, sf_dir).wh.read_log("bronze"))


def silver_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest five runs of the Silver run log."""
    return quality.run_summary(_gold(spark, sf_dir).wh.read_log("silver"),
                               run_col="silver_run_id", rows_col="row_count")


def layer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.layer_summary(_gold(spark, sf_dir).vw_load_runs())


def lineage_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.lineage_summary(_gold(spark, sf_dir).silver("orders"))


def quarantine_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set aside every source row that was not loaded; rows per table and outcome."""
    return _quarantine_rejects(_gold(spark, sf_dir), FIRST_RUN.stage("bronze").run_id)


def find_uncastable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze order_items rows whose quantity does not convert to a whole number."""
    g = _gold(spark, sf_dir)
    bronze = quality.bronze_tables(g.wh, FIRST_RUN.stage("bronze").run_id)
    raw = spark.read.parquet(bronze["order_items"])
    return quality.find_uncastable(raw, "quantity", "bigint", "order_item_id")


def audit_date_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.audit_date_coverage(_gold(spark, sf_dir))


def audit_view_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.audit_view_grain(_gold(spark, sf_dir))


# -- reports -------------------------------------------------------------------------


def _report(fn):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(_gold(spark, sf_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


monthly_revenue_margin = _report(reports.monthly_revenue_margin)
top_products = _report(reports.top_products)
revenue_by_country = _report(reports.revenue_by_country)
category_sales_vs_refunds = _report(reports.category_sales_vs_refunds)
top_customers_lifetime = _report(reports.top_customers_lifetime)
sales_control_totals = _report(reports.sales_control_totals)
approx_order_value_quantiles = _report(reports.approx_order_value_quantiles)
cohort_retention_monthly = _report(reports.cohort_retention_monthly)
revenue_by_ship_date = _report(reports.revenue_by_ship_date)

measures_sales_totals = _report(measures.measures_sales_totals)
measures_orders = _report(measures.measures_orders)
measures_customers = _report(measures.measures_customers)
measures_returns = _report(measures.measures_returns)
measures_reviews = _report(measures.measures_reviews)
measures_web = _report(measures.measures_web)
measures_payments = _report(measures.measures_payments)
measures_shipping = _report(measures.measures_shipping)
revenue_yoy = _report(measures.revenue_yoy)
revenue_ytd = _report(measures.revenue_ytd)
revenue_mom = _report(measures.revenue_mom)
revenue_running_total = _report(measures.revenue_running_total)
revenue_yoy_latest_year = _report(measures.revenue_yoy_latest_year)

exec_kpis = _report(dashboards.exec_kpis)
exec_kpis_by_year_category = _report(dashboards.exec_kpis_by_year_category)
exec_revenue_trend = _report(dashboards.exec_revenue_trend)
exec_top_products = _report(dashboards.exec_top_products)
exec_revenue_by_category = _report(dashboards.exec_revenue_by_category)
exec_revenue_by_country = _report(dashboards.exec_revenue_by_country)
customer_kpis = _report(dashboards.customer_kpis)
customer_demographics = _report(dashboards.customer_demographics)
customer_ranking = _report(dashboards.customer_ranking)
customer_geography = _report(dashboards.customer_geography)
ops_kpis = _report(dashboards.ops_kpis)
ops_return_rate_by_category = _report(dashboards.ops_return_rate_by_category)
ops_return_reasons = _report(dashboards.ops_return_reasons)
ops_delivery_trend = _report(dashboards.ops_delivery_trend)
ops_ratings = _report(dashboards.ops_ratings)
ops_carriers = _report(dashboards.ops_carriers)
marketing_kpis = _report(dashboards.marketing_kpis)
marketing_traffic = _report(dashboards.marketing_traffic)
marketing_campaign_roi = _report(dashboards.marketing_campaign_roi)
marketing_channel_revenue = _report(dashboards.marketing_channel_revenue)


order_settlement = _report(trade.order_settlement)
products_bought_together = _report(trade.products_bought_together)


def coupon_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, revenue, discount and margin per coupon, unused coupons included."""
    return trade.coupon_performance(_gold(spark, sf_dir), dim_coupon(spark, sf_dir))


def source_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """All fourteen source tables by the name of their file."""
    files = {"coupons": "shop_coupons", "inventory": "shop_inventory"}
    return {files.get(n, n): spark.read.schema(t.schema).parquet(source_path(sf_dir, files.get(n, n)))
            for n, t in BY_SOURCE.items()}


def quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tests of keys and references in every source table."""
    return gate.quality_gate(source_tables(spark, sf_dir))


def order_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and revenue credited to the session before them, by traffic source."""
    return audience.order_attribution(_gold(spark, sf_dir))


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every customer with sales."""
    return audience.customer_segments(_gold(spark, sf_dir))


def stock_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days that each product's stock lasts at the pace of its latest sales."""
    return trade.stock_cover(_gold(spark, sf_dir), silver_inventory(spark, sf_dir))


def approx_active_customers_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.approx_active_customers_monthly(_gold(spark, sf_dir).silver("orders"))


def star_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A dashboard slice: sales, returns and web measures by year and category.

    Web sessions have a date but no product, so each year's sessions repeat
    on every category row of that year."""
    return measures.star_slice(
        _gold(spark, sf_dir),
        ["total_revenue", "total_orders", "gross_margin_pct", "total_returns",
         "return_rate", "total_sessions"],
        by=["year", "category_name"])


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All datasets of the dashboard pages for Brazil in 2024, as one table of figures."""
    return refresh_pages(_gold(spark, sf_dir), {"year": [2024], "country": ["Brazil"]},
                         f"{shared_dir(spark)}/storefront/dashboards-{uuid.uuid4().hex}")


def customer_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drill-through history of the customer with the highest lifetime revenue."""
    g = _gold(spark, sf_dir)
    top = (g.vw_customer_360().orderBy(F.col("total_revenue").desc(), "customer_id")
           .select("customer_id").first())
    return dashboards.customer_timeline(g, top["customer_id"] if top else -1)


# -- streams ---------------------------------------------------------------------------


def web_sessions_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = job_warehouse(spark, sf_dir, "web_sessions_stream")
    return streams.ingest_sessions(spark, stream_glob(sf_dir, "web_sessions"),
                                   f"{wh.root}/silver_web_sessions",
                                   f"{wh.root}/checkpoints/silver_web_sessions")


def sessions_hourly_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = job_warehouse(spark, sf_dir, "sessions_hourly_stream")
    return streams.stream_hourly_sessions(spark, stream_glob(sf_dir, "web_sessions"),
                                          f"{wh.root}/sessions_hourly",
                                          f"{wh.root}/checkpoints/sessions_hourly")


__all__ = [n for n in dir() if not n.startswith("_")]
