"""Measures and dashboard pages over the rows that slicers allow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storefront.plans import dashboards, measures
from storefront.plans.refresh import first_run
from storefront.plans.slicers import DATASETS, refresh_pages, under_slicers

BRAZIL_2024 = {"year": [2024], "country": ["Brazil"]}


@pytest.fixture(scope="module")
def gold(spark, tiny_dir):
    return first_run(spark, tiny_dir)


def kept(gold, fact, year=2024):
    """The fact's rows of a year for Brazil, filtered in the plainest way."""
    customers = gold.dim_customer.where("country = 'Brazil'").select("customer_key")
    return (gold.table(fact).join(customers, "customer_key")
            .where(F.col("date_key").between(year * 10_000, year * 10_000 + 9_999)))


def test_each_page_counts_only_allowed_rows(gold):
    sales = kept(gold, "fact_sales")
    revenue = sales.agg(F.sum("net_revenue")).first()[0]
    assert revenue is not None
    kpis = under_slicers(dashboards.exec_kpis, gold, BRAZIL_2024).first()
    assert kpis["total_revenue"] == revenue
    customers = under_slicers(dashboards.customer_kpis, gold, BRAZIL_2024).first()
    assert customers["active_customers"] == sales.select("customer_key").distinct().count()
    carriers = under_slicers(dashboards.ops_carriers, gold, BRAZIL_2024).collect()
    assert sum(r["shipments"] for r in carriers) == kept(gold, "fact_shipments").count()
    web = under_slicers(dashboards.marketing_kpis, gold, BRAZIL_2024).first()
    assert web["total_sessions"] == kept(gold, "fact_web_sessions").count()


def test_growth_still_sees_the_year_before(gold):
    trend = under_slicers(dashboards.exec_revenue_trend, gold, BRAZIL_2024).collect()
    assert sorted(r["year_month"] for r in trend) == [f"2024-{m:02d}" for m in range(1, 13)]
    before = kept(gold, "fact_sales", 2023).agg(F.sum("net_revenue")).first()[0]
    assert before == sum(r["revenue_py"] for r in trend if r["revenue_py"] is not None)
    all_years = under_slicers(measures.revenue_yoy_latest_year, gold, {"country": ["Brazil"]})
    kpis = under_slicers(dashboards.exec_kpis, gold, BRAZIL_2024).first()
    assert kpis["yoy_pct"] == all_years.first()["yoy_pct"]


def test_a_slicer_leaves_unrelated_facts_whole(gold):
    sliced = under_slicers(measures.measures_web, gold, {"category_name": ["No Such Category"]})
    assert sliced.first()["total_sessions"] == gold.fact_web_sessions.count()


def test_unknown_column_is_refused(gold):
    with pytest.raises(ValueError):
        under_slicers(measures.measures_web, gold, {"colour": ["red"]})


def test_all_datasets_are_written_under_the_same_slicers(spark, gold, tmp_path):
    figures = refresh_pages(gold, BRAZIL_2024, str(tmp_path)).collect()
    assert len(DATASETS) == 19
    # A dataset has no figures exactly when no row of its fact is allowed.
    missing = {d.__name__ for d in DATASETS} - {r["dataset"] for r in figures}
    grouped = {"ops_return_reasons": "fact_returns", "ops_ratings": "fact_reviews",
               "ops_carriers": "fact_shipments", "marketing_traffic": "fact_web_sessions"}
    assert missing == {d for d, fact in grouped.items() if not kept(gold, fact).count()}
    assert all(spark.read.parquet(f"{tmp_path}/{d.__name__}").columns for d in DATASETS)
    assert len({r[:3] for r in figures}) == len(figures)
    by_country = [r for r in figures if r["dataset"] == "exec_revenue_by_country"]
    assert [r["item"] for r in by_country] == ["Brazil"]
    stored = spark.read.parquet(f"{tmp_path}/exec_revenue_by_country").first()
    assert float(stored["revenue"]) == by_country[0]["value"]
