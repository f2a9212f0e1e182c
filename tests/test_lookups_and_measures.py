"""Key lookups, fact arithmetic and measure semantics on hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from storefront.config import FIRST_RUN, RunContext
from storefront.functions.dates import date_key
from storefront.operators.lookups import lookup_point_in_time
from storefront.plans import measures, reports
from storefront.plans.facts import DimSet, fact_payments, fact_sales
from storefront.plans.quarantine import rejected_rows
from storefront.plans.refresh import first_run

T = dt.datetime(2026, 3, 1)
RUN = RunContext("f1", dt.datetime(2026, 3, 2))
VERSIONS_DDL = "customer_key bigint, customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"


def test_point_in_time_boundaries(spark):
    versions = spark.createDataFrame([(1, 10, dt.datetime(1900, 1, 1), T), (2, 10, T, None)],
                                     VERSIONS_DDL)
    facts = spark.createDataFrame(
        [(1, 10, T - dt.timedelta(microseconds=1)), (2, 10, T), (3, None, T), (4, 11, T),
         (5, 10, None)], "fact_id bigint, cid bigint, ts timestamp_ntz")
    for rows in (10, None):  # broadcast and shuffled forms
        out = lookup_point_in_time(facts, "cid", "ts", versions, "customer_id", "customer_key",
                                   "customer_key", dim_rows=rows)
        got = {r["fact_id"]: r["customer_key"] for r in out.collect()}
        assert got == {1: 1, 2: 2, 3: -1, 4: -1, 5: -1}


def test_date_key_off_calendar(spark):
    rows = [(dt.datetime(2021, 12, 31, 23, 59),), (dt.datetime(2022, 1, 1),), (None,)]
    out = [r[0] for r in spark.createDataFrame(rows, "ts timestamp_ntz")
           .select(date_key("ts")).collect()]
    assert out == [-1, 20220101, -1]


def test_star_slice_unrelated_dimension_shows_grand_total(spark, tiny_dir):
    from storefront.plans.refresh import first_run
    gold = first_run(spark, tiny_dir)
    out = measures.star_slice(gold, ["total_sessions", "total_revenue"], by=["category_name"])
    sessions = {r["total_sessions"] for r in out.collect()}
    assert sessions == {gold.fact_web_sessions.count()}
    total = sum(r["total_revenue"] for r in out.collect() if r["total_revenue"] is not None)
    assert total == gold.fact_sales.agg(F.sum("net_revenue")).first()[0]


def test_reviews_strict_reading_drops_out_of_range(spark):
    from storefront.plans.silver import silver_reviews
    from storefront.sources.bronze import bronze_stamp
    from storefront.sources.tables import BY_SOURCE
    ts = dt.datetime(2024, 5, 1)
    raw = bronze_stamp(spark.createDataFrame(
        [(i, 1, 1, 1, rating, "ok", ts) for i, rating in enumerate([None, 0, 3, 7])],
        BY_SOURCE["reviews"].schema), RUN)
    assert [r["rating"] for r in silver_reviews(raw, RUN, drop_out_of_range=True)
            .collect()] == [3]


def test_star_slice_filters_reach_only_related_facts(spark, tiny_dir):
    from storefront.plans.refresh import first_run
    gold = first_run(spark, tiny_dir)
    reasons = [r["reason"] for r in gold.fact_returns.select("reason").distinct()
               .where("reason IS NOT NULL").limit(1).collect()]
    out = measures.star_slice(gold, ["total_returns", "total_sessions", "total_revenue"],
                              filters={"reason": reasons}).first()
    assert out["total_returns"] == gold.fact_returns.where(F.col("reason").isin(reasons)).count()
    assert out["total_sessions"] == gold.fact_web_sessions.count()
    by_year = measures.star_slice(gold, ["total_revenue", "total_returns"], by=["year"],
                                  filters={"category_name": ["Unknown"]})
    assert by_year.count() >= 1


def test_session_minutes_count_sessions_without_duration(spark):
    web = spark.createDataFrame([(1, 120), (2, None)], "session_id bigint, "
                                                        "session_duration_sec bigint")
    sales = spark.createDataFrame([(1,)], "order_id bigint")
    gold = SimpleNamespace(fact_web_sessions=web, fact_sales=sales)
    r = measures.measures_web(gold).first()
    assert (r["total_sessions"], r["avg_session_minutes"], r["conversion_rate"]) == (2, 1.0, 0.5)


def test_top_products_break_ties_the_same_way_every_time(spark):
    rows = [(i, i, 20240101, 1, Decimal("10.00")) for i in range(11)]
    sales = spark.createDataFrame(
        rows, "order_id bigint, product_key bigint, date_key bigint, customer_key bigint, "
              "net_revenue decimal(12,2)").withColumn("quantity", F.lit(1).cast("bigint"))
    products = spark.createDataFrame([(i, f"P{i:02d}", "Mugs") for i in range(11)],
                                     "product_key bigint, product_name string, "
                                     "category_name string")
    tables = {"fact_sales": sales, "dim_product": products}
    gold = SimpleNamespace(**tables, dim=lambda name, *cols: tables[name].select(*cols))
    for partitions in (1, 5):
        tables["fact_sales"] = sales.repartition(partitions)
        names = [r["product_name"] for r in reports.top_products(gold).collect()]
        assert names == [f"P{i:02d}" for i in range(10)]


def test_partly_related_fact_keeps_its_own_groups(spark, tiny_dir):
    from storefront.plans.refresh import first_run
    gold = first_run(spark, tiny_dir)
    # Few returns are of products without a category, and not in every year.
    out = measures.star_slice(gold, ["total_returns", "total_sessions"],
                              by=["year", "category_name"],
                              filters={"category_name": ["Unknown"]}).collect()
    by_year = measures.star_slice(gold, ["total_sessions"], by=["year"]).collect()
    assert {r["year"] for r in by_year} <= {r["year"] for r in out}


def test_neither_orders_nor_large_dimensions_are_broadcast(spark, tiny_dir, capsys):
    gold = first_run(spark, tiny_dir)
    dims = DimSet(gold.dim_customer, gold.dim_product, gold.dim_campaign, gold.dim_coupon,
                  {"dim_customer": 1_000_000})
    silver = {name: gold.silver(name) for name in ("orders", "payments")}
    fact = fact_payments(silver, dims, FIRST_RUN)
    fact.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert fact.count() == gold.fact_payments.count()


def test_quarantine_broadcasts_neither_orders_nor_places_of_rows(spark, tiny_dir, capsys):
    gold = first_run(spark, tiny_dir)
    path = gold.wh.stage_tables(FIRST_RUN.stage("bronze").run_id, "bronze")["payments"][0]
    rejected_rows(gold, "payments", path).explain()
    plan = capsys.readouterr().out
    # Both joins with what may be as long as the table: its rows' places and the orders.
    assert plan.count("SortMergeJoin") == 4
