"""Approximate analyses stay within their stated error of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from storefront.plans import reports
from storefront.plans.refresh import first_run

from .conftest import data_dir


def test_distinct_customers_within_five_percent(spark):
    gold = first_run(spark, data_dir("sf0.01"))
    orders = gold.silver("orders")
    approx = {r["year_month"]: r["customers"]
              for r in reports.approx_active_customers_monthly(orders).collect()}
    exact = {r["ym"]: r["n"] for r in orders
             .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy(F.date_format("order_date", "yyyy-MM").alias("ym"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_order_value_quantiles_within_one_percent_of_rank(spark):
    gold = first_run(spark, data_dir("sf0.01"))
    approx = {r["year_month"]: r for r in reports.approx_order_value_quantiles(gold).collect()}
    values: dict[str, list[float]] = {}
    for r in reports.order_values(gold).select("year_month", "order_value").collect():
        values.setdefault(r["year_month"], []).append(float(r["order_value"]))
    assert approx.keys() == values.keys()
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[month]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = approx[month][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (month, q)
