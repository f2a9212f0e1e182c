"""Attribution, customer scores, source tests and row reconciliation against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from storefront import jobs
from storefront.config import RunContext
from storefront.plans.gate import differing_rows, gated_refresh, quality_gate
from storefront.plans.refresh import StageFailed, Warehouse, first_run


def test_attribution_and_segments(spark, tiny_dir):
    gold = first_run(spark, tiny_dir)
    sales = gold.fact_sales.collect()
    customer = {r["order_id"]: r["customer_id"] for r in gold.silver("orders").collect()}
    sessions = defaultdict(list)
    for s in gold.silver("web_sessions").collect():
        sessions[s["customer_id"]].append((s["session_start"], s["session_id"], s["source"], s["medium"]))
    revenue, dates = Counter(), {}
    for r in sales:
        revenue[r["order_id"]] += r["net_revenue"]
        dates[r["order_id"]] = r["order_date"]
    expected, orders = Counter(), Counter()
    for order, at in dates.items():
        c = customer[order]
        before = [s for s in sessions[c] if at and c is not None and s[0] <= at]
        group = (True, *max(before)[2:]) if before else (False, None, None)
        expected[group] += revenue[order]
        orders[group] += 1
    found = {tuple(r[:3]): r for r in jobs.order_attribution(spark, tiny_dir).collect()}
    assert {k: r["revenue"] for k, r in found.items() if r["orders"]} == dict(expected)
    assert {k: r["orders"] for k, r in found.items() if r["orders"]} == dict(orders)
    assert sum(r["sessions"] for r in found.values()) == gold.silver("web_sessions").count()

    rows = jobs.customer_segments(spark, tiny_dir).collect()
    ids = {r["customer_key"]: r["customer_id"] for r in gold.dim_customer.collect()}
    spent = Counter()
    for r in sales:
        if r["customer_key"] != -1:
            spent[ids[r["customer_key"]]] += r["net_revenue"]
    assert {r["customer_id"]: r["revenue"] for r in rows} == dict(spent)
    for value, score, sign in (("recency_days", "recency_score", -1), ("orders", "frequency_score", 1),
                               ("revenue", "monetary_score", 1)):
        for r in rows:
            worse = sum(sign * x[value] < sign * r[value] for x in rows)
            assert r[score] == 1 + 5 * worse // len(rows), (value, r)


def test_gate(spark, tmp_path):
    owners = spark.createDataFrame([(i,) for i in (1, 2, 2, 3)], "customer_id long")
    rows = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "order_id long, customer_id long")
    tables = {"customers": owners, "shop_orders": rows}
    found = {tuple(r[:3]): tuple(r[3:]) for r in quality_gate(tables).collect()}
    assert found == {("customers", "customer_id", "unique"): (4, 2, False),
                     ("shop_orders", "order_id", "unique"): (3, 0, True),
                     ("shop_orders", "customer_id", "reference"): (3, 1, False)}
    assert all(r["passed"] for r in quality_gate({n: t.limit(0) for n, t in tables.items()}).collect())
    wh = Warehouse(spark, str(tmp_path))
    run = RunContext("g1", dt.datetime(2026, 2, 1))
    with pytest.raises(StageFailed):
        gated_refresh(wh, "unread", run, tables)
    bad = spark.read.parquet(f"{tmp_path}/rejected/g1/shop_orders/customer_id-reference")
    assert [tuple(r) for r in bad.collect()] == [(2, 9)]
    assert wh.read_log("bronze") is None


def test_differing_rows(spark):
    source = [(1, None, "a"), (2, "b", "b"), (2, "b", "b"), (3, "c ", "x"), (4, None, "d"), (5, "e", "e")]
    copy = [(1, None, "a", 0), (2, "b", "b", 0), (3, "c", "x", 0), (4, "d", None, 0), (5, "e", "e", 1),
            (5, "e", "e", 2)]
    found = differing_rows("t", spark.createDataFrame(source, "k long, a string, b string"),
                           spark.createDataFrame(copy, "k long, a string, b string, z int"))
    assert sorted(map(tuple, found.collect())) == [("t", 2, 1, 0), ("t", 3, 1, 1), ("t", 4, 1, 1),
                                                   ("t", 5, 0, 1)]
