"""Coupons, settlement, joint purchases and stock against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from storefront.plans import trade


def D(text: str) -> Decimal:
    return Decimal(text)


@pytest.fixture(scope="module")
def gold(spark):
    may = lambda day, hour=0, minute=0: dt.datetime(2024, 5, day, hour, minute)
    sales = spark.createDataFrame(
        # Product 100 has an old version (key 1) and a current one (key 3).
        [(1, 1, 3, D("30.00"), D("1.00"), D("9.00"), may(31, 10)),
         (1, 2, 1, D("8.00"), D("0.00"), D("2.00"), may(31, 10)),
         (1, 1, 0, D("0.00"), D("0.00"), D("0.00"), may(31, 10)),
         (2, 3, 2, D("20.00"), D("0.00"), D("5.00"), may(2)),
         (2, 2, 4, D("32.00"), D("0.50"), D("7.00"), may(2)),
         (3, -1, 1, D("5.00"), D("0.00"), D("5.00"), None),
         (4, 1, 9, D("90.00"), D("0.00"), D("9.00"), may(1, 23, 59))],
        "order_id bigint, product_key bigint, quantity bigint, net_revenue decimal(12,2), "
        "discount_amt decimal(10,2), gross_margin decimal(12,2), order_date timestamp_ntz")
    products = spark.createDataFrame(
        [(1, 100, "Mug", False), (3, 100, "Big Mug", True), (2, 200, "Tray", True),
         (-1, None, "Unknown", True)],
        "product_key bigint, product_id bigint, product_name string, is_current boolean")
    silver = {
        "orders": spark.createDataFrame(
            [(1, "DELIVERED", D("40.00"), 7), (2, "SHIPPED", D("52.00"), 9),
             (3, "NEW", D("5.00"), None), (4, "NEW", D("90.00"), 7)],
            "order_id bigint, status string, total_amount decimal(12,2), coupon_id bigint"),
        "order_items": spark.createDataFrame(
            [(11, 1, D("30.00")), (12, 1, D("8.00")), (21, 2, D("52.00")), (91, 9, D("1.00"))],
            "order_item_id bigint, order_id bigint, line_total decimal(12,2)"),
        "payments": spark.createDataFrame(
            [(1, "COMPLETED", D("25.00")), (1, "COMPLETED", D("20.00")), (1, "FAILED", D("40.00")),
             (2, "PENDING", D("52.00")), (9, "COMPLETED", D("1.00"))],
            "order_id bigint, payment_status string, amount decimal(12,2)"),
        "returns": spark.createDataFrame(
            [(11, D("3.00")), (11, None), (11, D("2.00")), (12, D("1.50")), (99, D("7.00"))],
            "order_item_id bigint, refund_amount decimal(10,2)")}
    return SimpleNamespace(fact_sales=sales, dim_product=products, silver=silver.__getitem__,
                           dim=lambda name, *cols: products.select(*cols))


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_coupons_unused_unknown_and_missing(spark, gold):
    coupons = spark.createDataFrame(
        [(-1, None, "Unknown", "Unknown"), (1, 7, "SAVE", "FIXED"), (2, 8, "SAVE", "FIXED")],
        "coupon_key bigint, coupon_id bigint, code string, discount_type string")
    assert rows(trade.coupon_performance(gold, coupons)) == {
        -1: ("Unknown", "Unknown", 2, D("57.00"), D("0.50"), D("17.00")),
        1: ("SAVE", "FIXED", 2, D("128.00"), D("1.00"), D("20.00")),
        2: ("SAVE", "FIXED", 0, D("0.00"), D("0.00"), D("0.00"))}


def test_settlement_sums_stand_alone(gold):
    assert rows(trade.order_settlement(gold)) == {
        1: ("DELIVERED", D("40.00"), D("38.00"), D("45.00"), D("6.50"), D("-5.00")),
        2: ("SHIPPED", D("52.00"), D("52.00"), D("0.00"), D("0.00"), D("52.00")),
        3: ("NEW", D("5.00"), D("0.00"), D("0.00"), D("0.00"), D("5.00")),
        4: ("NEW", D("90.00"), D("0.00"), D("0.00"), D("0.00"), D("90.00"))}


def test_pairs_join_versions_and_skip_unknown_products(gold):
    # Three orders have a known product: 100 in all of them, 200 in two.
    assert [tuple(r) for r in trade.products_bought_together(gold).collect()] == \
        [(100, 200, 2, 2 * 3 / (3 * 2))]


def test_stock_lasts_at_the_pace_of_the_last_thirty_days(spark, gold):
    day = dt.date
    inventory = spark.createDataFrame(
        [(100, 10, day(2024, 6, 20)), (100, 20, day(2024, 5, 31)), (100, None, day(2024, 7, 1)),
         (200, None, None), (300, 5, None), (None, 8, None)],
        "product_id bigint, stock_qty bigint, restock_date date")
    assert rows(trade.stock_cover(gold, inventory)) == {
        100: ("Big Mug", 30, 5, 180.0, day(2024, 6, 20)),
        200: ("Tray", None, 5, None, None),
        300: (None, 5, 0, None, None)}
