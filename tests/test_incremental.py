"""Merging deliveries into the stored Silver orders equals rebuilding from all rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from storefront.config import RunContext
from storefront.plans.delivery import deliver_to_silver
from storefront.plans.refresh import Warehouse, bronze_ingest, silver_refresh
from storefront.plans.silver import order_columns, silver_orders
from storefront.sources.bronze import bronze_stamp
from storefront.sources.io import ParquetSource
from storefront.sources.tables import BY_SOURCE

RUNS = [RunContext(f"m{n}", dt.datetime(2026, 2, n)) for n in (1, 2, 3)]


class Orders(ParquetSource):
    """Order rows made up for the test."""

    def __init__(self, rows):
        super().__init__("")
        self.rows = rows

    def read(self, spark, name):
        at = dt.datetime(2024, 1, 1)
        return spark.createDataFrame([(i, customer, at, status, total, "card", None, None)
                                      for i, customer, total, status in self.rows],
                                     BY_SOURCE[name].schema)


def business(df):
    return sorted((tuple(r) for r in df.select(*[n for n, _, _ in order_columns()]).collect()),
                  key=str)


def stored(wh, run):
    path, _ = wh.stage_tables(run.stage("silver").run_id, "silver")["orders"]
    return business(wh.spark.read.parquet(path))


def test_merges_equal_a_rebuild(spark, tmp_path):
    # Few ids, so that keys repeat, with invalid totals and NULLs.
    rng = random.Random(5)
    rows = [(rng.randrange(12), rng.choice([None, 10, 11]),
             rng.choice([None, Decimal("-1.00"), Decimal("0.00"), Decimal("5.50")]),
             rng.choice([None, " shipped", "DELIVERED "])) for _ in range(60)]
    wh = Warehouse(spark, str(tmp_path))
    first = RUNS[0].stage("bronze")
    bronze_ingest(wh, Orders(rows[:30]), first, ["shop_orders"])
    silver_refresh(wh, first.run_id, RUNS[0].stage("silver"))
    deliver_to_silver(wh, RUNS[0], Orders(rows[30:]), RUNS[1], ["shop_orders"])
    rebuilt = business(silver_orders(bronze_stamp(Orders(rows).read(spark, "shop_orders"), first),
                                     first))
    assert stored(wh, RUNS[1]) == rebuilt
    # The same rows again, under the same run and under a new one.
    deliver_to_silver(wh, RUNS[0], Orders(rows[30:]), RUNS[1], ["shop_orders"])
    deliver_to_silver(wh, RUNS[1], Orders(rows[30:]), RUNS[2], ["shop_orders"])
    assert stored(wh, RUNS[2]) == stored(wh, RUNS[1]) == rebuilt
