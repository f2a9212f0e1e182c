"""Deliveries of changed rows, the published warehouse and rejected rows."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storefront.config import FIRST_RUN, RunContext
from storefront.plans.delivery import DELIVERED, FACT_ROWS, ChangeFeed, apply_delivery
from storefront.plans.publish import CurrentWarehouse
from storefront.plans.quarantine import quarantine_rejects
from storefront.plans.refresh import (DIMENSIONS, StageFailed, Warehouse, first_run, gold_of_run,
                                      warehouse_refresh)
from storefront.plans.silver import SILVER_BUILDERS
from storefront.sources.io import ParquetSource
from storefront.sources.parts import ID_RANGE, MONTH, part_folders
from storefront.sources.tables import BY_SOURCE

RUNS = [RunContext(f"d{n}", dt.datetime(2026, 2, n)) for n in (1, 2, 3)]


class Split(ParquetSource):
    """A made-up split of the fact sources: all rows but those of one third, or that third.

    The split is by content, so that copies, changed rows and parents part ways."""

    def __init__(self, folder, late):
        super().__init__(folder)
        self.late = late

    def read(self, spark, name):
        df = super().read(spark, name)
        if name not in DELIVERED:
            return df
        late = F.pmod(F.xxhash64(*BY_SOURCE[name].columns), F.lit(3)) == 0
        return df.where(late if self.late else ~late)


def business(df):
    return df.drop("_fact_loaded_at", "_fact_run_id")


def test_deliveries_end_as_a_full_refresh(spark, tiny_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    warehouse_refresh(wh, Split(tiny_dir, late=False), RUNS[0])
    second = apply_delivery(wh, RUNS[0], Split(tiny_dir, late=True), RUNS[1])
    again = apply_delivery(wh, RUNS[1], Split(tiny_dir, late=True), RUNS[2])
    full = first_run(spark, tiny_dir)
    for fact in FACT_ROWS:
        expected = business(full.table(fact))
        for gold in (second, again):
            found = business(gold.table(fact))
            assert found.exceptAll(expected).count() == 0, fact
            assert expected.exceptAll(found).count() == 0, fact
    assert wh.read_log("gold_facts").select("gold_run_id").distinct().count() == 3


def test_unknown_tables_are_refused(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError):
        apply_delivery(Warehouse(spark, str(tmp_path)), RUNS[0], tiny_dir, RUNS[1], ["clients"])


class Frames:
    """Source tables given as frames."""

    def __init__(self, frames):
        self.frames = frames

    def exists(self, spark, name):
        return name in self.frames

    def read(self, spark, name):
        return self.frames[name]


def same_rows(found, expected, what):
    columns = [c for c in expected.columns if not c.startswith("_")]
    assert (Counter(map(tuple, found.select(columns).collect()))
            == Counter(map(tuple, expected.select(columns).collect()))), what


def parts_of(wh, run, layer, stage, name, column):
    return part_folders(wh.spark, wh.stage_tables(run.stage(layer).run_id, stage)[name][0], column)


def test_a_feed_of_changes_ends_as_a_refresh_of_the_new_sources(spark, tiny_dir, tmp_path):
    """Customers move, products change price, campaigns are new, and orders vanish (all made up)."""
    source = ParquetSource(tiny_dir)
    names = [n for n in BY_SOURCE if source.exists(spark, n)]
    new = {n: source.read(spark, n) for n in names}
    old = dict(new)
    # The second load knows customers, products and campaigns that the first did not.
    old["customers"] = new["customers"].where("customer_id % 7 <> 0")
    old["products"] = new["products"].where("product_id % 9 <> 0")
    old["marketing_campaigns"] = new["marketing_campaigns"].where("campaign_id % 4 <> 0")
    new["customers"] = new["customers"].withColumn(
        "city", F.when(F.col("customer_id") % 10 == 1, "Springfield").otherwise(F.col("city")))
    new["products"] = new["products"].withColumn(
        "cost", F.when(F.col("product_id") % 10 == 1, F.col("cost") + 10).otherwise(F.col("cost"))
        .cast("decimal(10,2)"))
    new["shop_orders"] = new["shop_orders"].where("order_id % 20 <> 3")
    old["order_items"] = new["order_items"].where("order_item_id % 11 <> 0")
    runs = [RunContext("f1", dt.datetime(2024, 1, 1)), RunContext("f2", dt.datetime(2024, 7, 1)),
            RunContext("f3", dt.datetime(2024, 7, 2))]
    wh = Warehouse(spark, str(tmp_path / "fed"), partition_facts=True, ids_per_part=200)
    warehouse_refresh(wh, Frames(old), runs[0])
    # Both go on from the same first load.
    shutil.copytree(tmp_path / "fed", tmp_path / "rebuilt")
    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    warehouse_refresh(rebuilt, Frames(new), runs[1])
    changed = ["customers", "products", "marketing_campaigns", "shop_orders", "order_items"]
    feed = ChangeFeed({n: new[n].subtract(old[n]) for n in changed},
                      {n: old[n].subtract(new[n]) for n in changed})
    fed = apply_delivery(wh, runs[0], feed, runs[1], changed)
    again = apply_delivery(wh, runs[1], feed, runs[2], changed)
    full = gold_of_run(rebuilt, runs[1])
    for name in SILVER_BUILDERS:
        if full.rows(f"silver_{name}") is not None:
            same_rows(fed.silver(name), full.silver(name), name)
            assert fed.rows(f"silver_{name}") == full.rows(f"silver_{name}"), name
    for name in (*DIMENSIONS, *FACT_ROWS):
        same_rows(fed.table(name), full.table(name), name)
        assert fed.rows(name) == full.rows(name), name
    for name in FACT_ROWS:
        same_rows(again.table(name), full.table(name), name)
    assert full.fact_sales.join(full.dim_customer.where("NOT is_current"), "customer_key").count()
    assert full.fact_sales.join(full.dim_customer.where("valid_from > '1900-01-01'"),
                                "customer_key").count()


def test_a_delivery_for_one_month_leaves_other_months_in_place(spark, tiny_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), partition_facts=True, ids_per_part=100)
    warehouse_refresh(wh, tiny_dir, RUNS[0])
    orders = ParquetSource(tiny_dir).read(spark, "shop_orders")
    late = orders.where("order_date >= '2024-03-01' AND order_date < '2024-04-01' "
                        "AND total_amount >= 0").orderBy("order_id").limit(1)
    order_id = late.first()["order_id"]
    # Same row, so nothing changes but the files of its month.
    gold = apply_delivery(wh, RUNS[0], ChangeFeed({"shop_orders": late}, {}), RUNS[1],
                          ["shop_orders"])
    before, after = (parts_of(wh, r, "goldfact", "facts", "fact_sales", MONTH) for r in RUNS[:2])
    months = {r[0] for r in gold.fact_sales.where(F.col("order_id") == order_id)
              .select(F.date_format("order_date", "yyyy-MM")).collect()}
    assert {m for m in before if before[m] != after[m]} == months and len(before) > 12
    before, after = (parts_of(wh, r, "silver", "silver", "orders", ID_RANGE) for r in RUNS[:2])
    assert {p for p in before if before[p] != after[p]} == {str(order_id // 100)} < set(before)
    same_rows(gold.fact_sales, first_run(spark, tiny_dir).fact_sales, "fact_sales")
    # No fact of a table below other orders was written at all.
    assert gold.path("fact_web_sessions") == gold_of_run(wh, RUNS[0]).path("fact_web_sessions")


def test_readers_keep_the_last_good_tables(spark, tiny_dir, tmp_path):
    class Broken(ParquetSource):
        """A made-up source whose order lines can't be read."""

        def read(self, spark, name):
            if name == "order_items":
                raise OSError("unreadable")
            return super().read(spark, name)

    wh = CurrentWarehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(LookupError):
        wh.published()
    assert wh.refresh(Split(tiny_dir, late=False), RUNS[0]) == 1
    old = wh.published().where("object_name = 'fact_sales'").first()["path"]
    assert wh.refresh(tiny_dir, RUNS[1]) == 2 and wh.refresh(tiny_dir, RUNS[1]) == 2
    rows = wh.read("GOLD", "fact_sales").count()
    assert rows == first_run(spark, tiny_dir).fact_sales.count()
    assert not (tmp_path / old[len(str(tmp_path)) + 1:]).exists()
    with pytest.raises(StageFailed):
        wh.refresh(Broken(tiny_dir), RUNS[2])
    with pytest.raises(StageFailed):
        wh.refresh(tiny_dir, RUNS[0])
    assert wh.read("GOLD", "fact_sales").count() == rows
    assert {r["refresh"] for r in wh.published().collect()} == {2}
    assert wh.gold().fact_sales.count() == rows


def test_every_source_row_has_one_outcome(spark, tiny_dir):
    gold = first_run(spark, tiny_dir)
    found = {}
    for r in quarantine_rejects(gold, FIRST_RUN.stage("bronze").run_id).collect():
        found.setdefault(r["table_name"], {})[r["outcome"]] = r["row_count"]
    facts = {silver: fact for fact, silver in FACT_ROWS.items()}
    assert len(found) == 12
    for name, counts in found.items():
        raw = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        silver = BY_SOURCE[name].silver
        kept = gold.silver(silver).count()
        loaded = gold.table(facts[silver]).count() if silver in facts else kept
        assert sum(counts.values()) == raw.count(), name
        assert (counts["loaded"], counts["orphan"]) == (loaded, kept - loaded), name
    orders = spark.read.parquet(f"{tiny_dir}/shop_orders.parquet")
    assert found["shop_orders"]["invalid"] == \
        orders.where("total_amount < 0 OR total_amount IS NULL").count()
