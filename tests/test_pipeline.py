"""Whole-pipeline runs through real Parquet writes: success, restart, rerun, failure."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storefront.config import RunContext
from storefront.plans.quality import find_uncastable
from storefront.plans.refresh import (StageFailed, Warehouse, bronze_ingest, first_run_warehouse,
                                      gold_of_run, silver_refresh, warehouse_refresh)
from storefront.plans.silver import SILVER_BUILDERS
from storefront.sources.io import ParquetSource

from .conftest import data_dir

RUN = RunContext("p1", dt.datetime(2026, 2, 1))
RUN2 = RunContext("p2", dt.datetime(2026, 3, 1))


def copy_sources(dst, skip=()):
    src = data_dir("sf0.001")
    os.makedirs(dst, exist_ok=True)
    names = ("categories", "suppliers", "products", "customers", "marketing_campaigns",
             "shop_orders", "order_items", "payments", "shipments", "order_returns", "reviews",
             "web_sessions")
    for n in names:
        if n not in skip:
            shutil.copyfile(f"{src}/{n}.parquet", f"{dst}/{n}.parquet")
    return str(dst)


def test_full_run_restart_and_rerun(spark, tmp_path):
    source = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    # A stop after Silver: the restart must finish without redoing those stages.
    bronze_ingest(wh, source, RUN.stage("bronze"))
    silver_refresh(wh, RUN.stage("bronze").run_id, RUN.stage("silver"))
    first_bronze = wh.read_log("bronze").collect()
    runs = warehouse_refresh(wh, source, RUN)
    rows = runs.collect()
    assert len(rows) == 35 and {r["status"] for r in rows} == {"SUCCESS"}
    assert sorted(map(tuple, wh.read_log("bronze").collect())) == sorted(map(tuple, first_bronze))
    assert warehouse_refresh(wh, source, RUN).count() == 35

    g1 = gold_of_run(wh, RUN)
    warehouse_refresh(wh, source, RUN2)
    g2 = gold_of_run(wh, RUN2)
    for dim in ("dim_customer", "dim_product"):
        assert sorted(map(tuple, g1.table(dim).collect())) == \
            sorted(map(tuple, g2.table(dim).collect()))
    business = ["campaign_key", "campaign_id", "campaign_name", "channel", "budget"]
    assert sorted(map(tuple, g1.dim_campaign.select(business).collect())) == \
        sorted(map(tuple, g2.dim_campaign.select(business).collect()))
    facts_1 = g1.fact_sales.drop("_fact_loaded_at", "_fact_run_id")
    facts_2 = g2.fact_sales.drop("_fact_loaded_at", "_fact_run_id")
    assert facts_1.exceptAll(facts_2).count() == 0 and facts_2.exceptAll(facts_1).count() == 0


def test_failed_table_is_logged_and_others_load(spark, tmp_path):
    source = copy_sources(tmp_path / "src")
    items = pq.read_table(f"{source}/order_items.parquet")
    # Deliberately corrupted copy made up for the test: quantity stored as text.
    quantity = pa.array(["abc"] + [str(v) for v in items.column("quantity").to_pylist()[1:]])
    bad = items.set_column(items.schema.get_field_index("quantity"), "quantity", quantity)
    pq.write_table(bad, f"{source}/order_items.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(StageFailed):
        bronze_ingest(wh, source, RUN.stage("bronze"))
    log = {r["table_name"]: r for r in wh.read_log("bronze").collect()}
    assert log["order_items"]["status"] == "FAILED"
    assert len(log["order_items"]["error_message"]) <= 1000
    assert sum(r["status"] == "SUCCESS" for r in log.values()) == 11
    raw = spark.read.parquet(f"{source}/order_items.parquet")
    found = find_uncastable(raw, "quantity", "bigint", "order_item_id").collect()
    assert "abc" in {r["raw_value"] for r in found}


def test_missing_source_table_fails_the_run(spark, tmp_path):
    source = copy_sources(tmp_path / "src", skip=("reviews",))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(StageFailed):
        warehouse_refresh(wh, source, RUN)
    log = {r["table_name"]: r for r in wh.read_log("bronze").collect()}
    assert len(log) == 12 and log["reviews"]["status"] == "FAILED"
    assert sum(r["status"] == "SUCCESS" for r in log.values()) == 11


def test_unreachable_table_is_logged_as_failed(spark, tmp_path):
    class Flaky(ParquetSource):
        """A made-up source that times out on one optional table."""

        def exists(self, spark, name):
            if name == "coupons":
                raise TimeoutError("no answer")
            return super().exists(spark, name)

    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(StageFailed):
        bronze_ingest(wh, Flaky(data_dir("sf0.001")), RUN)
    failed = [r["table_name"] for r in wh.read_log("bronze").where("status = 'FAILED'").collect()]
    assert failed == ["coupons"]


def test_failed_rerun_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    bronze, silver = RUN.stage("bronze"), RUN.stage("silver")
    bronze_ingest(wh, data_dir("sf0.001"), bronze)
    silver_refresh(wh, bronze.run_id, silver)
    before = spark.read.parquet(wh.stage_tables(silver.run_id, "silver")["reviews"][0]).count()

    def broken(bronze, run):
        raise ValueError("made up for the test")

    monkeypatch.setitem(SILVER_BUILDERS, "reviews", broken)
    with pytest.raises(StageFailed):
        silver_refresh(wh, bronze.run_id, silver)
    after = spark.read.parquet(wh.stage_tables(silver.run_id, "silver")["reviews"][0]).count()
    assert before == after > 0


def test_run_older_than_the_dimensions_is_refused(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.mark_stage("new", "dimensions", {})
    wh.promote(RunContext("new", dt.datetime(2026, 3, 1)))
    with pytest.raises(StageFailed):
        wh.previous_dimensions(RunContext("old", dt.datetime(2026, 2, 1)))


def test_no_source_tables_fails(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(StageFailed):
        warehouse_refresh(wh, str(empty), RUN)


def test_month_partitioned_facts_hold_the_same_rows(spark, tmp_path):
    source = data_dir("sf0.001")
    plain = Warehouse(spark, str(tmp_path / "plain"))
    parted = Warehouse(spark, str(tmp_path / "parted"), partition_facts=True)
    warehouse_refresh(plain, source, RUN)
    warehouse_refresh(parted, source, RUN)
    a = gold_of_run(plain, RUN).fact_sales
    b = gold_of_run(parted, RUN).fact_sales
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    months = spark.read.parquet(gold_of_run(parted, RUN).path("fact_sales")) \
                  .select("event_month").distinct().count()
    assert months > 12


def test_results_do_not_depend_on_partitioning(spark, tmp_path):
    source = data_dir("sf0.001")
    default = Warehouse(spark, str(tmp_path / "a"))
    warehouse_refresh(default, source, RUN)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = Warehouse(spark, str(tmp_path / "b"), parallelism=1)
        warehouse_refresh(other, source, RUN)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for name in ("dim_customer", "dim_product", "dim_campaign", "fact_sales", "fact_returns",
                 "fact_web_sessions"):
        a = gold_of_run(default, RUN).table(name)
        b = gold_of_run(other, RUN).table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_restart_after_a_stop_before_promotion(spark, tmp_path, monkeypatch):
    source = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def stop(self, run):
        raise KeyboardInterrupt("stopped")

    monkeypatch.setattr(Warehouse, "promote", stop)
    with pytest.raises(KeyboardInterrupt):
        warehouse_refresh(wh, source, RUN)
    monkeypatch.undo()
    dims_run = RUN.stage("golddim").run_id
    assert wh.stage_tables(dims_run, "dimensions") is not None and not wh.is_promoted(dims_run)
    assert warehouse_refresh(wh, source, RUN).count() == 35
    assert wh.is_promoted(dims_run)
    assert wh.previous_dimensions(RUN2.stage("golddim")) is not None


def test_bucketed_orders_join_without_a_shuffle(spark, tmp_path):
    import contextlib
    import io

    from storefront.plans.refresh import silver_frames

    source = data_dir("sf0.001")
    plain = Warehouse(spark, str(tmp_path / "plain"))
    bucketed = Warehouse(spark, str(tmp_path / "bucketed"), order_buckets=4)
    warehouse_refresh(plain, source, RUN)
    warehouse_refresh(bucketed, source, RUN)
    a = gold_of_run(plain, RUN).fact_sales
    b = gold_of_run(bucketed, RUN).fact_sales
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    saved = {k: spark.conf.get(k, None) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        silver = silver_frames(bucketed, RUN.stage("silver").run_id, RUN.stage("silver"))
        joined = silver["order_items"].join(silver["orders"], "order_id")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        assert "SortMergeJoin" in out.getvalue() and "Exchange" not in out.getvalue()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_partitioned_facts_have_few_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), partition_facts=True)
    warehouse_refresh(wh, data_dir("sf0.001"), RUN)
    path = wh.stage_tables(RUN.stage("goldfact").run_id, "facts")["fact_sales"][0]
    months = [d for d in os.listdir(path) if d.startswith("event_month=")]
    assert months and all(sum(f.endswith(".parquet") for f in os.listdir(f"{path}/{m}")) == 1
                          for m in months)


def test_changed_sources_are_noticed_within_a_session(spark, tmp_path):
    source = copy_sources(tmp_path / "src")
    before = first_run_warehouse(spark, source).root
    assert first_run_warehouse(spark, source).root == before
    orders = pq.read_table(f"{source}/shop_orders.parquet")
    pq.write_table(orders.slice(1), f"{source}/shop_orders.parquet")
    assert first_run_warehouse(spark, source).root != before
