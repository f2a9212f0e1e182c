"""Physical-plan shape of the heavy operators: no nested-loop or cartesian
joins, no Python evaluation, and a partial group limit before the shuffle of
deduplication."""

from __future__ import annotations

import contextlib
import io
import re

from storefront import jobs
from storefront.config import FIRST_RUN
from storefront.plans.facts import FACT_BUILDERS
from storefront.plans.refresh import dim_set, first_run, silver_frames
from storefront.plans.silver import silver_order_items
from storefront.sources.bronze import bronze_stamp
from storefront.sources.io import read_source

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_facts_use_equi_joins_without_python(spark, tiny_dir):
    gold = first_run(spark, tiny_dir)
    silver = silver_frames(gold.wh, gold.silver_run_id, FIRST_RUN)
    dims = dim_set(spark, gold.wh.stage_tables(gold.dims_run_id, "dimensions"))
    for name, (builder, _) in FACT_BUILDERS.items():
        plan = plan_of(builder(silver, dims, FIRST_RUN))
        assert not any(word in plan for word in FORBIDDEN), name
    shuffled = dims
    shuffled.rows = {}  # no recorded sizes: the lookups must still be equi-joins
    plan = plan_of(FACT_BUILDERS["fact_sales"][0](silver, shuffled, FIRST_RUN))
    assert not any(word in plan for word in FORBIDDEN)


def test_dedup_limits_each_partition_before_the_shuffle(spark, tiny_dir):
    raw = bronze_stamp(read_source(spark, tiny_dir, "order_items"), FIRST_RUN)
    plan = plan_of(silver_order_items(raw, FIRST_RUN))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@contextlib.contextmanager
def no_table_looks_small(spark):
    saved = {k: spark.conf.get(k, None) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_dedup_of_a_large_table_shuffles_no_rows_with_keys_of_their_own(spark, tiny_dir):
    raw = bronze_stamp(read_source(spark, tiny_dir, "order_items"), FIRST_RUN)
    with no_table_looks_small(spark):
        assert "SortMergeJoin" not in plan_of(silver_order_items(raw, FIRST_RUN))


def test_sales_look_up_large_customer_dimensions_once_an_order(spark, tiny_dir):
    gold = first_run(spark, tiny_dir)
    silver = silver_frames(gold.wh, gold.silver_run_id, FIRST_RUN)
    dims = dim_set(spark, gold.wh.stage_tables(gold.dims_run_id, "dimensions"))
    dims.rows = {}
    with no_table_looks_small(spark):
        sales = FACT_BUILDERS["fact_sales"][0](silver, dims, FIRST_RUN)
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_of(sales))
        assert any("_customer_id#" in columns for columns in moved)
        assert not any("_customer_id#" in columns and "order_item_id#" in columns
                       for columns in moved)
        own = [c for c in sales.columns if not c.startswith("_")]
        assert sales.select(own).exceptAll(gold.fact_sales.select(own)).isEmpty()
        assert sales.count() == gold.fact_sales.count()


def test_reports_push_filters_and_prune_columns(spark, tiny_dir):
    plan = plan_of(jobs.monthly_revenue_margin(spark, tiny_dir))
    assert "ReadSchema: struct<date_key:bigint,net_revenue:decimal(12,2),gross_margin:decimal(12,2)>" in plan
    for name in ("customer_ranking", "marketing_campaign_roi", "exec_kpis", "vw_customer_360"):
        assert not any(word in plan_of(getattr(jobs, name)(spark, tiny_dir))
                       for word in FORBIDDEN), name


def test_shuffled_lookups_spread_null_ids_by_salt(spark, tiny_dir):
    gold = first_run(spark, tiny_dir)
    silver = silver_frames(gold.wh, gold.silver_run_id, FIRST_RUN)
    dims = dim_set(spark, gold.wh.stage_tables(gold.dims_run_id, "dimensions"))
    dims.rows = {}
    saved = {k: spark.conf.get(k, None) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        df = FACT_BUILDERS["fact_web_sessions"][0](silver, dims, FIRST_RUN)
        text = plan_of(df)
        assert "hashpartitioning(_pit_key" in text and "hashpartitioning(_lk_key" in text
        assert df.count() == gold.fact_web_sessions.count()
        guests = df.where("customer_key = -1").count()
        assert guests == gold.fact_web_sessions.where("customer_key = -1").count()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
