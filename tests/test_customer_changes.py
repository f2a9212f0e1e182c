"""Moves reported late, and customers who are erased."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storefront.config import RunContext
from storefront.functions.hashing import row_hash
from storefront.operators.scd import changes_of, restate_history
from storefront.plans.facts import FACT_BUILDERS
from storefront.plans.moves import MOVES_DDL, enter_moves
from storefront.plans.refresh import (Warehouse, gold_facts_refresh, gold_of_run, warehouse_refresh)
from storefront.sources.io import write_table
from storefront.sources.parts import MONTH, part_folders

RUNS = [RunContext(f"c{n}", dt.datetime(2026, 2, n)) for n in range(1, 6)]


def history(gold, customer_id):
    rows = (gold.dim_customer.where(F.col("customer_id") == customer_id).orderBy("valid_from")
            .collect())
    assert [r["valid_to"] for r in rows] == [r["valid_from"] for r in rows[1:]] + [None]
    assert [r["is_current"] for r in rows] == [False] * (len(rows) - 1) + [True]
    return [(r["valid_from"].year, r["city"]) for r in rows]


def same(found, expected):
    columns = [c for c in expected.columns if not c.startswith("_")]
    found, expected = found.select(columns), expected.select(columns)
    return found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_late_moves_enter_history_and_facts(spark, tiny_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), partition_facts=True)
    warehouse_refresh(wh, tiny_dir, RUNS[0])
    first = gold_of_run(wh, RUNS[0])
    (a, home), (b, _) = [tuple(r) for r in first.fact_sales.join(first.dim_customer, "customer_key")
                         .where("customer_id IS NOT NULL").groupBy("customer_id", "city").count()
                         .orderBy(F.desc("count"), "customer_id").limit(2).drop("count").collect()]
    # Made-up moves; one to the present city, one with a NULL and one of an unknown id.
    later = [(a, dt.datetime(2025, 3, 1), "Springfield"), (b, dt.datetime(2025, 3, 1), "Riverton"),
             (a, dt.datetime(2022, 1, 1), home), (a, None, "Nowhere"), (-5, dt.datetime(2023, 1, 1), "X")]
    earlier = [(a, dt.datetime(2023, 6, 1), "Riverton"), (b, dt.datetime(2023, 6, 1), "Riverton"),
               (a, dt.datetime(1800, 1, 1), "Too early")]
    one = enter_moves(wh, RUNS[0], spark.createDataFrame(later, MOVES_DDL), RUNS[1])
    assert history(one, a) == [(1900, home), (2025, "Springfield")]
    two = enter_moves(wh, RUNS[1], spark.createDataFrame(earlier, MOVES_DDL), RUNS[2])
    assert history(two, a) == [(1900, home), (2023, "Riverton"), (2025, "Springfield")]
    # The later move of b leads to the city where b has lived since 2023.
    assert [h[0] for h in history(two, b)] == [1900, 2023]
    keys = two.dim_customer.groupBy("customer_key").count()
    assert keys.where("count > 1").isEmpty() and not keys.where("customer_key = -1").isEmpty()
    again = enter_moves(wh, RUNS[2], spark.createDataFrame(later, MOVES_DDL), RUNS[3])
    assert same(again.dim_customer, two.dim_customer)
    # Facts equal those built anew from the final history, and a repeat writes none.
    rebuild = RunContext("rebuilt", dt.datetime(2026, 3, 1))
    gold_facts_refresh(wh, two.silver_run_id, two.dims_run_id, rebuild)
    for name in FACT_BUILDERS:
        path, rows = wh.stage_tables("rebuilt", "facts")[name]
        assert same(two.table(name), spark.read.parquet(path).drop(MONTH)), name
        assert two.rows(name) == rows and again.path(name) == two.path(name), name
    # Months before the first move stay where they were.
    was, now = (part_folders(spark, g.path("fact_sales"), MONTH) for g in (first, two))
    assert all(was[m] == now[m] for m in was if m < "2023-06") and was != now


def test_the_order_of_batches_does_not_matter(spark):
    ddl = ("customer_key bigint, customer_id bigint, email string, city string, row_hash string, "
           "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, _dim_run_id string")
    t = [dt.datetime(2000 + n, 1, 1) for n in range(9)]
    # Made up: customer 1 changed address in year 2 and city in year 5.
    dim = (spark.createDataFrame([(1, 1, "a", "A", "", t[0], t[2], False, "r"),
                                  (2, 1, "b", "A", "", t[2], t[5], False, "r"),
                                  (3, 1, "b", "C", "", t[5], None, True, "r"),
                                  (-1, None, None, "Unknown", "", t[0], None, True, "r")], ddl)
           .withColumn("row_hash", row_hash("email", "city")))
    moves = [(1, t[1], "B"), (1, t[4], "C"), (1, t[3], "D"), (1, t[7], "A")]
    ends = []
    for order in (moves, moves[::-1]):
        state, known = dim, spark.createDataFrame([], MOVES_DDL)
        for move in order:
            known = (known.unionByName(spark.createDataFrame([move], MOVES_DDL))
                     .unionByName(changes_of(state, "customer_id", "city"))
                     .where("customer_id IS NOT NULL").checkpoint())
            state = restate_history(state, known, "customer_id", "customer_key", "city",
                                    row_hash("email", "city"), RUNS[1]).checkpoint()
        ends.append([(r["valid_from"].year - 2000, r["email"], r["city"]) for r in
                     state.where("customer_id = 1").orderBy("valid_from").collect()])
        assert state.count() == len(ends[-1]) + 1
    # The loaded change to C in year 5 says nothing new once the move of year 4 is known.
    assert ends[0] == ends[1] == [(0, "a", "A"), (1, "a", "B"), (2, "b", "B"), (3, "b", "D"),
                                  (4, "b", "C"), (7, "b", "A")]
