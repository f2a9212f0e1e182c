"""Command line: ``spark-submit -m storefront`` or ``python -m storefront``.

    python -m storefront refresh SOURCE WAREHOUSE --run-id ID --as-of 2026-02-01T00:00:00 [--publish]
    python -m storefront report NAME WAREHOUSE [--run-id ID] [--output PATH]

``refresh`` runs the whole load (Bronze to views) and prints one row per
table, dimension and fact; ``report`` evaluates a report, measure or
dashboard dataset over the Gold tables of a run and prints or writes it.
With ``--publish`` a refresh becomes current once all of it succeeded; a report
without a run id reads the current tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from .config import RunContext, build_session
from .plans import dashboards, measures, quality, reports, trade
from .plans.publish import CurrentWarehouse, current_tables
from .plans.refresh import Warehouse, gold_of_run, warehouse_refresh

REPORT_MODULES = (reports, measures, dashboards, quality, trade)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storefront")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="load sources into the warehouse")
    ref.add_argument("source")
    ref.add_argument("warehouse")
    ref.add_argument("--run-id", required=True)
    ref.add_argument("--as-of", required=True, type=dt.datetime.fromisoformat)
    ref.add_argument("--publish", action="store_true")
    rep = sub.add_parser("report", help="evaluate a report over a run's Gold tables")
    rep.add_argument("name")
    rep.add_argument("warehouse")
    rep.add_argument("--run-id")
    rep.add_argument("--output")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        run = RunContext(args.run_id, args.as_of)
        if args.publish:
            current = CurrentWarehouse(spark, args.warehouse)
            current.refresh(args.source, run)
            current_tables(current).show(100, truncate=False)
            return 0
        warehouse_refresh(Warehouse(spark, args.warehouse), args.source, run) \
            .orderBy("layer", "object_name").show(100, truncate=False)
        return 0
    if args.run_id:
        gold = gold_of_run(Warehouse(spark, args.warehouse),
                           RunContext(args.run_id, dt.datetime.min))
    else:
        gold = CurrentWarehouse(spark, args.warehouse).gold()
    result = _report(args.name)(gold)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
