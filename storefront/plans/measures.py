"""Named business measures.

Each fact is aggregated on its own and the one-row results are combined;
ratios are computed from aggregated values.  Time-intelligence measures
run over the full calendar of months, so a month without sales is a row
with NULL revenue rather than a gap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import align, dec, mean, ratio, side_by_side
from .refresh import Gold


def _sales_totals(gold: Gold) -> DataFrame:
    return gold.fact_sales.agg(
        F.sum("net_revenue").alias("_net"), F.sum("gross_margin").alias("_margin"),
        F.count_distinct("order_id").alias("_orders"), F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_qty"), F.count_distinct("customer_key").alias("_cust"))


def measures_sales_totals(gold: Gold) -> DataFrame:
    return gold.fact_sales.agg(
        dec(F.sum("net_revenue"), 22).alias("total_revenue"),
        dec(F.sum("gross_revenue"), 22).alias("gross_revenue"),
        dec(F.sum("discount_amt"), 20).alias("total_discount"),
        dec(F.sum("tax_amt"), 20).alias("total_tax"),
        dec(F.sum("cost_amt"), 22).alias("total_cost"),
        dec(F.sum("gross_margin"), 22).alias("gross_margin"),
        F.sum("quantity").cast("bigint").alias("total_quantity"))


def measures_orders(gold: Gold) -> DataFrame:
    t = _sales_totals(gold)
    return t.select(F.col("_orders").alias("total_orders"),
                    F.col("_lines").alias("order_lines"),
                    ratio(F.col("_margin"), F.col("_net")).alias("gross_margin_pct"),
                    ratio(F.col("_net"), F.col("_orders")).alias("avg_order_value"),
                    ratio(F.col("_qty"), F.col("_orders")).alias("avg_items_per_order"))


def _safe_customers(gold: Gold) -> DataFrame:
    """Distinct customer ids behind the sales' customer keys; versions of one
    customer count once and the unknown member not at all."""
    keys = gold.fact_sales.select("customer_key").distinct()
    ids = gold.dim("dim_customer", "customer_key", "customer_id") \
              .where(F.col("customer_key") != -1)
    return keys.join(ids, "customer_key").agg(
        F.count_distinct("customer_id").alias("active_customers_safe"))


def measures_customers(gold: Gold) -> DataFrame:
    t = _sales_totals(gold)
    base = t.select(F.col("_cust").alias("active_customers"),
                    ratio(F.col("_net"), F.col("_cust")).alias("revenue_per_customer"))
    return side_by_side(base, _safe_customers(gold))


def _returns_totals(gold: Gold) -> DataFrame:
    return gold.fact_returns.agg(F.count(F.lit(1)).alias("total_returns"),
                                 dec(F.sum("refund_amount"), 20).alias("total_refunds"))


def measures_returns(gold: Gold) -> DataFrame:
    sales = gold.fact_sales.agg(F.count(F.lit(1)).alias("_lines"),
                                F.sum("net_revenue").alias("_net"))
    both = side_by_side(_returns_totals(gold), sales)
    return both.select("total_returns", "total_refunds",
                       ratio(F.col("total_returns"), F.col("_lines")).alias("return_rate"),
                       ratio(F.col("total_refunds"), F.col("_net")).alias("refund_ratio"))


def measures_reviews(gold: Gold) -> DataFrame:
    return gold.fact_reviews.agg(mean("rating").alias("avg_rating"),
                                 F.count(F.lit(1)).alias("total_reviews"))


def _web_totals(gold: Gold) -> DataFrame:
    return gold.fact_web_sessions.agg(F.count(F.lit(1)).alias("total_sessions"),
                                      F.sum("session_duration_sec").alias("_secs"))


def measures_web(gold: Gold) -> DataFrame:
    orders = gold.fact_sales.agg(F.count_distinct("order_id").alias("_orders"))
    both = side_by_side(_web_totals(gold), orders)
    return both.select(
        "total_sessions",
        (ratio(F.col("_secs"), F.col("total_sessions")) / 60).alias("avg_session_minutes"),
        ratio(F.col("_orders"), F.col("total_sessions")).alias("conversion_rate"))


def measures_payments(gold: Gold) -> DataFrame:
    return gold.fact_payments.agg(dec(F.sum("amount"), 22).alias("total_payments"))


def measures_shipping(gold: Gold) -> DataFrame:
    return gold.fact_shipments.agg(mean("shipping_cost").alias("avg_shipping_cost"),
                                   mean("days_to_deliver").alias("avg_days_to_deliver"))


# -- time intelligence -------------------------------------------------------


def monthly_revenue(gold: Gold) -> DataFrame:
    """Every calendar month (84 for 2022-2028) with its net revenue, NULL when
    it has no sales; ``m`` numbers the months consecutively."""
    cal = F.broadcast(gold.dim_date.where(F.col("date_key") != -1))
    months = cal.groupBy("year_month", "year", "month_num").agg(F.min("date_key").alias("_k"))
    per_day = gold.fact_sales.where(F.col("date_key") != -1).groupBy("date_key") \
                  .agg(F.sum("net_revenue").alias("_r"))
    per_month = (per_day.join(cal.select("date_key", "year_month"), "date_key")
                 .groupBy("year_month").agg(dec(F.sum("_r"), 22).alias("revenue")))
    return (months.join(per_month, "year_month", "left")
            .select("year_month", "year", "month_num",
                    (F.col("year") * 12 + F.col("month_num") - 1).alias("m"), "revenue"))


def _shifted(monthly: DataFrame, months_back: int, name: str) -> DataFrame:
    """Add the revenue of ``months_back`` months earlier.  Every calendar month
    has a row, so a lag over the month order is the calendar shift; the
    table has one row per month (a few hundred at most), so one ordered
    window over it is cheap."""
    w = Window.orderBy("m")
    return monthly.withColumn(name, F.lag("revenue", months_back).over(w))


def _growth(current: Column, prior: Column) -> Column:
    return ratio(F.coalesce(current, F.lit(0)) - prior, prior)


def _months_between(df: DataFrame, first_month: str | None,
                    last_month: str | None) -> DataFrame:
    if first_month:
        df = df.where(F.col("year_month") >= first_month)
    if last_month:
        df = df.where(F.col("year_month") <= last_month)
    return df


def revenue_yoy(gold: Gold, first_month: str | None = None,
                last_month: str | None = None) -> DataFrame:
    """Revenue against the same month a year earlier.  A month filter keeps
    rows after the prior-year values are taken, so January still sees the
    January before."""
    m = _shifted(monthly_revenue(gold), 12, "revenue_py")
    out = m.select("year_month", "revenue", "revenue_py",
                   _growth(F.col("revenue"), F.col("revenue_py")).alias("yoy_pct"))
    return _months_between(out, first_month, last_month).orderBy("year_month")


def revenue_mom(gold: Gold, first_month: str | None = None,
                last_month: str | None = None) -> DataFrame:
    m = _shifted(monthly_revenue(gold), 1, "revenue_prior_month")
    out = m.select("year_month", "revenue", "revenue_prior_month",
                   _growth(F.col("revenue"), F.col("revenue_prior_month")).alias("mom_pct"))
    return _months_between(out, first_month, last_month).orderBy("year_month")


def revenue_ytd(gold: Gold, first_month: str | None = None,
                last_month: str | None = None) -> DataFrame:
    w = Window.partitionBy("year").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    out = monthly_revenue(gold).select(
        "year_month", "revenue", dec(F.sum("revenue").over(w), 22).alias("revenue_ytd"))
    return _months_between(out, first_month, last_month).orderBy("year_month")


def revenue_running_total(gold: Gold, first_month: str | None = None,
                          last_month: str | None = None) -> DataFrame:
    """Running total across months, never reset at a year end.  A date filter
    applies before the total, which then starts at the first selected month."""
    m = _months_between(monthly_revenue(gold), first_month, last_month)
    # At most a few hundred months: one ordered window over them is cheap.
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return (m.select("year_month", "revenue",
                     dec(F.sum("revenue").over(w), 22).alias("running_total"))
            .orderBy("year_month"))


def revenue_yoy_latest_year(gold: Gold) -> DataFrame:
    """The latest year with sales against the whole year before it."""
    cal = F.broadcast(gold.dim_date.where(F.col("date_key") != -1).select("date_key", "year"))
    per_day = gold.fact_sales.where(F.col("date_key") != -1).groupBy("date_key") \
                  .agg(F.sum("net_revenue").alias("_r"))
    yearly = per_day.join(cal, "date_key").groupBy("year").agg(F.sum("_r").alias("_r"))
    # One row per calendar year with sales: conditional sums pick the two years.
    both = yearly.withColumn("_latest", F.max("year").over(Window.partitionBy())) \
                 .agg(F.max("_latest").alias("latest_year"),
                      F.sum(F.when(F.col("year") == F.col("_latest"), F.col("_r")))
                       .alias("revenue_latest"),
                      F.sum(F.when(F.col("year") == F.col("_latest") - 1, F.col("_r")))
                       .alias("revenue_previous"))
    return both.select(
        F.col("latest_year").cast("int"),
        dec(F.col("revenue_latest"), 22).alias("revenue_latest"),
        dec(F.col("revenue_previous"), 22).alias("revenue_previous"),
        ratio(F.col("revenue_latest") - F.col("revenue_previous"),
              F.col("revenue_previous")).alias("yoy_pct"))


# -- star slicing --------------------------------------------------------------

# Dimension attributes reachable from each fact through its keys.
FACT_DIMENSIONS = {
    "fact_sales": ("dim_date", "dim_customer", "dim_product", "dim_campaign", "dim_coupon"),
    "fact_payments": ("dim_date", "dim_customer"),
    "fact_shipments": ("dim_date", "dim_customer"),
    "fact_returns": ("dim_date", "dim_customer", "dim_product"),
    "fact_reviews": ("dim_date", "dim_customer", "dim_product"),
    "fact_web_sessions": ("dim_date", "dim_customer", "dim_campaign"),
}
DIM_KEYS = {"dim_date": "date_key", "dim_customer": "customer_key",
             "dim_product": "product_key", "dim_campaign": "campaign_key",
             "dim_coupon": "coupon_key"}


@dataclass(frozen=True)
class Measure:
    """A named aggregate over one fact."""

    fact: str
    aggregate: Callable[[], Column]


def _m(fact: str, agg: Callable[[], Column]) -> Measure:
    return Measure(fact, agg)


MEASURES: dict[str, Measure] = {
    "total_revenue": _m("fact_sales", lambda: F.sum("net_revenue")),
    "gross_revenue": _m("fact_sales", lambda: F.sum("gross_revenue")),
    "total_discount": _m("fact_sales", lambda: F.sum("discount_amt")),
    "total_tax": _m("fact_sales", lambda: F.sum("tax_amt")),
    "total_cost": _m("fact_sales", lambda: F.sum("cost_amt")),
    "gross_margin": _m("fact_sales", lambda: F.sum("gross_margin")),
    "total_quantity": _m("fact_sales", lambda: F.sum("quantity")),
    "total_orders": _m("fact_sales", lambda: F.count_distinct("order_id")),
    "order_lines": _m("fact_sales", lambda: F.count(F.lit(1))),
    "active_customers": _m("fact_sales", lambda: F.count_distinct("customer_key")),
    "total_returns": _m("fact_returns", lambda: F.count(F.lit(1))),
    "total_refunds": _m("fact_returns", lambda: F.sum("refund_amount")),
    "avg_rating": _m("fact_reviews", lambda: mean("rating")),
    "total_reviews": _m("fact_reviews", lambda: F.count(F.lit(1))),
    "total_sessions": _m("fact_web_sessions", lambda: F.count(F.lit(1))),
    "session_seconds": _m("fact_web_sessions", lambda: F.sum("session_duration_sec")),
    "total_payments": _m("fact_payments", lambda: F.sum("amount")),
    "avg_shipping_cost": _m("fact_shipments", lambda: mean("shipping_cost")),
    "avg_days_to_deliver": _m("fact_shipments", lambda: mean("days_to_deliver")),
}

# Measures derived from others after alignment.
DERIVED: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = {
    "gross_margin_pct": (("gross_margin", "total_revenue"), lambda a, b: ratio(a, b)),
    "avg_order_value": (("total_revenue", "total_orders"), lambda a, b: ratio(a, b)),
    "avg_items_per_order": (("total_quantity", "total_orders"), lambda a, b: ratio(a, b)),
    "revenue_per_customer": (("total_revenue", "active_customers"), lambda a, b: ratio(a, b)),
    "return_rate": (("total_returns", "order_lines"), lambda a, b: ratio(a, b)),
    "refund_ratio": (("total_refunds", "total_revenue"), lambda a, b: ratio(a, b)),
    "avg_session_minutes": (("session_seconds", "total_sessions"),
                            lambda a, b: ratio(a, b) / 60),
    "conversion_rate": (("total_orders", "total_sessions"), lambda a, b: ratio(a, b)),
}


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join on ``on``, some of the group columns, where NULL matches NULL.

    A group of ``right`` without a partner stays, with NULL in the other columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                           *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "full_outer")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if c in on else F.col(c)
                           for c in left.columns], *[c for c in right.columns if c not in on])


def dimension_of(gold: Gold, column: str) -> str | None:
    """The dimension holding ``column``, or None for a fact's own column."""
    for name in DIM_KEYS:
        if column in gold.table(name).columns:
            return name
    return None


def star_slice(gold: Gold, measures: Sequence[str], by: Sequence[str] = (),
               filters: dict[str, Sequence] | None = None) -> DataFrame:
    """Evaluate named measures grouped by dimension attributes under filters.

    ``by`` and ``filters`` name dimension columns (``year``,
    ``category_name``, ...) or a fact's own columns (``reason``,
    ``carrier``); ``filters`` maps each to its allowed values.  A grouping or
    filter reaches a fact only through the fact's own keys or columns: a
    measure whose fact is unrelated to a grouping shows its total on every
    row, and an unrelated filter leaves it unfiltered.  Each fact is
    aggregated on its own and the results are aligned on the group columns.
    A group that only a partly related fact has shows NULL in the columns that
    the fact doesn't reach.
    """
    filters = dict(filters or {})
    wanted = list(measures)
    base: list[str] = []
    for name in wanted:
        needed = DERIVED[name][0] if name in DERIVED else (name,)
        base.extend(n for n in needed if n not in base)
    by_fact: dict[str, list[str]] = {}
    for name in base:
        by_fact.setdefault(MEASURES[name].fact, []).append(name)
    column_dim = {c: dimension_of(gold, c) for c in list(by) + list(filters)}

    per_fact = []
    for fact, names in by_fact.items():
        df = gold.table(fact)
        related = set(FACT_DIMENSIONS[fact])

        def reaches(c: str) -> bool:
            dim = column_dim[c]
            return dim in related if dim else c in df.columns

        group_cols = [c for c in by if reaches(c)]
        for dim in {column_dim[c] for c in list(group_cols) + list(filters)
                    if column_dim[c] and reaches(c)}:
            key = DIM_KEYS[dim]
            cols = [c for c in set(group_cols) | set(filters) if column_dim[c] == dim]
            df = df.join(gold.dim(dim, key, *cols), key, "left")
        for c, allowed in filters.items():
            if reaches(c):
                df = df.where(F.col(c).isin(list(allowed)))
        aggs = [MEASURES[n].aggregate().alias(n) for n in names]
        agg = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
        per_fact.append((group_cols, agg))

    frames = [a for g, a in per_fact if len(g) == len(by)]
    if by and not frames:
        raise ValueError("at least one measure's fact must reach every grouping column")
    if by:
        out = align(frames, list(by))
        for g, a in per_fact:
            if len(g) < len(by) and g:
                out = _join_null_safe(out, a, g)
            elif not g:
                # A fact unrelated to every grouping: its one-row total
                # repeats on each row, attached as literals.
                total = a.first()
                out = out.withColumns({c: F.lit(total[c]).cast(a.schema[c].dataType)
                                       for c in a.columns})
    else:
        out = side_by_side(*[a for _, a in per_fact])
    derived = {n: DERIVED[n][1](*[F.col(x) for x in DERIVED[n][0]]) for n in wanted
               if n in DERIVED}
    return out.select(*by, *[derived.get(n, F.col(n)).alias(n) for n in wanted])
