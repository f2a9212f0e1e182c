"""Measures and dashboard pages under slicers.

A slicer allows some values of a dimension column.  Each fact keeps the rows whose
own key leads to such a member; a slicer on a dimension that a fact has no key to
leaves that fact whole.  Any measure or dashboard dataset can then be computed over
the kept rows as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import dashboards, measures
from .measures import DIM_KEYS, FACT_DIMENSIONS, dimension_of
from .refresh import Gold

Slicers = Mapping[str, Sequence]

# Dashboard datasets by page, with the columns that identify a row.
DATASETS: dict[Callable[..., DataFrame], tuple[str, ...]] = {
    dashboards.exec_kpis: (),
    dashboards.exec_revenue_trend: ("year_month",),
    dashboards.exec_top_products: ("product_name",),
    dashboards.exec_revenue_by_category: ("category_name",),
    dashboards.exec_revenue_by_country: ("country",),
    dashboards.customer_kpis: (),
    dashboards.customer_demographics: ("dimension", "value"),
    dashboards.customer_ranking: ("full_name", "country"),
    dashboards.customer_geography: ("dimension", "value"),
    dashboards.ops_kpis: (),
    dashboards.ops_return_rate_by_category: ("category_name",),
    dashboards.ops_return_reasons: ("reason",),
    dashboards.ops_delivery_trend: ("year_month",),
    dashboards.ops_ratings: ("dimension", "value"),
    dashboards.ops_carriers: ("carrier",),
    dashboards.marketing_kpis: (),
    dashboards.marketing_traffic: ("dimension", "value"),
    dashboards.marketing_campaign_roi: ("campaign_name", "channel", "budget"),
    dashboards.marketing_channel_revenue: ("channel",),
}

# Monthly series that look back: a date slicer picks their rows, not their sales.
_LOOK_BACK = (measures.revenue_yoy, measures.revenue_mom, measures.revenue_ytd,
              dashboards.exec_revenue_trend)


class SlicedGold(Gold):
    """The tables of ``gold`` with facts cut down to what ``slicers`` allow."""

    def __init__(self, gold: Gold, slicers: Slicers):
        self.__dict__.update(gold.__dict__)
        self.members: dict[str, dict[str, list]] = {}
        for column, allowed in slicers.items():
            dim = dimension_of(gold, column)
            if dim is None:
                raise ValueError(f"no dimension has a column {column}")
            self.members.setdefault(dim, {})[column] = list(allowed)
        self.stored: dict[str, str] = {}

    def allowed(self, dim: str) -> DataFrame:
        """The members of a dimension that its slicers allow."""
        rows = super().table(dim)
        for column, values in self.members.get(dim, {}).items():
            rows = rows.where(F.col(column).isin(values))
        return rows

    def table(self, name: str) -> DataFrame:
        if name in self.stored:
            return self.spark.read.parquet(self.stored[name])
        df = super().table(name)
        for dim in FACT_DIMENSIONS.get(name, ()):
            if dim in self.members:
                df = df.join(self.allowed(dim).select(DIM_KEYS[dim]), DIM_KEYS[dim], "left_semi")
        return df

    def store(self, folder: str, facts: Sequence[str] = tuple(FACT_DIMENSIONS)) -> "SlicedGold":
        """Write the kept rows once, for many datasets to read."""
        for name in facts:
            self.table(name).write.parquet(f"{folder}/{name}")
            self.stored[name] = f"{folder}/{name}"
        return self


def _without_dates(gold: Gold, slicers: Slicers) -> SlicedGold:
    return SlicedGold(gold, {c: v for c, v in slicers.items()
                             if dimension_of(gold, c) != "dim_date"})


def _compute(dataset: Callable[..., DataFrame], kept: SlicedGold, undated: Gold) -> DataFrame:
    months = kept.allowed("dim_date").select("year_month").distinct()
    if dataset in _LOOK_BACK:
        return dataset(undated).join(F.broadcast(months), "year_month", "left_semi")
    if dataset is measures.revenue_running_total:
        return dataset(kept).join(F.broadcast(months), "year_month", "left_semi")
    if dataset is measures.revenue_yoy_latest_year:
        return dataset(undated)
    if dataset is dashboards.exec_kpis:
        return dataset(kept, undated)
    return dataset(kept)


def under_slicers(dataset: Callable[..., DataFrame], gold: Gold, slicers: Slicers) -> DataFrame:
    """A measure or dashboard dataset over the rows that ``slicers`` allow.

    Earlier periods stay visible to growth figures: a date slicer chooses the months
    that year-over-year, month-over-month and year-to-date series show, and the
    growth of the latest year ignores it.
    """
    return _compute(dataset, SlicedGold(gold, slicers), _without_dates(gold, slicers))


def refresh_pages(gold: Gold, slicers: Slicers, folder: str) -> DataFrame:
    """Write every dashboard dataset below ``folder``, all under the same slicers.

    Returns all their figures in one long table: dataset, item (its key values),
    measure and value.
    """
    kept = SlicedGold(gold, slicers).store(f"{folder}/facts")
    undated = _without_dates(gold, slicers).store(f"{folder}/facts_all_dates", ["fact_sales"])

    def write(dataset: Callable[..., DataFrame]) -> None:
        _compute(dataset, kept, undated).write.parquet(f"{folder}/{dataset.__name__}")

    with ThreadPoolExecutor(max_workers=gold.wh.parallelism) as pool:
        list(pool.map(write, DATASETS))
    figures = None
    for dataset, key in DATASETS.items():
        rows = _figures(gold.spark.read.parquet(f"{folder}/{dataset.__name__}"),
                        dataset.__name__, key)
        figures = rows if figures is None else figures.unionByName(rows)
    return figures


def _figures(df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    item = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in key])
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                      for c in df.columns if c not in key])
    return df.select(F.lit(name).alias("dataset"), item.alias("item"), F.inline(pairs))
