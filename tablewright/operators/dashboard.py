"""Data behind dashboard widgets: filters, cross-filters, series and counters.

A widget is a named aggregate over a dataset; filters are predicates that
apply to some widgets depending on scope (global, or one page) and dataset.
All applicable predicates are ANDed and applied before the aggregate, so
they reach the scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import date_bucket


@dataclass(frozen=True)
class Filter:
    """A dashboard filter.

    ``kind`` is ``range`` (inclusive dates, applied half-open at the day after
    ``end`` so the whole last day counts), ``value`` or ``values``. ``page``
    None means a global filter.
    """

    column: str
    kind: str
    dataset: str
    start: dt.date | None = None
    end: dt.date | None = None
    values: tuple = ()
    page: int | None = None

    def predicate(self) -> Column:
        c = F.col(self.column)
        if self.kind == "range":
            return (c >= F.lit(self.start)) & (c < F.lit(self.end + dt.timedelta(days=1)))
        if self.kind == "value":
            return c == F.lit(self.values[0])
        if self.kind == "values":
            return c.isin(list(self.values))
        raise ValueError(f"unknown filter kind {self.kind!r}")


@dataclass(frozen=True)
class Widget:
    name: str
    page: int
    dataset: str
    dimensions: Sequence[str]
    measures: Mapping[str, Column] = field(default_factory=dict)
    details: Sequence[str] = ()


def applicable_filters(filters: Sequence[Filter], widget: Widget) -> list[Filter]:
    """Filters reaching a widget: same dataset, and global or on its page."""
    return [f for f in filters
            if f.dataset == widget.dataset and (f.page is None or f.page == widget.page)]


def apply_filters(df: DataFrame, filters: Sequence[Filter], widget: Widget) -> DataFrame:
    out = df
    for f in applicable_filters(filters, widget):
        out = out.filter(f.predicate())
    return out


def widget_query(df: DataFrame, widget: Widget, disaggregated: bool = False) -> DataFrame:
    """Groups by the widget's dimensions and computes its measures, or when
    ``disaggregated`` returns every row's dimensions and detail columns."""
    if disaggregated:
        return df.select(*widget.dimensions, *widget.details)
    return df.groupBy(*widget.dimensions).agg(
        *[m.alias(name) for name, m in widget.measures.items()])


def filtered_widgets(df: DataFrame, filters: Sequence[Filter], widgets: Sequence[Widget],
                     group_column: str) -> DataFrame:
    """Every widget's dataset after its filters, in long form keyed by widget."""
    parts = []
    for w in widgets:
        agg = widget_query(apply_filters(df, filters, w), w)
        parts.append(agg.select(F.lit(w.name).alias("widget"),
                                F.col(w.dimensions[0]).alias(group_column),
                                *[F.col(m) for m in w.measures]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def cross_filter(df: DataFrame, selection: Mapping[str, object], source: Widget,
                 widgets: Sequence[Widget]) -> list[tuple[Widget, DataFrame]]:
    """A mark selected in ``source`` filters the other widgets of the same
    page and dataset (NULL-safe equality); the source itself is untouched."""
    pred = None
    for col_name, value in selection.items():
        p = F.col(col_name).eqNullSafe(F.lit(value))
        pred = p if pred is None else pred & p
    out = []
    for w in widgets:
        if w.name == source.name or w.page != source.page or w.dataset != source.dataset:
            continue
        out.append((w, widget_query(df.filter(pred), w)))
    return out


def time_series(df: DataFrame, time: str, grain: str, measures: Mapping[str, Column],
                series: Sequence[str] = (), bucket_name: str = "period") -> DataFrame:
    """Sums and counts per calendar bucket (``month`` or Monday ``week``)."""
    return df.groupBy(date_bucket(time, grain).alias(bucket_name), *series).agg(
        *[m.alias(n) for n, m in measures.items()])


def goal_counter(df: DataFrame, time: str, grain: str, value: str, goal: float,
                 digits: int = 2) -> DataFrame:
    """Total per period against a goal; flagged when the total is <= goal."""
    totals = df.groupBy(date_bucket(time, grain).alias(grain)).agg(
        F.round(F.sum(value), digits).alias("total_amt"))
    return totals.select(grain, "total_amt", F.lit(float(goal)).alias("goal"),
                         F.coalesce(F.col("total_amt") <= F.lit(float(goal)),
                                    F.lit(False)).alias("below_goal"))
