"""Row and column cleaning operators used by the ingestion jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict casts of several columns in one projection; a value that does
    not cast fails the job (use ``drop_uncastable`` for untrusted input)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def drop_uncastable(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Keeps rows whose listed columns are NULL-free and all cast, then
    casts them."""
    ok = reduce(lambda a, b: a & b, [F.col(c).try_cast(t).isNotNull() for c, t in types.items()])
    return df.filter(ok).withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    """Drops rows with missing values in ``subset`` (all columns by default):
    ``any`` drops a row with one NULL, ``all`` only a row of NULLs."""
    return df.na.drop(how=how, subset=list(subset) if subset else None)


def expand_struct(df: DataFrame, column: str) -> DataFrame:
    """Replaces a struct column by its fields, in place of the struct."""
    fields = df.schema[column].dataType.fieldNames()
    cols = []
    for c in df.columns:
        if c == column:
            cols += [F.col(f"`{column}`.`{f}`").alias(f) for f in fields]
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def filter_date_range(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose date or timestamp lies in the inclusive day range, written
    half-open (``< end + 1 day``) so the whole last day counts and the
    bounds reach the Parquet scan as pushed filters."""
    c = F.col(column)
    return df.filter((c >= F.lit(start)) & (c < F.lit(end + dt.timedelta(days=1))))


def calendar_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Rows of one calendar year, as a pushable range instead of
    ``year(c) = y``."""
    return filter_date_range(df, column, dt.date(year, 1, 1), dt.date(year, 12, 31))
