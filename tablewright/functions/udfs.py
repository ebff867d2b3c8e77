"""User-defined functions: SQL functions and Arrow-batched Python UDFs.

SQL functions (``CREATE FUNCTION ... RETURN``) are inlined by the analyzer,
so they stay JVM-side and inside whole-stage code generation; they are the
preferred way to share a calculation between SQL users. Python UDFs run in
Python workers on Arrow batches and are kept for logic that has no
expression form; the built-in column functions are the fast path.
"""

from __future__ import annotations

import decimal

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

# SQL functions registered by ``register_sql_functions``: name and body.
SQL_FUNCTIONS = {
    "amount_band": (
        "amount DOUBLE, low DOUBLE DEFAULT 250000, high DOUBLE DEFAULT 1000000", "STRING",
        "CASE WHEN amount <= low THEN 'Low' WHEN amount < high THEN 'Middle' ELSE 'High' END"),
    "discount_percent": (
        "label STRING", "INT",
        "coalesce(try_cast(nullif(regexp_extract(label, '([0-9]+)', 1), '') AS INT), 0)"),
    "discounted_price": (
        "price DOUBLE, label STRING DEFAULT NULL", "DOUBLE",
        "CASE WHEN price IS NULL THEN NULL ELSE greatest(CAST(bround(CAST(price AS DECIMAL(38,10))"
        " * (100 - coalesce(try_cast(nullif(regexp_extract(label, '([0-9]+)', 1), '') AS INT), 0))"
        " / 100, 0) AS DOUBLE), 1.0) END"),
    "review_annotation": (
        "sentiment STRING, followup STRING DEFAULT 'N'", "STRUCT<sentiment: STRING, followup: STRING>",
        "named_struct('sentiment', upper(trim(sentiment)), 'followup', upper(trim(followup)))"),
}


def register_sql_functions(spark: SparkSession, temporary: bool = True) -> list[str]:
    """Creates the SQL functions (session-scoped by default); functions may
    have default arguments, call built-ins and return structs."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE {kind} {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)


@F.pandas_udf(DecimalType(38, 2))
def discounted_price_decimal(price: pd.Series, pct: pd.Series) -> pd.Series:
    """Vectorised Python UDF: price after a percentage discount as an exact
    decimal (half-even to cents), at least 1.00; NULL price gives NULL."""
    out = []
    for p, d in zip(price, pct):
        if p is None or pd.isna(p):
            out.append(None)
            continue
        pc = 0 if d is None or pd.isna(d) else int(d)
        v = (decimal.Decimal(repr(float(p))) * (100 - pc) / 100).quantize(
            decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_EVEN)
        out.append(max(v, decimal.Decimal("1.00")))
    return pd.Series(out, dtype=object)


def _title_words(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in text.split())


# Arrow-optimised row UDF: collapses white space and capitalises each word.
title_words = F.udf(_title_words, StringType(), useArrow=True)
