"""JSON text to typed nested columns, and nested data to flat rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import strict_json


def _variant_schema_to_ddl(schema: str) -> str:
    """Turns a ``schema_of_variant_agg`` result into a ``from_json`` schema:
    objects become structs, decimals doubles (a number with a fraction
    anywhere), and untyped or mixed parts strings."""
    s = re.sub(r"\bOBJECT<", "STRUCT<", schema)
    s = re.sub(r"\bDECIMAL\(\d+,\s*\d+\)", "DOUBLE", s)
    s = re.sub(r"\b(VOID|VARIANT)\b", "STRING", s)
    s = re.sub(r"([<,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:", lambda m: f"{m.group(1)}`{m.group(2)}`:", s)
    return s


def infer_json_schemas(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Schemas of JSON text columns inferred over all valid, non-NULL values
    in one aggregate pass (a partial aggregate per task, merged at the end).
    An empty array alone does not decide an element type."""
    row = df.agg(*[F.schema_of_variant_agg(strict_json(F.col(f"`{c}`"))).alias(c)
                   for c in columns]).first()
    return {c: _variant_schema_to_ddl(row[c] or "STRING") for c in columns}


def parse_json_column(column: str | Column, schema: str) -> Column:
    """JSON text to a typed value; invalid JSON gives NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(strict_json(c).isNotNull(), F.from_json(c, schema, {"mode": "PERMISSIVE"}))


def explode_with_position(df: DataFrame, column: str, pos: str, value: str) -> DataFrame:
    """One row per array element with its 0-based index; NULL or empty
    arrays drop the row."""
    return df.select("*", F.posexplode(column).alias(pos, value)).drop(column)


def sum_field(array: Column, field: str) -> Column:
    """Sum of a numeric field over an array of structs, NULLs ignored;
    NULL when no element has a value."""
    vals = F.filter(F.transform(array, lambda x: x[field]), lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v))


def nested_field_values(array: Column, inner: str, field: str) -> Column:
    """All values of ``field`` of the elements of each element's ``inner``
    array, flattened, NULLs dropped."""
    per_outer = F.transform(array, lambda o: F.transform(
        F.coalesce(o[inner], F.array()), lambda i: i[field]))
    return F.filter(F.flatten(per_outer), lambda v: v.isNotNull())


def explode_variant(df: DataFrame, column: str) -> DataFrame:
    """One row per field of a VARIANT object or element of a VARIANT array:
    ``pos``, ``key`` (NULL for arrays) and ``value``; scalars and NULL give
    no rows. A lateral join with the ``variant_explode`` table function."""
    return df.lateralJoin(df.sparkSession.tvf.variant_explode(F.col(column).outer()))


def variant_fields(column: str | Column, paths: dict[str, tuple[str, str]]) -> list[Column]:
    """Typed values out of a VARIANT (or JSON text) by path: ``{name: (path,
    type)}``; a missing path or a value of another type gives NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return [F.try_variant_get(c, path, dtype).alias(name) for name, (path, dtype) in paths.items()]
