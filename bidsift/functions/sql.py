"""Helpers for using SQL expressions with the DataFrame API.

Only column names and library constants belong in SQL strings. Values derived from data are passed
to the query plan through `F.lit` or `json_literal` and are never interpolated into SQL.
"""

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COALESCE_MAX_PARTITIONS = 2**22


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a Column aliased to its keyword name."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from `name=sql_expression` keyword arguments."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Wrap a column in a generator so that predicate pushdown cannot duplicate its expensive expression."""
    return df.withColumn(column, F.explode(F.array(column)))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Break whole-stage codegen at this point with a no-op `coalesce`.

    Otherwise, several lookups on wide rows fuse into a method of over 8,000 bytes, which the JVM never JIT-compiles.
    """
    return df.coalesce(_COALESCE_MAX_PARTITIONS)


def json_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a literal column of the given DDL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from records and a DDL schema such as 'name: string'. Missing fields are null."""
    return spark.range(1, numPartitions=1).select(
        F.inline(json_literal(records, f"array<struct<{schema}>>"))
    )


def double(value: float | None) -> str:
    """Format a value as a SQL DOUBLE literal without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide(CAST({numerator} AS DOUBLE), {denominator}), 0D)"


def max_by_score(value: str, score: str) -> str:
    """Aggregate to the non-null value with the highest score, breaking ties by the lowest value."""
    sort_key = f"named_struct('rank', -({score}), 'value', {value})"
    return f"min(if({value} IS NOT NULL, {sort_key}, NULL)).value"


def arg_max(array: str) -> str:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return f"CAST(array_position({array}, array_max({array})) - 1 AS INT)"
