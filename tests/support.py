"""Shared test helpers for building small input tables, running DuckDB queries and comparing tables."""

import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidsift.sources import schemas


def data_dir(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def _to_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def requests(spark: SparkSession, **columns: list) -> DataFrame:
    """Build labelled bid requests from equal-length column lists. IDs start at 1 and omitted columns are null."""
    rows = [
        {"id": id_, **dict(zip(columns, values))}
        for id_, values in enumerate(zip(*columns.values()), 1)
    ]
    return create_df(spark, rows, schemas.BID_REQUESTS)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by id, as scalars for a single column or tuples for multiple columns."""
    rows = sorted(df.select("id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in `folder` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"schemas differ:\n{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if left.equals(right):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=tolerance, atol=tolerance
            )
            matches |= left.is_null().to_numpy() & right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
            )
        if not matches.all():
            actual_row, expected_row = (
                table.take(np.flatnonzero(~matches)[:1]).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} != {expected_row}"
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_saved_models(folder: Path) -> set[str]:
    """Return the names of the models in a saved model set."""
    return {file.parent.name for file in folder.glob("*/model.json")}
