"""Test helpers for building DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tablescribe.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over an archive's tables."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats to nine significant digits."""
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def table(
    spark: SparkSession, schema: str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: list[Any],
    data_type: str = "string",
) -> list[Any]:
    """Evaluate ``expression`` for each of ``values``, supplied as column ``x``."""
    df = table(spark, f"x {data_type}", [(value,) for value in values]).coalesce(1)
    return [
        _normalize_value(value)
        for value in df.select(expression.alias("y")).toArrow()["y"].to_pylist()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch's output was written."""
    last_commit = max(
        checkpoint_dir.glob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: Any) -> tuple:
    if isinstance(value, float):
        return (True, round(value, 6))
    return (value is not None, repr(value) if isinstance(value, list | dict) else value)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
