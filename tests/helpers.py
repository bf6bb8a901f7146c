"""Helpers for building test tables and comparing results against reference implementations."""

import math
import shutil
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trailcast.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(arrow_type) for name, arrow_type in _ARROW_TYPES.items()
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = dict(field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)


def write_tables(
    data_dir: Path, weights_dir: str | None = None, **tables: list[tuple]
) -> str:
    """Write each table to ``data_dir`` as Parquet, optionally copying model weights from ``weights_dir``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(data_dir, name))
    if weights_dir:
        shutil.copyfile(
            table_path(weights_dir, "model_weights"),
            table_path(data_dir, "model_weights"),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | list[dict], *key_cols: str) -> dict:
    """Index rows by one or more columns, asserting that they form a unique key."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    indexed = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{key_cols} is not a key"
    return indexed


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _is_close(actual, expected) -> bool:
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-10)
    if isinstance(expected, list) and isinstance(actual, list) and actual != expected:
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so that floating-point noise cannot reorder distinct rows."""
    exact = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    floats = [
        f"{value + 0.0:.9g}" for value in row.values() if isinstance(value, float)
    ]
    return (
        exact,
        floats,
        [repr(value[:3]) for value in row.values() if isinstance(value, list)],
    )


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to eight significant digits."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"


def assert_uniform_distribution(counts: Counter, outcomes) -> None:
    """Assert that every outcome occurs, with a count within five standard deviations of the uniform expectation."""
    assert set(counts) == set(outcomes)
    expected = counts.total() / len(counts)
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected) for count in counts.values()
    )


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files under ``output_dir``."""
    return [
        line
        for part in sorted(output_dir.rglob("part-*"))
        for line in part.read_text().splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
