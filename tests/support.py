"""Helpers for comparing results and for building small inputs."""

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def get_data_dir(name: str) -> str:
    """Return the path to a directory of generated tables, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet file or directory registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts via Arrow to avoid time zone conversion of timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def comparable(value):
    """Return a hashable form in which NaN equals NaN and floats are rounded to 12 significant digits."""
    if isinstance(value, dict):
        return tuple(
            (name, comparable(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def assert_same_rows(actual: DataFrame, expected: pa.Table | list[dict]) -> None:
    """Assert that columns match in order and that rows match in any order, counting duplicates."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
        expected = expected.to_pylist()
    actual_counts, expected_counts = (
        Counter(map(comparable, rows)) for rows in (collect_dicts(actual), expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows, such as {unexpected[:2]!r:.900}\n"
            f"{len(missing)} missing rows, such as {missing[:2]!r:.900}"
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
