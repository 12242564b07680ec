"""Helpers to compare results with each other or with reference SQL, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from awkward_market import DATASETS
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the datasets in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in DATASETS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_values(df: DataFrame) -> list:
    """Collect a single-column DataFrame into a list of values."""
    return [value for (value,) in collect_rows(df)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder the rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    left, right = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame | pa.Table) else side,
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    mismatches = [
        (left_row, right_row)
        for left_row, right_row in zip(left, right)
        if len(left_row) != len(right_row)
        or not all(map(_values_match, left_row, right_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ; first: {mismatches[0]}"
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    assert_same_rows(actual, expected)
