"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tallyrun import schemas
from tallyrun.sources.tables import table_path

# The JVM never JIT-compiles methods larger than this, however often they run.
JIT_LIMIT_BYTES = 8000

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against ``data_dir`` and return the rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against ``data_dir`` and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_columns = list(zip(expected.columns, map(str, expected.types)))
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes
        ] == expected_columns
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_is_quantile(
    estimate: float, probability: float, sorted_values: list[float]
) -> None:
    """Assert that the estimate is one of the values, with a rank error of at most 0.1% plus one."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= probability * len(sorted_values)
        <= max_rank + tolerance
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_codegen_method_bytes(df: DataFrame) -> int:
    """Return the bytecode size of the largest generated method. Requires a non-adaptive plan."""
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [
        math.inf if math.isnan(x) else x for x in row if isinstance(x, float)
    ]
    return exact_values, [value is None for value in row], float_values


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
