"""Helpers for comparing Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame, Row, SparkSession

from hearthwalk.sources import scratch
from tests.builders import SCHEMAS


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``folder`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        source = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def sql_rows(folder: str, sql: str) -> list[Row]:
    """Run ``sql`` in DuckDB on the tables in ``folder`` and return ``Row`` objects."""
    columns, rows = run_sql(folder, sql)
    return [Row(**dict(zip(columns, row))) for row in rows]


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` has the same columns and rows as ``sql``, ignoring row order."""
    columns, rows = run_sql(folder, sql)
    assert result.columns == columns
    assert_rows(result, rows)


def assert_rows(result: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, with a float tolerance for summation order."""
    actual_rows = _sorted_rows(result)
    expected_rows = _sorted_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert _values_match(got, want), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(rows: DataFrame | list) -> list[tuple]:
    normalized = map(
        _normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows
    )

    def non_floats_first_key(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(normalized, key=non_floats_first_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, tuple) and isinstance(want, tuple):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-13)
    return type(got) is type(want) and got == want


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan from adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def new_isolated_session(
    spark: SparkSession, settings: dict[str, object]
) -> SparkSession:
    """Create a session with the given ``settings`` and auto-broadcast disabled by default."""
    session = spark.newSession()
    for key, value in {"spark.sql.autoBroadcastJoinThreshold": -1, **settings}.items():
        session.conf.set(key, value)
    return session


@contextmanager
def staging_at_most(spark: SparkSession, rows: int) -> Iterator[None]:
    """Assert that no table staged inside the block has more than ``rows`` rows."""
    with scratch.scope(spark):
        yield
        scratch_dir = Path(
            scratch.new_scratch_path(spark, "unused").removeprefix("file:")
        ).parent
        assert (
            max(dataset(table).count_rows() for table in scratch_dir.iterdir()) <= rows
        )
