"""Shared test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TYPES = {
    "string": "varchar",
    "int": "integer",
    "timestamp_ntz": "timestamp",
    "array<string>": "varchar[]",
    "array<bigint>": "bigint[]",
    "array<double>": "double[]",
    "array<array<array<double>>>": "double[][][]",
}

# Simulate large inputs: disable broadcast joins and keep multiple partitions after each shuffle.
LARGE_DATA_SETTINGS = {
    "spark.hazemart.broadcastLimitBytes": -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls last, selecting only ``columns`` if given."""
    rows = map(tuple, (frame.select(*columns) if columns else frame).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not all(map(_is_close, got, wanted))
    ]
    assert (len(actual), mismatches[:3]) == (
        len(expected),
        [],
    ), f"{len(actual)} and {len(expected)}: {mismatches[:3]}"


def assert_rows(frame: DataFrame, expected) -> None:
    assert_same_rows(frame.collect(), expected)


def run_duckdb(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return the result's schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return [
            (name, str(dtype).lower())
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_duckdb(data_dir, sql)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in frame.dtypes
    ] == columns, (frame.dtypes, columns)
    assert_same_rows(frame.collect(), rows)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def new_session_with_settings(
    spark: SparkSession, settings: dict[str, object]
) -> SparkSession:
    """Create a separate session with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


@contextmanager
def checks_in_flight(
    request, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for the ``name`` parameter of each selected test using the requesting fixture.

    Queries on small tables are dominated by scheduling overhead, so running them concurrently is much faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(
        item.callspec.params["name"] for item in tests if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else round(value, 8)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [value is None for value in row], floats


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
