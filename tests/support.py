"""Helpers for building inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse.operators.skew import HOT_KEY_ROWS_SETTING

# Exercise large-data code paths on small inputs: disable automatic broadcast joins, lower the
# hot-key threshold, and use a session time zone with daylight saving time.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Europe/Berlin",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(base_dir) / scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def submit_for_selected_tests(
    request: pytest.FixtureRequest, task: Callable[[str], object]
) -> dict[str, Future]:
    """Submit ``task(name)`` for the ``name`` of every selected test that uses the calling fixture.

    Small queries are dominated by single-threaded planning, so several run concurrently. An
    exception is raised only when the corresponding test retrieves its result.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(task, name) for name in names}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


@contextmanager
def stop_at_call(module: ModuleType, function: str, number: int = 1) -> Iterator[None]:
    """Patch a module's function to raise ``SimulatedCrash`` on its ``number``-th call only."""
    original = getattr(module, function)
    call_counter = count(1)
    failed_calls = []

    def fail_on_nth_call(*args):
        if next(call_counter) == number:
            failed_calls.append(args)
            raise SimulatedCrash
        return original(*args)

    with patch.object(module, function, fail_on_nth_call):
        yield
    assert failed_calls, f"{function} was not called {number} times"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> list[tuple]:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding error."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-10)
        return left == right

    actual = rows_of(actual)
    expected = rows_of(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that the column names, types and rows match the output of ``sql`` on ``data_dir``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_rows_equal(actual, expected)


def get_peak_execution_memory(spark: SparkSession, job_group: str) -> int:
    """Return the highest peak execution memory, in bytes, of any stage in the job group."""
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        store.lastStageAttempt(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.peakExecutionMemory() for stage in stages)


def get_final_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    final_lines, initial_plan_indent = [], None
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if initial_plan_indent is not None and indent > initial_plan_indent:
            continue
        initial_plan_indent = indent if "== Initial Plan ==" in line else None
        final_lines.append(line)
    return "\n".join(final_lines)
