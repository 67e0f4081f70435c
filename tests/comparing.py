"""Compare results with reference SQL run on DuckDB, or with each other, ignoring row order."""

import io
import math
import re
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from noontable.queries.catalog import load_reference_sql
from noontable.sources.schemas import SOURCE_TABLE_SCHEMAS


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SOURCE_TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(load_reference_sql(query_name)).to_arrow_table()


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def sort_rows(rows: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = list(zip(*(column.to_pylist() for column in rows.columns)))
    return sorted(rows, key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | list[tuple],
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: pa.Table, query_name: str, data_dir: str) -> None:
    expected = run_sql(query_name, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scanned_columns(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", get_query_plan(df)))
        )
    )


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Stage info may be missing: in a long-running session, the status store evicts skipped stages first.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its total shuffle write size in bytes."""
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, job))


def count_scanned_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of input rows it scanned."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))
