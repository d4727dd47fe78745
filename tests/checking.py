"""Test helpers for comparing job output with DuckDB results or expected rows, and inspecting Spark execution."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.is_file() or any(path.glob("*.parquet")):
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by the non-float columns first, so that floating-point error can't change the order."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    tz_naive_types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, tz_naive_types)))


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    actual = _sort_rows(_as_arrow(actual))
    expected = _sort_rows(_as_arrow(expected))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema} differs from {expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        assert pc.is_null(actual_column).equals(
            pc.is_null(expected_column)
        ), f"{name} has other nulls"
        if pa.types.is_floating(actual_column.type):
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_column.equals(expected_column), f"{name} differs"


def rows_of(table: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, table.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(table: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        table.explain("formatted")
    return output.getvalue()


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the paths of a local session's shuffle files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def track_shuffle_rows(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[list[int]]:
    """Track shuffle records written per stage in a ``with`` block. The yielded list is populated on exit."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_io_bytes(spark: SparkSession) -> contextlib.AbstractContextManager[list[int]]:
    """Track total shuffle, spill and output bytes per stage in a ``with`` block. The yielded list is populated on exit."""
    return _track_stage_metric(
        spark,
        lambda stage: stage.shuffleWriteBytes()
        + stage.diskBytesSpilled()
        + stage.outputBytes(),
    )


@contextlib.contextmanager
def _track_stage_metric(
    spark: SparkSession, measure: Callable[[JavaObject], int]
) -> Iterator[list[int]]:
    jvm_sc = spark.sparkContext._jsc.sc()
    metric_values = []
    first_job_id = jvm_sc.dagScheduler().numTotalJobs()
    yield metric_values
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, jvm_sc.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Beyond 1000 stages Spark evicts skipped stages, which wrote nothing, but retains the last 900 that ran.
    assert len(stage_ids) < 900
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        metric_values.append(measure(jvm_sc.statusStore().lastStageAttempt(stage_id)))


@contextlib.contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Track the sizes of new shuffle files left by a ``with`` block. The yielded list is populated on exit."""
    existing_files = list_shuffle_files(spark)
    sizes = []
    yield sizes
    sizes += [
        path.stat().st_size for path in list_shuffle_files(spark) - existing_files
    ]


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
