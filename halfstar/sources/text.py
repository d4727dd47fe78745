"""Readers for raw, headerless UTF-8 text files, including compressed files such as ``.gz`` and ``.bz2``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.operators.ranking import add_row_numbers_by_block
from halfstar.sources.tables import file_stream_reader

NUMBERED_LINES_SCHEMA = "line_no bigint, line string"
_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of text files, into a ``line`` column."""
    return spark.read.schema("line string").text(str(path))


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the text files that land in a folder into a ``line`` column, processing each file once."""
    return file_stream_reader(spark, files_per_batch).text(str(folder)).toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from text files or from a ``.parquet`` table that has both columns.

    Text lines are numbered from 1 across files in name order, regardless of how Spark splits them.
    """
    if _is_parquet_path(path):
        return spark.read.schema(NUMBERED_LINES_SCHEMA).parquet(str(path))
    return add_row_numbers_by_block(
        _read_lines_with_split_metadata(spark, path), _FILE_SPLIT_COLUMNS, "line_no"
    ).select("line_no", "line")


def fingerprint_lines(spark: SparkSession, path: str) -> str:
    """Compute a fingerprint of the ``read_numbered_lines`` output in a single scan, without materializing it.

    It combines the line count with the sum of each line's hash times its line number. Each file split is summed
    using a local counter, then offset by the preceding lines. Renaming, copying or touching the file has no effect.
    """
    hash_expr = "cast(hash(line) AS decimal(10)) AS digest"
    if _is_parquet_path(path):
        lines = read_numbered_lines(spark, path).selectExpr("line_no", hash_expr)
        return "{}:{}".format(
            *lines.selectExpr("sum(1)", "sum(digest * line_no)").first()
        )
    lines = _read_lines_with_split_metadata(spark, path).selectExpr(
        *_FILE_SPLIT_COLUMNS, hash_expr, "monotonically_increasing_id() AS counter"
    )
    agg_exprs = (
        "count(*) AS n",
        "max(counter) AS last",
        "sum(digest) AS plain",
        "sum(digest * counter) AS weighted",
    )
    split_stats = lines.groupBy(*_FILE_SPLIT_COLUMNS).agg(*map(F.expr, agg_exprs))
    stats_with_offsets = split_stats.withColumn(
        "shift", F.sum("n").over(Window.orderBy(*_FILE_SPLIT_COLUMNS)) - F.col("last")
    )
    return "{}:{}".format(
        *stats_with_offsets.selectExpr(
            "sum(n)", "sum(weighted + plain * shift)"
        ).first()
    )


def _is_parquet_path(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def _read_lines_with_split_metadata(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path).select(
        "line", *(f"_metadata.{name}" for name in _FILE_SPLIT_COLUMNS)
    )
