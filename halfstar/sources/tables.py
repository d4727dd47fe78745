"""Parquet table I/O. A table called ``name`` is the file or folder ``name.parquet`` in a data folder."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from halfstar.session import QUERY_SETTINGS, defaults
from halfstar.sources import files

# Schemas of the input tables that jobs expect in a data folder.
SCHEMAS = {
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp_ntz"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those over a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream, processing each file once."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        path = table_path(data_dir, "{" + name + "}")
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``write_table``."""
    return spark.read.parquet(table_path(folder, name))


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table, overwriting any existing one of that name, and read it back."""
    path = table_path(folder, name)
    with defaults(rows.sparkSession, QUERY_SETTINGS):
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], **dtypes: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as settings or labels, without needing a Python worker.

    ``dtypes`` casts columns whose types can't be inferred from their values.
    """
    df = spark.createDataFrame(pa.Table.from_pylist(list(records)))
    return (
        df.withColumns({name: df[name].cast(dtype) for name, dtype in dtypes.items()})
        if dtypes
        else df
    )
