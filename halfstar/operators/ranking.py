"""Top-k selection and row numbering without sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top k rows with their ``rank``. Each task emits only its local top k."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top k rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_counts_with_ties(counts: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the top k rows per group by ``n``, including ties. Tied rows share the same ``rank``.

    Any number of rows can tie, so ranks are computed over the distinct counts. A group whose counts sum
    to N has fewer than sqrt(2 N) distinct counts, and at most k are kept and broadcast. This requires a
    low-cardinality grouping column, such as rating level or week.
    """
    preceding = (
        Window.partitionBy(group_col)
        .orderBy(F.desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        counts.groupBy(group_col, "n")
        .count()
        .select(
            group_col,
            "n",
            (F.coalesce(F.sum("count").over(preceding), F.lit(0)) + 1).alias("rank"),
        )
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )
    return counts.join(F.broadcast(ranks), [group_col, "n"])


def add_row_numbers(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add global 1-based row numbers for a total ordering, using a range-partitioned sort."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return add_row_numbers_by_block(
        sorted_df.withColumn("_block", F.spark_partition_id()), ["_block"], name
    )


def add_row_numbers_by_block(
    df: DataFrame, block_cols: Sequence[str], name: str
) -> DataFrame:
    """Add global 1-based row numbers. Each block (e.g. a sorted range or file split) must be contiguous in one task.

    Rows are indexed within their task and materialized, then each block is offset by the total size of
    the preceding blocks. The running total processes only one row per block.
    """
    indexed = materialize(df.withColumn("_counter", F.monotonically_increasing_id()))
    running_total = F.sum("size").over(Window.orderBy(*block_cols))
    offsets = (
        indexed.groupBy(*block_cols)
        .agg(F.count("*").alias("size"), F.max("_counter").alias("last"))
        .select(*block_cols, (running_total - F.col("last")).alias("_shift"))
    )
    with_offsets = Lookup.store(offsets, *block_cols).attach(indexed)
    return with_offsets.withColumn(name, F.expr("_counter + _shift")).drop(
        *block_cols, "_counter", "_shift"
    )
