"""Balanced or size-capped sharding that never splits a group, using best-fit-decreasing bin packing.

Spark computes the group sizes and ranks the groups. Bin packing needs only a histogram of those sizes and
returns rank ranges, so the groups are never collected on one node. Sizes are not bucketed: k distinct sizes sum
to more than k * k / 2, so even 100 TB of data has at most 14 million distinct sizes.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import step_function
from halfstar.llm.bin_packing import best_fit_decreasing, pack_into_n_bins
from halfstar.llm.frames import nest_input_columns, materialize_lookup, store
from halfstar.operators.ranking import add_row_numbers
from halfstar.sources.scratch import discard


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    *,
    n_shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` column. Rows with the same ``group_key``, including null, share a shard.

    With ``capacity``, groups are packed into few shards of at most that size. With ``n_shards``, a search
    finds the smallest capacity that needs at most that many shards. In both modes an oversized group gets its
    own shard. Groups of equal size are assigned in key order, duplicate rows all count toward the size,
    and a size that is null or below 1 is treated as 1.
    """
    if (n_shards is None) == (capacity is None) or (n_shards or capacity or 0) < 1:
        raise ValueError("Give either n_shards or capacity, as a positive number.")
    keyed = nest_input_columns(
        df, ["shard"], key=group_key, size=F.greatest(size.cast("bigint"), F.lit(1))
    )
    group_sizes = store(keyed.groupBy("key").agg(F.sum("size").alias("size")))
    histogram = sorted(
        map(tuple, group_sizes.groupBy("size").count().collect()), reverse=True
    )
    runs = (
        pack_into_n_bins(histogram, n_shards)
        if n_shards
        else best_fit_decreasing(histogram, capacity)
    )

    start_ranks = list(itertools.accumulate((run.n_items for run in runs), initial=1))
    shard = step_function("rank", start_ranks[:-1], [run.bin for run in runs])
    ranked = add_row_numbers(group_sizes, [F.desc("size"), "key"], "rank")
    shard_lookup = materialize_lookup(
        ranked.select("key", shard.alias("shard")), "key", null_is_key=True
    )
    discard(group_sizes)
    return shard_lookup.attach(keyed).select("doc.*", "shard")


def assign_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, a contiguous zero-based index within each shard. Large shards are split across tasks.

    Slots are ordered by ``doc_id``, nulls first, with ties broken by a hash of all columns.
    """
    keyed = nest_input_columns(
        sharded, ["slot"], shard=F.col("shard"), doc_id=F.col("doc_id")
    )
    keyed = store(keyed.withColumn("tie", F.hash(F.col("doc").cast("string"))))
    numbered = add_row_numbers(keyed, ["shard", "doc_id", "tie"], "number")
    discard(keyed)
    shard_offsets = materialize_lookup(
        numbered.groupBy("shard").agg(F.min("number").alias("first")), "shard"
    )
    return shard_offsets.attach(numbered).select(
        "doc.*", (F.col("number") - F.col("first")).alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned by shard. Read in filename order, each shard is sorted by ``doc_id``."""
    sorted_df = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(str(folder))
