"""A single-key join that shuffles both sides as packed batches."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.operators.parcels import pack_batches, pack, unpack_batches
from halfstar.operators.skew import HotKeys

_PACKABLE_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "string",
    "array<bigint>",
    "array<float>",
}


def can_pack(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> bool:
    """Check if ``join_packed`` applies: a left or inner join of packable columns sharing only one bigint key."""
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    return (
        how in ("left", "inner")
        and len(keys) == 1
        and len(left_types | right_types)
        == len(df.columns) + len(lookup_df.columns) - 1
        and left_types.get(keys[0]) == right_types.get(keys[0]) == "bigint"
        and {*left_types.values(), *right_types.values()} <= _PACKABLE_TYPES
    )


def join_packed(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str, n_blocks: int
) -> DataFrame:
    """Join ``lookup_df`` to ``df``. Each task holds its lookup partition in memory and streams the batches of ``df``."""
    (key,) = hot_keys.keys
    row_schema = to_arrow_schema(df.schema)
    lookup_schema = to_arrow_schema(lookup_df.schema)

    def pack_side(side_df: DataFrame, salt: Column, is_row: bool) -> DataFrame:
        block = F.pmod(F.hash(key).cast("bigint") + F.col("_block"), n_blocks).cast(
            "int"
        )
        bucketed = side_df.withColumn("_block", salt).withColumn("_block", block)
        return pack_batches(bucketed, functools.partial(pack, by="_block")).withColumn(
            "is_row", F.lit(is_row)
        )

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_rows = (
            row
            for batch in batches
            for row in zip(batch["block"], batch["is_row"], batch["parcel"])
        )
        for _, block_rows in itertools.groupby(packed_rows, lambda row: row[0].as_py()):
            lookup = unpack_batches([], lookup_schema)
            for is_row, side_rows in itertools.groupby(
                block_rows, lambda row: row[1].as_py()
            ):
                payloads = (payload for *_, payload in side_rows)
                if is_row:
                    for payload in payloads:
                        yield from _join_sorted_table(
                            unpack_batches([payload], row_schema), lookup, key, how
                        ).to_batches()
                else:
                    lookup = unpack_batches(payloads, lookup_schema).sort_by(key)

    all_salts = F.explode(
        F.sequence(F.lit(0), F.least(hot_keys.pieces(), F.lit(n_blocks)) - 1)
    )
    packed = pack_side(lookup_df.where(F.col(key).isNotNull()), all_salts, False).union(
        pack_side(df, hot_keys.piece_of(df), True)
    )
    partitioned = packed.repartitionById(n_blocks, "block").sortWithinPartitions(
        "block", "is_row"
    )
    return partitioned.mapInArrow(
        join_partition,
        StructType([*df.schema, *lookup_df.drop(key).schema.toNullable()]),
    )


def _join_sorted_table(left: pa.Table, right: pa.Table, key: str, how: str) -> pa.Table:
    """Join two Arrow tables, preserving the row order of ``left``. ``right`` must be sorted by the join key."""
    left_keys = left[key].fill_null(0).to_numpy()
    right_keys = right[key].to_numpy()
    starts = np.searchsorted(right_keys, left_keys)
    n_matches = (np.searchsorted(right_keys, left_keys, "right") - starts) * left[
        key
    ].is_valid().to_numpy()
    repeats = np.maximum(n_matches, how == "left")
    left_idx = np.repeat(np.arange(len(left)), repeats)
    right_idx = pa.array(
        np.arange(len(left_idx)) + (starts - np.cumsum(repeats) + repeats)[left_idx],
        mask=n_matches[left_idx] == 0,
    )
    left_cols = {name: left[name].take(left_idx) for name in left.column_names}
    return pa.table(
        left_cols
        | {
            name: right[name].take(right_idx)
            for name in right.column_names
            if name != key
        }
    )
