"""Blocks of bounded size that hold whole keys, for arithmetic that NumPy does better than generated code."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.operators.lookup import Lookup
from halfstar.operators.parcels import pack_batches, unpack_batches

BLOCK_ROWS = 500_000
_PIECES_PER_BLOCK = 8


def find_skewed_keys(
    sizes: DataFrame, key: str, block_rows: int = BLOCK_ROWS, *kept: str
) -> DataFrame:
    """From each key's row count ``n``: the keys that would unbalance a block, and their number of ``pieces``."""
    pieces = F.ceil(F.col("n") * _PIECES_PER_BLOCK / block_rows)
    return sizes.select(key, *kept, pieces.alias("pieces")).where("pieces > 1")


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``block`` number below ``count``. Only the rows of large keys have ``pieces``."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(
        cls,
        rows: DataFrame,
        n_rows: int,
        large: Lookup,
        row_id: str,
        block_rows: int = BLOCK_ROWS,
    ) -> Blocks:
        """Deal rows to blocks by key. The rows of a large key are divided among its pieces by ``row_id``."""
        count = max(
            math.ceil(n_rows / block_rows),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        marked = (
            large.attach(rows)
            if large.n_rows
            else rows.withColumn("pieces", F.lit(None).cast("bigint"))
        )
        block = f"int(pmod(hash({large.keys[0]}) + pmod(xxhash64({row_id}), coalesce(pieces, 1)), {count}))"
        return cls(marked.withColumn("block", F.expr(block)), count)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Shuffle rows that have a ``block`` so that each block is one partition."""
        return rows.repartitionById(self.count, "block")

    def map_packed(
        self,
        rows: DataFrame,
        work: Callable[[pa.Table], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """``gather`` and ``map_blocks`` for narrow rows, which travel in parcels."""
        contents = to_arrow_schema(rows.drop("block").schema)

        def opened(parcels: pa.Table) -> Iterable[pa.RecordBatch]:
            block = unpack_batches(parcels["parcel"], contents)
            return work(
                block.append_column("block", pa.repeat(parcels["block"][0], len(block)))
            )

        return map_blocks(self.gather(pack_batches(rows)), opened, schema)


def map_blocks(
    gathered: DataFrame,
    work: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``work`` on each block. Its rows are already together, so no sort is needed to find them."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1))
            for start, end in itertools.pairwise([*starts, len(batch)]):
                yield batch.slice(start, end - start)

    def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in itertools.groupby(
            runs(batches), lambda run: run["block"][0].as_py()
        ):
            yield from work(pa.Table.from_batches(parts))

    return gathered.mapInArrow(each_block, schema)
