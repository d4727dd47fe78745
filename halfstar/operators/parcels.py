"""Pack narrow rows into columnar batches before shuffling them to blocks.

Spark's row-based shuffle format uses eight bytes per field and compresses poorly. Rows of a few IDs and numbers
take a fraction of that space when packed into Parquet batches, each destined for a single block.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

PACKED_BATCH_SCHEMA = "block int, parcel binary"

_MAX_BUFFER_BYTES = 48 * 2**20
_PACKED_BATCH_ROWS = 2**16


class PackedArray(NamedTuple):
    """A losslessly compressed NumPy array. Uses byte stream splitting because the high-order bytes rarely vary."""

    data: bytes
    kind: np.dtype
    shape: tuple[int, ...]

    @classmethod
    def of(cls, array: np.ndarray) -> PackedArray:
        """Compress a numeric array."""
        byte_planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        return cls(
            pa.compress(byte_planes.tobytes(), "zstd", asbytes=True),
            array.dtype,
            array.shape,
        )

    def open(self) -> np.ndarray:
        """Decompress and return the original array."""
        byte_planes = pa.decompress(
            self.data, math.prod(self.shape) * self.kind.itemsize, "zstd"
        )
        element_bytes = (
            np.frombuffer(byte_planes, np.uint8).reshape(self.kind.itemsize, -1).T
        )
        return element_bytes.ravel().view(self.kind).reshape(self.shape)


def pack(rows: pa.Table, by: str = "block") -> pa.Table:
    """Pack rows into ``PACKED_BATCH_SCHEMA`` by the block ID in column ``by``, preserving order within each block."""
    rows = rows.combine_chunks().sort_by(by)
    block_ids, rows = rows[by].to_numpy(), rows.drop_columns(by)
    offsets = np.union1d(
        np.flatnonzero(np.diff(block_ids, prepend=-1)),
        np.arange(0, len(rows), _PACKED_BATCH_ROWS),
    )
    # The high-order bytes of IDs and timestamps rarely vary, so byte stream splitting compresses them best.
    int64_cols = [field.name for field in rows.schema if field.type == pa.int64()]
    other_cols = [name for name in rows.column_names if name not in int64_cols]
    write_options = {
        "use_byte_stream_split": int64_cols,
        "use_dictionary": other_cols,
        "compression": "zstd",
    }
    payloads = []
    for start, end in itertools.pairwise([*offsets, len(rows)]):
        sink = pa.BufferOutputStream()
        pq.write_table(
            rows[start:end],
            sink,
            write_statistics=False,
            store_schema=False,
            **write_options,
        )
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "block": pa.array(block_ids[offsets], pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack_batches(payloads: Iterable[pa.BinaryScalar], schema: pa.Schema) -> pa.Table:
    """Read the columns in ``schema`` from zero or more packed batches into one table."""
    readers = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in payloads
    )
    tables = [reader.read(schema.names, use_threads=False) for reader in readers]
    return pa.concat_tables(tables or [schema.empty_table()]).combine_chunks()


def pack_batches(
    rows: DataFrame, pack_fn: Callable[[pa.Table], pa.Table] = pack
) -> DataFrame:
    """Pack rows into ``PACKED_BATCH_SCHEMA`` within each partition, using a bounded buffer."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _MAX_BUFFER_BYTES:
                yield from pack_fn(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from pack_fn(pa.Table.from_batches(buffer)).to_batches()

    return rows.mapInArrow(pack_partition, PACKED_BATCH_SCHEMA)
