"""Harmonic packing of tokenized documents into training sequences (Lee and Lee 1985).

A piece belongs to class k if k pieces of its length fit into a sequence and the next class's count
doesn't. Any k pieces of the class then make a sequence, so a task needs one open sequence per class and
nothing from other tasks. Only the pieces of sequences that are still open at the end are shuffled.
"""

from __future__ import annotations

import bisect
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.batches import release_memory_per_batch, iter_text_blocks
from halfstar.llm.frames import materialize_lookup, utf8
from halfstar.sources.tables import union_by_name

_BLOCK_BYTES = 4 * 2**20
_ID_BYTES = 4
_LAST_CLASS = 64
_SEQUENCES_PER_TASK = 2**28
_PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class SizeClasses:
    """The ascending ``widths`` of the classes' slots, each the capacity divided by a whole number."""

    capacity: int
    widths: tuple[int, ...]

    @classmethod
    def of(cls, capacity: int) -> SizeClasses:
        """Classes 1 to 8, and from there each about a quarter above the last, as their slots hardly differ."""
        counts = [1]
        while counts[-1] < min(_LAST_CLASS, capacity):
            counts.append(min(max(counts[-1] + 1, counts[-1] * 5 // 4), capacity))
        return cls(capacity, tuple(sorted({capacity // count for count in counts})))

    def width_for(self, length: int) -> int:
        """The narrowest slot that holds a piece."""
        return self.widths[bisect.bisect_left(self.widths, length)]

    def cut(self, n_ids: int, max_padding: int) -> Iterator[tuple[int, int]]:
        """Start and length of a document's pieces. A rest that would waste too much fills the next smaller slot."""
        start = 0
        while start < n_ids:
            length = min(n_ids - start, self.capacity)
            place = bisect.bisect_left(self.widths, length)
            if place and self.widths[place] - length > max_padding:
                length = self.widths[place - 1]
            yield start, length
            start += length


def pack_documents(
    docs: DataFrame,
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    capacity: int = 2048,
    max_padding: int = 32,
    leftovers_per_task: int = 20_000,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.

    A document is its ids from ``encode`` and then ``end_id``, so a null or empty one is a piece of
    length 1. Every row is packed, also a repeated one; other columns are not carried. ``ids`` holds
    little-endian 32-bit numbers. A higher ``max_padding`` per piece means fewer cuts and more padding.
    Sequence ids have gaps, and which pieces share a sequence depends on the input's partitions.
    """
    classes = SizeClasses.of(capacity)
    if leftovers_per_task < 2 * sum(capacity // width for width in classes.widths):
        raise ValueError(
            "A task must take at least twice as many leftover pieces as it can leave."
        )
    end = end_id.to_bytes(_ID_BYTES, "little")
    # A worker keeps a broadcast between tasks, and with it whatever the tokenizer remembers.
    encoder = docs.sparkSession.sparkContext.broadcast(_PickleByValue(encode))

    def cut_texts(batch: pa.RecordBatch) -> Iterator[_Piece]:
        for block in iter_text_blocks(batch["data"], _BLOCK_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"][block].to_pylist(), encoder.value(batch["data"][block])
            ):
                data = ids.values.to_numpy().astype("<u4").tobytes() + end
                n_ids = len(ids) + 1
                for start, length in classes.cut(n_ids, max_padding):
                    yield _Piece(
                        doc_id,
                        start,
                        length,
                        n_ids,
                        data[_ID_BYTES * start : _ID_BYTES * (start + length)],
                    )

    def reread(batch: pa.RecordBatch) -> Iterator[_Piece]:
        return map(_Piece, *batch.to_pydict().values())

    rows = docs.select(F.col("doc_id").cast("bigint"), utf8("text").alias("data"))
    read = cut_texts
    first_id = 0
    is_last = False
    placed = []
    while True:
        packed = materialize_lookup(
            rows.mapInArrow(
                _Packer(classes, read, first_id, is_last).pack,
                from_arrow_schema(_PIECES),
            ),
            n_left=F.count_if(F.isnull("sequence_id")),
            next_id=F.coalesce(F.max("sequence_id") + 1, F.lit(first_id)),
        )
        placed.append(packed.table.where("sequence_id IS NOT NULL"))
        n_tasks = math.ceil(packed.measures["n_left"] / leftovers_per_task)
        if not n_tasks:
            return union_by_name(placed)
        left = packed.table.where("sequence_id IS NULL").select(*_Piece._fields)
        rows = left.repartition(n_tasks).sortWithinPartitions(*_Piece._fields)
        read = reread
        first_id = packed.measures["next_id"]
        is_last = n_tasks == 1


@dataclass(frozen=True)
class _Packer:
    """One pass. It leaves the pieces of open sequences without an id, unless it is the last."""

    classes: SizeClasses
    read: Callable[[pa.RecordBatch], Iterator[_Piece]]
    first_id: int
    is_last: bool

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = self.first_id + TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        still_open: dict[int, list[_Piece]] = {}
        rows = []
        for sequence_id, pieces in enumerate(
            self._sequences(batches, still_open), first_id
        ):
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence_id, offset))
                offset += piece.length
            if len(rows) >= 1000:
                yield _to_record_batch(rows)
                rows = []
        yield _to_record_batch(
            rows
            + [
                (*piece, None, None)
                for pieces in still_open.values()
                for piece in pieces
            ]
        )

    def _sequences(
        self, batches: Iterable[pa.RecordBatch], still_open: dict
    ) -> Iterator[list[_Piece]]:
        for batch in release_memory_per_batch(batches):
            for piece in self.read(batch):
                width = self.classes.width_for(piece.length)
                still_open.setdefault(width, []).append(piece)
                if len(still_open[width]) == self.classes.capacity // width:
                    yield still_open.pop(width)
        while self.is_last and still_open:
            # The corpus has left one short sequence per class. These share their room where they can.
            shared, room = [], self.classes.capacity
            for width in sorted(still_open, reverse=True):
                if (length := sum(piece.length for piece in still_open[width])) <= room:
                    shared = shared + still_open.pop(width)
                    room = room - length
            yield shared


@dataclass(frozen=True)
class _PickleByValue:
    """Unpickles as the wrapped object. Its code travels too, as a task's does and a broadcast's otherwise doesn't."""

    wrapped: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.wrapped),)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES)))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """One row per sequence: its pieces' ``doc_ids`` and ``lengths`` in order, and its ``ids`` padded to capacity."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda joined, more: F.concat(joined, more)
    )
    padded = F.rpad(
        ids, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumn("ids", padded)
    )
    return sequences.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", "ids"
    )
