"""Cross-document line deduplication using a sharded minimal perfect hash index.

Texts are split on line feeds, so a null or empty text has one empty line. A line's key is the line
with leading and trailing ASCII whitespace stripped and A-Z lowercased. The index stores no text: a key's
128-bit hash determines its shard and its slot in that shard's arrays.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from halfstar.llm.aligned import join_partitionwise
from halfstar.llm.batches import map_texts
from halfstar.llm.frames import (
    ROW_KEY,
    nest_input_columns,
    expand_struct,
    materialize_lookup,
    row_key,
    with_struct_fields,
)
from halfstar.llm.perfect_hash import PerfectHash
from halfstar.operators.lookup import Lookup
from halfstar.sources.scratch import discard

_SHARD_COLUMNS = "shard bigint, level_bits array<bigint>, words binary, fingerprints binary, counts binary, keepers binary"
_RESULT = pa.struct(
    {"n_lines": pa.int64(), "n_dropped": pa.int64(), "kept_text": pa.string()}
)
_RESULT_COLUMNS = "n_lines bigint, n_dropped bigint, kept_text string"
_PROBE_BYTES = 8 * 2**20


class _Shard(NamedTuple):
    """An index shard. Each slot stores a key's fingerprint (half its hash), document count and max document id."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def parse(cls, row: Mapping[str, Any]) -> _Shard:
        return cls(
            PerfectHash(np.frombuffer(row["words"], "<u8"), row["level_bits"]),
            np.frombuffer(row["fingerprints"], "<u8"),
            np.frombuffer(row["counts"], "<u4"),
            np.frombuffer(row["keepers"], "<i8"),
        )

    def drops(
        self, keys: np.ndarray, doc_keys: np.ndarray, min_docs: int
    ) -> np.ndarray:
        """Return a boolean mask of the (line hash, document) pairs to drop."""
        slots = self.perfect_hash.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_docs)
            & (self.keepers[slots] != doc_keys)
        )


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of line keys with at least ``min_chars`` code points, at about 20 bytes per key.

    Most keys occur in only one document. These are not stored, since a lookup miss already implies that.
    """

    shards: Lookup
    n_shards: int
    min_chars: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = 40, keys_per_shard: int = 250_000
    ) -> LineIndex:
        """Build the index, counting each key once per row that contains it. Duplicate rows count separately."""
        freqs = (
            _uses(docs, min_chars)
            .groupBy("hash")
            .agg(F.count("*").alias("n"), F.max("doc_key").alias("keeper"))
        )
        duplicates = materialize_lookup(freqs.filter("n > 1"), "hash")
        n_shards = max(math.ceil(duplicates.n_rows / keys_per_shard), 16)
        by_shard = duplicates.table.withColumn(
            "shard", _shard_id("hash", n_shards)
        ).groupBy("shard")
        shards = materialize_lookup(
            by_shard.applyInArrow(_build_shard, _SHARD_COLUMNS), "shard"
        )
        discard(duplicates.table)
        return cls(shards, n_shards, min_chars)

    def drop_lines(
        self,
        docs: DataFrame,
        min_docs: int = 5,
        min_kept_share: float = 0.0,
        probes_per_task: int = 1_000_000,
    ) -> DataFrame:
        """Deduplicate lines, adding the columns ``n_lines``, ``n_dropped`` and ``kept_text``.

        Lines whose key occurs in at least ``min_docs`` documents are dropped, except from the rows with the largest
        ``doc_id`` among them. A text that would retain less than ``min_kept_share`` of its bytes is a duplicate
        document rather than a page with shared boilerplate, so it is left intact for near-deduplication.

        The index is broadcast if it fits within the broadcast limit. Otherwise, the line hashes are shuffled
        to their index shards.
        """
        if min_docs < 2:
            raise ValueError("A shared line is in at least two documents.")
        remove = functools.partial(_remove_lines, min_kept_share=min_kept_share)
        if self.shards.is_small:
            return with_struct_fields(docs, self._probe_in_place(min_docs, remove))
        hashes_to_drop = materialize_lookup(
            self._probe_at_shards(docs, min_docs, probes_per_task), *ROW_KEY
        )
        min_chars = self.min_chars

        def dedup_batch(texts: pa.Array, lost: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), lost.to_pylist())
            return pa.array(
                [
                    remove(text, _hash_lines(text, min_chars), set(to_drop or ()))
                    for text, to_drop in pairs
                ],
                _RESULT,
            )

        joined = join_partitionwise(
            hashes_to_drop, nest_input_columns(docs, _RESULT.names, **row_key())
        )
        return joined.select(
            "doc.*",
            expand_struct(map_texts(dedup_batch, _RESULT_COLUMNS, "doc.text", "lost")),
        )

    def _probe_in_place(self, min_docs: int, remove: Callable[..., tuple]) -> Column:
        table = self.shards.table
        n_shards = self.n_shards
        min_chars = self.min_chars
        shards_bc = table.sparkSession.sparkContext.broadcast(
            table.toArrow().to_pylist()
        )

        def dedup_batch(texts: pa.Array, doc_keys: pa.Array) -> pa.Array:
            texts = texts.to_pylist()
            hashes = [_hash_lines(text, min_chars) for text in texts]
            probes = [list(filter(None, doc_hashes)) for doc_hashes in hashes]
            n_probes = [len(doc_probes) for doc_probes in probes]
            keys = _hashes_to_keys(itertools.chain.from_iterable(probes))
            probe_doc_keys = np.repeat(doc_keys.to_numpy(), n_probes)
            shard_ids = (keys[:, 0] >> 32) % n_shards
            drop_mask = np.zeros(len(keys), bool)
            for row in shards_bc.value:
                in_shard = shard_ids == row["shard"]
                drop_mask[in_shard] = _Shard.parse(row).drops(
                    keys[in_shard], probe_doc_keys[in_shard], min_docs
                )
            to_drop = map(
                set,
                map(
                    itertools.compress, probes, np.split(drop_mask, np.cumsum(n_probes))
                ),
            )
            return pa.array(map(remove, texts, hashes, to_drop), _RESULT)

        return map_texts(
            dedup_batch,
            _RESULT_COLUMNS,
            "text",
            row_key()["doc_key"],
            block_bytes=_PROBE_BYTES,
        )

    def _probe_at_shards(
        self, docs: DataFrame, min_docs: int, probes_per_task: int
    ) -> DataFrame:
        """Return each document's hashes to drop as ``lost``. Salts and replicates hot shards to handle skew."""
        probes = _uses(docs, self.min_chars).withColumn(
            "shard", _shard_id("hash", self.n_shards)
        )
        replica_counts = materialize_lookup(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / probes_per_task).alias("n_copies")
            ),
            "shard",
        )
        probes = replica_counts.attach(probes).withColumn(
            "copy", F.pmod(F.xxhash64(*ROW_KEY, "hash"), "n_copies")
        )
        replicas = replica_counts.attach(self.shards.table, "inner")
        replicas = replicas.withColumn(
            "copy", F.expr("explode(sequence(0, n_copies - 1))")
        )

        def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
            shard_probes = shard_probes.select([*ROW_KEY, "hash"])
            if not len(shard_probes) or not len(shard):
                return shard_probes[:0]
            keys = _hashes_to_keys(shard_probes["hash"].to_pylist())
            return shard_probes.filter(
                _Shard.parse(shard.to_pylist()[0]).drops(
                    keys, shard_probes["doc_key"].to_numpy(), min_docs
                )
            )

        cogrouped = (
            probes.drop("n_copies")
            .groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
        )
        to_drop = cogrouped.applyInArrow(
            probe_shard, "doc_key bigint, text_key bigint, hash binary"
        )
        return (
            to_drop.distinct()
            .groupBy(*ROW_KEY)
            .agg(F.collect_list("hash").alias("lost"))
        )


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, min_kept_share: float = 0.0
) -> DataFrame:
    """Build an index from ``docs`` and apply ``LineIndex.drop_lines``. Keeps every row, even if no text remains."""
    return LineIndex.build(docs, min_chars).drop_lines(docs, min_docs, min_kept_share)


def _hash_lines(text: bytes, min_chars: int) -> list[bytes | None]:
    """Return the hash of each line's key, or None for keys shorter than ``min_chars``."""
    keys = map(bytes.strip, text.lower().split(b"\n"))
    return [
        xxh3_128_digest(key) if len(key.decode(errors="replace")) >= min_chars else None
        for key in keys
    ]


def _remove_lines(
    text: bytes,
    hashes: list[bytes | None],
    lost: Container[bytes],
    min_kept_share: float,
) -> tuple[int, int, str]:
    kept_lines = [
        line
        for line, line_hash in zip(text.split(b"\n"), hashes)
        if line_hash not in lost
    ]
    if len(b"\n".join(kept_lines)) < min_kept_share * len(text):
        kept_lines = text.split(b"\n")
    return (
        len(hashes),
        len(hashes) - len(kept_lines),
        b"\n".join(kept_lines).decode(errors="replace"),
    )


def _uses(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and distinct line ``hash``."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        distinct = (
            dict.fromkeys(filter(None, _hash_lines(text, min_chars)))
            for text in texts.to_pylist()
        )
        return pa.array(map(list, distinct), pa.list_(pa.binary()))

    hashes = F.explode(map_texts(hash_batch, "array<binary>", "text"))
    return (
        docs.select("doc_id", "text")
        .withColumns(row_key())
        .select(*ROW_KEY, hashes.alias("hash"))
    )


def _hashes_to_keys(hashes: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), ">u8").astype(np.uint64).reshape(-1, 2)


def _shard_id(hash_column: str, n_shards: int) -> Column:
    return (
        F.conv(F.hex(F.substring(hash_column, 1, 4)), 16, 10).cast("bigint") % n_shards
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _hashes_to_keys(lines["hash"].to_pylist())
    counts = lines["n"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_bits": perfect_hash.level_bits,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": keys[slot_order, 1].astype("<u8").tobytes(),
        "counts": counts[slot_order].clip(max=2**32 - 1).astype("<u4").tobytes(),
        "keepers": lines["keeper"].to_numpy()[slot_order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row])
