"""Near-duplicate detection with SimHash (Charikar 2002), finding every match without enumerating pairs.

Fingerprints within Hamming distance k agree on at least one of k + 1 bit blocks. Distinct fingerprints are
grouped by each block, each group is self-joined using a trie, and connected components are merged across groups.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from halfstar.llm.aligned import join_partitionwise
from halfstar.llm.batches import group_starts, map_texts, iter_group_aligned_blocks
from halfstar.llm.clusters import find_connected_components
from halfstar.llm.frames import (
    ROW_KEY,
    nest_input_columns,
    materialize_lookup,
    row_key,
    store,
)
from halfstar.llm.trie_join import Trie
from halfstar.sources.scratch import discard
from halfstar.sources.tables import union_by_name

_SEED = 42
_SPACE = re.compile(rb"\s")
# A chunk of this size has too few words to overflow the 16-bit per-bit counters.
_CHUNK_BYTES = 2**16
_BLOCK_ROWS = 8192


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a signed integer, setting each bit that is set in over half the shingle hashes (XXH64).

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _shingles(data, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(hashes)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, texts.to_pylist())), "<i8")
        )

    return map_texts(fingerprint_batch, "bigint", text)


def _shingles(data: bytes, n_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one chunk at a time, to avoid holding all the words of a long text in memory."""
    start, overlap, is_short = 0, [], True
    while start < len(data):
        boundary = _SPACE.search(data, start + _CHUNK_BYTES)
        end = boundary.end() if boundary else len(data)
        words = overlap + data[start:end].lower().split()
        yield map(b" ".join, zip(*(words[offset:] for offset in range(n_words))))
        is_short &= len(words) < n_words
        start = end
        overlap = words[max(len(words) - n_words + 1, 0) :]
    if is_short and overlap:
        yield [b" ".join(overlap)]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts without
    words share a component. Null ids are ignored when choosing ``component_id``, which is null only if every id
    in the component is null.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = materialize_lookup(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root"
    )
    return component_ids.attach(members).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` component: the lowest ``doc_id``, nulls last."""
    members = _assign_components(docs, shingle_words, max_distance)
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), *ROW_KEY)
    duplicate_groups = (
        members.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    candidates = (
        materialize_lookup(duplicate_groups.drop("n"), "root")
        .attach(members, "inner")
        .withColumn("is_first", sort_key == F.col("first"))
    )
    duplicate_keys = (
        candidates.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
        .drop("count")
    )
    duplicate_keys = materialize_lookup(
        duplicate_keys, *ROW_KEY, n_repeated=F.count_if("is_first")
    )

    flagged = join_partitionwise(
        duplicate_keys, nest_input_columns(docs, [], **row_key()), probe=members
    )
    deduped = flagged.filter("is_first IS NULL")
    if duplicate_keys.measures["n_repeated"]:
        deduped = deduped.unionByName(
            flagged.filter("is_first").dropDuplicates(list(ROW_KEY))
        )
    return deduped.select("doc.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and ``fingerprint``, with the ``root`` fingerprint of its connected component."""
    keyed = docs.select("doc_id", "text").withColumns(
        {**row_key(), "fingerprint": simhash("text", shingle_words)}
    )
    fingerprints = store(keyed.drop("text"))
    edges = find_spanning_edges(fingerprints, max_distance)
    roots = find_connected_components(edges).keyed_as("fingerprint")
    discard(edges)
    return roots.attach_once(fingerprints).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_group: int = 4096
) -> DataFrame:
    """Return (``node``, ``other``) edges that connect the same ``fingerprint`` values as the full similarity graph."""
    if not 0 <= max_distance <= np.log2(max_group):
        raise ValueError("A group must be able to hold 2 ** max_distance fingerprints.")

    def self_join_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_group_aligned_blocks(batches, "group", _BLOCK_ROWS):
            keys = block["fingerprint"].to_numpy()
            trie = Trie(keys.view(np.uint64), group_starts(block["group"].to_numpy()))
            roots = keys[trie.components(max_distance)]
            yield pa.record_batch({"node": keys, "other": roots}).filter(keys != roots)

    groups, scratch_tables = _build_candidate_groups(
        fingerprints, max_distance + 1, max_group
    )
    sorted_groups = groups.repartition("group").sortWithinPartitions(
        "group", "fingerprint"
    )
    edges = store(
        sorted_groups.mapInArrow(self_join_groups, "node bigint, other bigint")
    )
    discard(*scratch_tables)
    return edges


def _build_candidate_groups(
    fingerprints: DataFrame, n_blocks: int, max_group: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return candidate groups of at most ``max_group`` fingerprints, and the scratch tables backing them.

    Every near-duplicate pair shares at least one group, and a group's members agree on the bits in its mask.
    An oversized group is split again by dividing its unmasked bits into blocks, since any near-duplicate pair
    in it must also agree on one of those.
    """
    pending, masks, groups = (
        store(fingerprints.selectExpr("fingerprint", "0L AS mask").distinct()),
        [0],
        [],
    )
    scratch_tables = []
    while masks:
        scratch_tables.append(pending)
        extended_masks = F.create_map(
            *(
                expr
                for mask in masks
                for expr in (F.lit(mask), _extend_masks(mask, n_blocks))
            )
        )
        pending = pending.withColumn("mask", F.explode(extended_masks[F.col("mask")]))
        if groups:
            pending = store(pending.distinct())
        keyed = pending.withColumn(
            "group", F.expr("xxhash64(mask, fingerprint & mask)")
        )
        oversized = (
            keyed.groupBy("group", "mask").count().filter(F.col("count") > max_group)
        )
        oversized = materialize_lookup(
            oversized, "group", "mask", masks=F.collect_set("mask")
        )
        masks, scratch_tables = oversized.measures["masks"], [
            *scratch_tables,
            pending,
            oversized.table,
        ]
        groups.append(
            (oversized.attach(keyed, "left_anti") if masks else keyed).select(
                "group", "fingerprint"
            )
        )
        pending = oversized.attach(keyed, "left_semi").drop("group")
    return union_by_name(groups), scratch_tables


def _extend_masks(mask: int, n_blocks: int) -> Column:
    unmasked_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    return F.array(
        *(
            F.lit(mask | int(block.sum())).cast("bigint")
            for block in np.array_split(unmasked_bits, n_blocks)
        )
    )
