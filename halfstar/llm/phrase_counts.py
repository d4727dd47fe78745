"""Exact counts of all frequent phrases (word n-grams), using double-array tries of candidates.

1. Phrases are hashed into buckets, whose totals are upper bounds on the phrase counts (Park, Chen and Yu 1995).
2. An n-gram in the texts is a candidate if its bucket is frequent and both of its (n-1)-grams are also
   candidates. By the Apriori property, no frequent phrase is missed.
3. The candidate tries are broadcast and traversed from all positions in a text block at once, one word at a
   time. Each task counts its visits to each state, and the partial counts are summed.

If the buckets or tries are too large to broadcast, each shard is handled by one task, and every block's distinct
phrases are shuffled to their shards, one length at a time. A bitmap of the frequent phrases of one length is used for
Apriori pruning of the next. It takes a few bits per phrase, whereas a trie takes many bytes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from halfstar.llm.batches import (
    group_starts,
    to_list_array,
    release_memory_per_batch,
    iter_text_blocks,
)
from halfstar.llm.double_array import PhraseTrie
from halfstar.llm.frames import materialize_lookup, store, utf8
from halfstar.llm.tokens import tokenize
from halfstar.operators.lookup import Lookup
from halfstar.sources.scratch import discard
from halfstar.sources.tables import union_by_name

UNKNOWN_LANG = "und"

_GAPS = b" \t"
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BLOCK_BYTES = 4 * 2**20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# With this many buckets per ``min_count`` bytes of text, about 1% of buckets are frequent.
_BUCKETS = 5
_RANGE_BITS = 20
_CANDIDATES_PER_TRIE = 500_000
_MIN_BYTES_PER_CANDIDATE = 8
_BITS_PER_FREQUENT_PHRASE = 64
# A text's four-word phrases total about three times its size.
_TEXT_BYTES_PER_SHARD = 2**22
# Sentinel shard id for a task's total word count.
_ALL_WORDS = -1
_COUNTS = pa.schema({"lang": pa.string(), "phrase": pa.binary(), "n": pa.int64()})
_COUNT_COLUMNS = "lang string, phrase binary, n bigint"

# ``PhraseTrie`` fields by language and shard, as plain tuples that workers can deserialize without this library.
_Tries = dict[str, list[tuple[pa.Array, np.ndarray, np.ndarray]]]


def count_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Texts are lowercased (A-Z only), split into segments on line breaks and ``.,;:!?``, then into words on spaces
    and tabs. Phrases may overlap but never span segments. A null language becomes ``und``, and duplicate rows
    count separately.

    Returns ``lang``, ``phrase`` and the count ``n``. Each language with at least one word also gets a row for
    the empty phrase, which holds its total word count.

    ``broadcast_bytes`` limits the size of each broadcast and does not affect the result.
    """
    if min_count < 1 or not 1 <= max_words < 128:
        raise ValueError("min_count must be positive, and max_words between 1 and 127.")
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"),
        utf8("text").alias("data"),
    )
    config = _CountConfig(
        min_count, max_words, texts.agg(F.sum(F.length("data"))).first()[0] or 1
    )
    tries = _build_candidate_tries(texts, config, broadcast_bytes)
    parts = (
        _count_by_length(texts, config, broadcast_bytes)
        if tries is None
        else [_count_with_broadcast_tries(texts, config, tries)]
    )
    phrases = union_by_name(parts).groupBy(
        "lang", F.col("phrase").cast("string").alias("phrase")
    )
    counts = store(phrases.agg(F.sum("n").alias("n")))
    discard(*parts)
    return counts


@dataclass(frozen=True)
class _TokenBlock:
    """Tokenized text in one language. ``codes`` index ``words``; ``reach`` is the max phrase length per position."""

    lang: str
    words: pa.Array
    codes: np.ndarray
    reach: np.ndarray

    @classmethod
    def parse(cls, lang: str, data: bytes, max_words: int) -> _TokenBlock:
        words, codes, starts = tokenize(data.lower(), _GAPS, _PIECE_ENDS)
        is_delimiter = np.isin(np.frombuffer(data, np.uint8)[starts], list(_PIECE_ENDS))
        segment_ends = np.append(np.flatnonzero(is_delimiter), len(codes))
        segment_ends -= np.arange(len(segment_ends))
        max_lengths = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(segment_ends[-1])
        return cls(
            lang,
            words,
            codes[~is_delimiter],
            max_lengths.clip(max=max_words).astype(np.int8),
        )

    def hashes(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length n with the 63-bit hashes of the n-grams starting at every position."""
        seed = xxh3_64_intdigest(self.lang.encode())
        vocab = self.words.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab, itertools.repeat(seed)), np.uint64
        ).take(self.codes)
        hashes = np.zeros_like(word_hashes)
        for offset in range(self.reach.max()):
            hashes[: len(word_hashes) - offset] += word_hashes[offset:]
            hashes *= _MULTIPLIER
            hashes ^= hashes >> 32
            yield offset + 1, (hashes >> 1).view(np.int64)

    def distinct(
        self, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the phrases at ``starts``, returning one start position and the occurrence count for each."""
        keys = self.codes[starts].astype(np.int64)
        for offset in range(1, length):
            if keys.max(initial=0) >= 2**62 // len(self.words):
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self.words) + self.codes[starts + offset]
        order = np.argsort(keys)
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return starts[order[run_starts]], np.diff(run_starts, append=len(keys))

    def spell(self, starts: np.ndarray, length: int) -> pa.Array:
        return pc.binary_join_element_wise(
            *(self.words.take(self.codes[starts + i]) for i in range(length)), b" "
        )


@dataclass(frozen=True)
class _CountConfig:
    """Phrase counting settings passed to tasks. ``n_bytes`` is the total size of the input texts."""

    min_count: int
    max_words: int
    n_bytes: int

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenBlock]:
        """Tokenize batches into single-language blocks, skipping blocks with no words."""
        for batch in release_memory_per_batch(batches):
            langs = batch["lang"].dictionary_encode()
            for code, row_indices in _group_indices_by_value(langs.indices.to_numpy()):
                lang = langs.dictionary[code].as_py()
                texts = batch["data"].take(row_indices)
                for block_slice in iter_text_blocks(texts, _BLOCK_BYTES):
                    block = _TokenBlock.parse(
                        lang, _join_lines(texts[block_slice]), self.max_words
                    )
                    if len(block.codes):
                        yield block

    def frequent(
        self, lang: str, trie: PhraseTrie, counts: np.ndarray
    ) -> pa.RecordBatch:
        states = np.flatnonzero(counts >= self.min_count)
        return _to_counts_batch(lang, trie.spell(states), counts[states])


def _find_frequent_buckets(
    texts: DataFrame, config: _CountConfig, n_ranges: int
) -> np.ndarray:
    """Return a bitmap of the buckets with at least ``min_count`` phrase occurrences."""

    def emit_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in config.blocks(batches):
            hashes = np.concatenate(
                [
                    ngram_hashes[block.reach >= length]
                    for length, ngram_hashes in block.hashes()
                ]
            )
            buckets = np.sort(hashes % (n_ranges << _RANGE_BITS))
            # Occurrences beyond min_count can't change the result, so a hot phrase costs no more than any frequent one.
            is_needed = buckets[config.min_count :] != buckets[: -config.min_count]
            buckets = np.append(
                buckets[: config.min_count], buckets[config.min_count :][is_needed]
            )
            parts = np.split(buckets, group_starts(buckets >> _RANGE_BITS)[1:])
            deltas = [
                _compress(np.diff(part % 2**_RANGE_BITS, prepend=0).astype("<u4"))
                for part in parts
            ]
            yield pa.record_batch(
                {"range": [part[0] >> _RANGE_BITS for part in parts], "steps": deltas}
            )

    def build_bitmap(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2**_RANGE_BITS, np.int64)
        for deltas in _decompress_column(batches, "steps"):
            np.add.at(
                totals, np.cumsum(np.frombuffer(deltas, "<u4"), dtype=np.int64), 1
            )
        yield pa.record_batch(
            {"range": key, "bits": [np.packbits(totals >= config.min_count).tobytes()]}
        )

    bucket_hits = texts.mapInArrow(emit_buckets, "range bigint, steps binary")
    range_bitmaps = store(
        bucket_hits.groupBy("range").applyInArrow(
            build_bitmap, "range bigint, bits binary"
        )
    )
    bitmap = np.zeros((n_ranges, 2**_RANGE_BITS // 8), np.uint8)
    for range_id, bits in range_bitmaps.collect():
        bitmap[range_id] = np.frombuffer(bits, np.uint8)
    discard(range_bitmaps)
    return bitmap.ravel()


def _build_candidate_tries(
    texts: DataFrame, config: _CountConfig, max_bytes: int
) -> _Tries | None:
    """Build each language's candidate tries, or return None if they or the bucket bitmap would exceed ``max_bytes``.

    Phrases are sharded by first word, so a phrase shares a trie with its prefixes and every non-root state accepts.
    """
    n_ranges = math.ceil(_BUCKETS * config.n_bytes / config.min_count / 2**_RANGE_BITS)
    if n_ranges * 2**_RANGE_BITS // 8 > max_bytes:
        return None
    bitmap = _find_frequent_buckets(texts, config, n_ranges)
    n_frequent = int(np.bitwise_count(bitmap).sum())
    if n_frequent * _MIN_BYTES_PER_CANDIDATE > max_bytes:
        return None
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap)
    n_shards = n_frequent // _CANDIDATES_PER_TRIE + 1

    def emit_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases_by_shard: dict[tuple[str, int], list[pa.Array]] = {}
        for block in config.blocks(batches):
            for shard, phrases in _iter_candidates(block, bitmap_bc.value, n_shards):
                _accumulate_phrases(
                    phrases_by_shard.setdefault((block.lang, shard), []), phrases
                )
        for (lang, shard), chunks in phrases_by_shard.items():
            yield pa.record_batch(
                {
                    "lang": [lang],
                    "shard": [shard],
                    "lines": [_compress(_join_lines(_union_distinct(chunks)))],
                }
            )

    def build_trie(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks: list[pa.Array] = []
        for lines in _decompress_column(batches, "lines"):
            _accumulate_phrases(chunks, _split_lines(lines))
        trie = PhraseTrie.build(_union_distinct(chunks))
        arrays = {
            "words": _join_lines(trie.words),
            "base": trie.base.tobytes(),
            "check": trie.check.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([{"lang": key[0], **arrays}])

    candidates = texts.mapInArrow(
        emit_candidates, "lang string, shard bigint, lines binary"
    ).groupBy("lang", "shard")
    trie_lookup = materialize_lookup(
        candidates.applyInArrow(
            build_trie, "lang string, words binary, base binary, check binary"
        )
    )
    tries = _load_tries(trie_lookup) if trie_lookup.n_bytes <= max_bytes else None
    bitmap_bc.destroy()
    discard(trie_lookup.table)
    return tries


def _count_with_broadcast_tries(
    texts: DataFrame, config: _CountConfig, tries: _Tries
) -> DataFrame:
    """Count phrases by broadcasting the tries. Only one count array per task and trie is shuffled."""
    tries_bc = texts.sparkSession.sparkContext.broadcast(tries)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_shard: dict[tuple[str, int], np.ndarray] = {}
        for block in config.blocks(batches):
            counts_by_shard.setdefault((block.lang, _ALL_WORDS), np.zeros(1, "<i8"))[
                0
            ] += len(block.codes)
            for shard, trie in enumerate(
                itertools.starmap(PhraseTrie, tries_bc.value.get(block.lang, ()))
            ):
                states = np.concatenate(
                    [
                        visited
                        for _, visited in trie.walk(
                            block.words, block.codes, block.reach
                        )
                    ]
                )
                counts = np.bincount(states, minlength=len(trie.base))
                counts_by_shard[block.lang, shard] = (
                    counts_by_shard.get((block.lang, shard), 0) + counts
                )
        for (lang, shard), counts in counts_by_shard.items():
            yield pa.record_batch(
                {"lang": [lang], "shard": [shard], "counts": [_compress(counts)]}
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lang, shard = (part.as_py() for part in key)
        counts = sum(
            np.frombuffer(buffer, "<i8")
            for buffer in _decompress_column(batches, "counts")
        )
        if shard == _ALL_WORDS:
            yield _to_counts_batch(lang, [b""], counts)
        else:
            yield config.frequent(
                lang, PhraseTrie(*tries_bc.value[lang][shard]), counts
            )

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, shard bigint, counts binary"
    )
    return partial_counts.groupBy("lang", "shard").applyInArrow(
        merge_counts, _COUNT_COLUMNS
    )


def _count_by_length(
    texts: DataFrame, config: _CountConfig, max_bytes: int
) -> list[DataFrame]:
    """Return materialized counts for each phrase length, stopping at the first length with no frequent phrases."""
    levels = [materialize_lookup(_count_with_shuffle(texts, config, 1, None))]
    while len(levels) < config.max_words and levels[-1].n_rows:
        bitmap_bc = _broadcast_frequent_bitmap(levels[-1], len(levels), max_bytes)
        levels.append(
            materialize_lookup(
                _count_with_shuffle(texts, config, len(levels) + 1, bitmap_bc)
            )
        )
        if bitmap_bc:
            bitmap_bc.destroy()
    return [level.table for level in levels]


def _broadcast_frequent_bitmap(
    level: Lookup, length: int, max_bytes: int
) -> Broadcast | None:
    """Broadcast the bucket bitmap for ``level``, or return None if ``max_bytes`` allows under one bit per phrase."""
    n_ranges = min(
        math.ceil(_BITS_PER_FREQUENT_PHRASE * level.n_rows / 2**_RANGE_BITS),
        8 * max_bytes >> _RANGE_BITS,
    )
    if n_ranges << _RANGE_BITS < level.n_rows:
        return None
    phrases = level.table.selectExpr("lang", "phrase AS data")
    bitmap = _find_frequent_buckets(
        phrases,
        _CountConfig(min_count=1, max_words=length, n_bytes=level.n_bytes),
        n_ranges,
    )
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


def _count_with_shuffle(
    texts: DataFrame, config: _CountConfig, length: int, bitmap_bc: Broadcast | None
) -> DataFrame:
    """Count phrases of one length by hash-partitioning them into shards, pre-aggregating within each block.

    An n-gram is pruned before the shuffle if either of its (n-1)-grams is missing from ``bitmap_bc``.
    """
    n_shards = math.ceil(config.n_bytes / _TEXT_BYTES_PER_SHARD)

    def emit_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in config.blocks(batches):
            is_candidate = block.reach >= length
            for n_words, hashes in itertools.islice(block.hashes(), length):
                if bitmap_bc and n_words == length - 1:
                    may_be_frequent = _is_set(bitmap_bc.value, hashes)
                    is_candidate[:-1] &= may_be_frequent[:-1] & may_be_frequent[1:]
            if not is_candidate.any():
                continue
            starts, weights = block.distinct(np.flatnonzero(is_candidate), length)
            shard_ids = (hashes[starts] >> 31) % n_shards
            order, (shards, sizes) = np.argsort(shard_ids, kind="stable"), np.unique(
                shard_ids, return_counts=True
            )
            lines = pc.binary_join(
                to_list_array(block.spell(starts[order], length), sizes), b"\n"
            )
            weights = to_list_array(weights[order].astype(np.int32), sizes)
            langs = pa.repeat(block.lang, len(shards))
            yield pa.record_batch(
                {"lang": langs, "shard": shards, "lines": lines, "weights": weights}
            )

    def count_shard(shard_table: pa.Table) -> pa.Table:
        lang = shard_table["lang"][0].as_py()
        block = _TokenBlock.parse(
            lang, _join_lines(shard_table["lines"].combine_chunks()), length
        )
        weights = pc.list_flatten(shard_table["weights"]).to_numpy()
        results = [_to_counts_batch(lang, [b""], [weights.sum()])[: length == 1]]
        buckets = dict(block.hashes())[length][::length] % (_BUCKETS * len(weights))
        candidates = (
            np.flatnonzero(np.bincount(buckets, weights)[buckets] >= config.min_count)
            * length
        )
        if len(candidates):
            trie = PhraseTrie.build(
                block.spell(block.distinct(candidates, length)[0], length)
            )
            *_, (starts, states) = trie.walk(
                block.words, block.codes, block.reach * (block.reach == length)
            )
            results.append(
                config.frequent(
                    lang,
                    trie,
                    np.bincount(states, weights[starts // length]).astype(int),
                )
            )
        return pa.Table.from_batches(results)

    partial_counts = texts.mapInArrow(
        emit_phrases, "lang string, shard bigint, lines binary, weights array<int>"
    )
    return partial_counts.groupBy("lang", "shard").applyInArrow(
        count_shard, _COUNT_COLUMNS
    )


def _iter_candidates(
    block: _TokenBlock, frequent_buckets: np.ndarray, n_shards: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield a block's candidate phrases, grouped by length and by the shard of their first word."""
    may_be_frequent = np.ones(len(block.codes), bool)
    for length, hashes in block.hashes():
        if length == 1:
            first_word_hashes = hashes
        starts = np.flatnonzero(may_be_frequent & (block.reach >= length))
        starts = starts[_is_set(frequent_buckets, hashes[starts])]
        is_candidate = np.zeros(len(block.codes) + 1, bool)
        is_candidate[starts] = True
        may_be_frequent = is_candidate[:-1] & is_candidate[1:]
        starts, _ = block.distinct(starts, length)
        for shard, indices in _group_indices_by_value(
            first_word_hashes[starts] % n_shards
        ):
            yield shard, block.spell(starts[indices], length)


def _is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    buckets = hashes % (8 * len(bitmap))
    return bitmap[buckets >> 3] << (buckets & 7) & 128 > 0


def _load_tries(trie_lookup: Lookup) -> _Tries:
    tries: _Tries = {}
    for lang, words, *arrays in trie_lookup.table.collect():
        base, check = (np.frombuffer(array, np.int32) for array in arrays)
        tries.setdefault(lang, []).append((_split_lines(words), base, check))
    return tries


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs. Values must be non-negative integers."""
    order = np.argsort(values, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(values[order], prepend=-1)))[
        1:
    ]:
        yield int(values[indices[0]]), indices


def _accumulate_phrases(chunks: list[pa.Array], phrases: pa.Array) -> None:
    """Append phrases to ``chunks``, deduplicating in place whenever the total size has more than tripled."""
    chunks.append(phrases)
    if sum(map(len, chunks)) > 3 * len(chunks[0]):
        chunks[:] = [_union_distinct(chunks)]


def _union_distinct(chunks: list[pa.Array]) -> pa.Array:
    return pa.chunked_array(chunks).unique()


def _to_counts_batch(
    lang: str, phrases: Sequence[bytes], counts: Sequence[int]
) -> pa.RecordBatch:
    return pa.record_batch([pa.repeat(lang, len(counts)), phrases, counts], _COUNTS)


def _join_lines(texts: pa.Array) -> bytes:
    return pc.binary_join(to_list_array(texts, [len(texts)]), b"\n")[0].as_py()


def _split_lines(data: bytes) -> pa.Array:
    return pc.split_pattern(pa.array([data]), b"\n").flatten()


def _compress(data: bytes | np.ndarray) -> bytes:
    return zstandard.compress(data, 1)


def _decompress_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[bytes]:
    return (
        zstandard.decompress(data.as_py())
        for batch in batches
        for data in batch[column]
    )
