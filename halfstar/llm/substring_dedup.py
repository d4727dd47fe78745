"""Exact substring deduplication using suffix arrays and longest previous factors.

A suffix array over the whole corpus would be many times larger than the corpus. Instead, suffixes are
partitioned by the anchor of their first ``min_bytes`` bytes, which co-locates all suffixes sharing that prefix:

1. Split texts into anchored segments, initially shuffling only their hashes. A segment whose anchor is
   unique cannot match anything.
2. Deduplicate identical segments before shuffling any text, keeping the earliest as the representative.
3. Fetch each anchor's distinct segments, trim them to the ranges that could match, and concatenate in corpus order.
   In their suffix array, a position whose longest previous factor is at least ``min_bytes`` starts a duplicate.
4. Re-segment skewed groups, such as those at the boundary of a very common passage, with longer anchors.
   A full-length anchor has only one distinct segment, so every group is eventually bounded in size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from halfstar.llm.aligned import join_partitionwise
from halfstar.llm.anchors import iter_segments, find_shared_extents
from halfstar.llm.batches import (
    coalesce_batches,
    iter_text_blocks,
    iter_group_aligned_blocks,
)
from halfstar.llm.frames import (
    ROW_KEY,
    nest_input_columns,
    let,
    materialize_lookup,
    row_key,
    store,
    utf8,
)
from halfstar.llm.suffix_array import SuffixArray
from halfstar.operators.lookup import Lookup, total_bytes
from halfstar.sources.scratch import discard
from halfstar.sources.tables import union_by_name

_SPAN_SCHEMA = pa.schema(
    {
        "doc_key": pa.int64(),
        "text_key": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_SIGNATURE_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("origin", pa.int32()),
        ("anchor", pa.int64()),
        ("digest", pa.int64()),
    ]
)
_TRIMMED_AT_ONCE, _SORTED_AT_ONCE = 2000, 100
_SIGNATURES_PER_BATCH = 10_000
_TASK_BYTES = 4 * 2**20
_TASKS_PER_PARTITION = 16
_MAX_UTF8_CHAR_BYTES = 4


class DuplicateSpec(NamedTuple):
    """Matches substrings of length ``min_bytes`` that also occur earlier (anywhere else if not ``keep_first``)."""

    min_bytes: int
    keep_first: bool


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    max_group: int = 2048,
) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also occurs earlier, ordered by ``doc_id`` and offset.

    If ``keep_first`` is false, the first occurrence is removed too. Matching uses the input's UTF-8 bytes.
    Matches may overlap or occur within one text, but never span two. Rows with the same id and text count as one
    document, and texts sharing an id are ordered by hash. All rows are preserved, with four columns added:

    * ``removed_spans``: the maximal removed ranges, as ascending ``start`` and ``end`` byte offsets;
    * ``n_removed``: the number of bytes removed;
    * ``kept_bytes``: the remaining bytes;
    * ``kept_text``: the remaining text, excluding characters split by a span boundary.

    ``max_group`` limits the number of segments per anchor in a suffix array. It does not affect the result.
    """
    marked_df = mark_duplicate_spans(
        docs, {"removed_spans": DuplicateSpec(min_bytes, keep_first)}, max_group
    )
    text = F.col("text")
    spans = F.col("removed_spans")
    byte_columns = {
        "n_removed": total_length(spans),
        "kept_bytes": remove_span_bytes(text, spans),
    }
    return marked_df.withColumns(
        byte_columns | {"kept_text": remove_span_chars(text, spans)}
    )


def mark_duplicate_spans(
    docs: DataFrame, specs: Mapping[str, DuplicateSpec], max_group: int = 2048
) -> DataFrame:
    """Add one column per named spec, containing the maximal duplicate byte ranges in each row's text."""
    span_lookups = [
        _find_spans(docs, spec, max_group, name) for name, spec in specs.items()
    ]
    spans = span_lookups[0]
    for lookup in span_lookups[1:]:
        input_tables = spans.table, lookup.table
        spans = materialize_lookup(
            spans.table.join(lookup.table, list(ROW_KEY), "full"), *ROW_KEY
        )
        discard(*input_tables)
    joined_df = join_partitionwise(spans, nest_input_columns(docs, specs, **row_key()))
    return joined_df.select(
        "doc.*", *(F.coalesce(name, F.array()).alias(name) for name in specs)
    )


def total_length(spans: Column) -> Column:
    """Return the total length of the spans in bytes."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_span_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be in ascending order."""
    return let(
        utf8(text),
        lambda data: _concat_between_spans(data, spans["start"], spans["end"]),
    ).cast("binary")


def remove_span_chars(text: Column, spans: Column) -> Column:
    """Remove every character of ``text`` that overlaps ``spans``, which must be in ascending order."""

    def remove_chars(data: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            positions = (
                offset + step * distance for distance in range(_MAX_UTF8_CHAR_BYTES)
            )
            candidates = (
                (pos, F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"))
                for pos in positions
            )
            return F.coalesce(
                *(F.when(~is_continuation, pos) for pos, is_continuation in candidates),
                offset,
            )

        starts = F.transform(spans["start"], lambda offset: align_offset(offset, -1))
        return _concat_between_spans(
            data,
            starts,
            F.transform(spans["end"], lambda offset: align_offset(offset, 1)),
        )

    return let(utf8(text), remove_chars)


def _concat_between_spans(data: Column, starts: Column, ends: Column) -> Column:
    gap_starts = F.array_prepend(ends, 0)
    gap_ends = F.array_append(starts, F.length(data))
    return F.array_join(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda lo, hi: F.substring(data, lo + 1, hi - lo).cast("string"),
        ),
        "",
    )


def _find_spans(
    docs: DataFrame, spec: DuplicateSpec, max_group: int, name: str
) -> Lookup:
    """Return a lookup with each document's duplicate spans in column ``name``, omitting documents with none."""
    min_bytes, keep_first = spec
    if min_bytes < 1 or max_group < 1:
        raise ValueError("min_bytes and max_group must be positive.")
    texts_df = docs.select("doc_id", "text").withColumns(row_key())
    passages_df = texts_df.select(
        *ROW_KEY, F.lit(0).alias("origin"), utf8("text").alias("data")
    )
    span_dfs, scratch_tables = [], []
    for anchor_bytes in sorted(
        {-(-min_bytes // 3), min_bytes - min_bytes // 16, min_bytes}
    ):
        search = _DuplicateSearch(min_bytes, anchor_bytes, keep_first)
        duplicates_df, segments_df = _deduplicate_segments(passages_df, search)
        fetched = _fetch_segment_data(segments_df, passages_df, max_group)
        span_dfs += [duplicates_df, _match_suffixes(fetched, search)]
        scratch_tables += [duplicates_df, segments_df, fetched.table]
        if not fetched.measures["n_crowded"]:
            break
        passages_df = fetched.table.where("is_crowded").select(
            *ROW_KEY, F.col("start").alias("origin"), "data"
        )
    spans = materialize_lookup(_merge_spans(union_by_name(span_dfs), name), *ROW_KEY)
    discard(*scratch_tables)
    return spans


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side logic for one pass. A passage is the ``data`` starting at offset ``origin`` of a document."""

    min_bytes: int
    anchor_bytes: int
    keep_first: bool

    def mark(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the signature (location and hashes) of each segment in the passages."""
        blocks = (
            batch[block]
            for batch in batches
            for block in iter_text_blocks(batch["data"])
        )
        return coalesce_batches(
            (batch for passages in blocks for batch in self._marks(passages)),
            _SIGNATURES_PER_BATCH,
        )

    def _marks(self, passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield signatures. Nearby duplicates within a passage, common in periodic text, become null-hash spans."""
        data, text_ends = _concat_texts(passages["data"])
        doc_keys, text_keys, origins = (
            passages[name].to_numpy() for name in (*ROW_KEY, "origin")
        )
        shifts = origins - np.append(0, text_ends[:-1])

        def build_batch(
            rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, *hashes: np.ndarray
        ) -> pa.RecordBatch:
            locations = (
                doc_keys[rows],
                text_keys[rows],
                starts + shifts[rows],
                ends + shifts[rows],
                origins[rows],
            )
            return pa.record_batch(
                [*locations, *(hashes or [pa.nulls(len(rows), pa.int64())] * 2)],
                _SIGNATURE_SCHEMA,
            )

        for rows, starts, ends, anchor_pos in iter_segments(
            data, text_ends, self.min_bytes, self.anchor_bytes
        ):
            anchors, digests = _hash_slices(
                data, anchor_pos, anchor_pos + self.anchor_bytes
            ), _hash_slices(data, starts, ends)
            order = np.argsort(digests, kind="stable")
            is_duplicate = ~np.diff(np.stack([rows, anchors, digests])[:, order]).any(
                axis=0
            )
            sources, duplicates = order[:-1][is_duplicate], order[1:][is_duplicate]
            yield build_batch(
                *(
                    np.delete(column, duplicates)
                    for column in (rows, starts, ends, anchors, digests)
                )
            )
            if len(duplicates):
                removed = (
                    np.sort(duplicates)
                    if self.keep_first
                    else np.union1d(sources, duplicates)
                )
                is_disjoint = starts[removed[1:]] >= ends[removed[:-1]]
                first_idx = removed[np.append(True, is_disjoint)]
                last_idx = removed[np.append(is_disjoint, True)]
                yield build_batch(rows[first_idx], starts[first_idx], ends[last_idx])

    def _trim(self, segments: pa.Table) -> pa.RecordBatch:
        """Trim segments to the ranges where a window could match. Expects complete anchor groups."""
        (data, ends), anchors = (
            _concat_texts(segments["data"]),
            segments["anchor"].to_numpy(),
        )
        extent_starts, extent_ends = find_shared_extents(
            data, ends, anchors, self.min_bytes, self.anchor_bytes
        )
        can_match = extent_ends - extent_starts >= self.min_bytes
        columns = {
            name: segments[name].to_numpy()[can_match] for name in ("anchor", *ROW_KEY)
        }
        starts = segments["start"].to_numpy() + extent_starts - np.append(0, ends[:-1])
        trimmed_data = pa.array(
            _iter_slices(data, extent_starts[can_match], extent_ends[can_match]),
            pa.binary(),
        )
        return pa.record_batch(
            columns | {"start": starts[can_match], "data": trimmed_data}
        )

    def match(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans from segments sorted by anchor and then by corpus order."""
        trimmed = map(
            self._trim, iter_group_aligned_blocks(batches, "anchor", _TRIMMED_AT_ONCE)
        )
        for block in iter_group_aligned_blocks(trimmed, "anchor", _SORTED_AT_ONCE):
            texts = block["data"].to_pylist()
            suffix_array = SuffixArray(texts, self.min_bytes)
            is_window_start = np.zeros(len(suffix_array.order), bool)
            for start, text in zip(suffix_array.starts, texts):
                is_window_start[start : start + len(text) - self.min_bytes + 1] = True
            positions, sources, lengths = suffix_array.previous_factors(is_window_start)

            is_removed = np.zeros_like(is_window_start)
            is_removed[positions[lengths.max(axis=0) >= self.min_bytes]] = True
            if not self.keep_first:
                # A window's first occurrence is always one of the two sources of its second occurrence.
                is_removed[sources[lengths >= self.min_bytes]] = True
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
            )
            segment_idx = np.searchsorted(suffix_array.starts, run_starts, "right") - 1
            shift = (
                block["start"].to_numpy()[segment_idx]
                - suffix_array.starts[segment_idx]
            )
            keys = [block[name].to_numpy()[segment_idx] for name in ROW_KEY]
            yield pa.record_batch(
                [*keys, run_starts + shift, run_ends + shift + self.min_bytes - 1],
                _SPAN_SCHEMA,
            )


def _concat_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Concatenate texts without separators, returning the bytes and each text's end offset."""
    return b"".join(texts.to_pylist()), np.cumsum(
        pc.binary_length(texts).to_numpy(), dtype=np.int64
    )


def _iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, _iter_slices(data, starts, ends)), np.uint64, len(starts)
    ).view(np.int64)


def _deduplicate_segments(
    passages_df: DataFrame, search: _DuplicateSearch
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of whole-segment duplicates to remove, and the distinct segments that share an anchor."""
    signatures_df = store(
        passages_df.mapInArrow(search.mark, from_arrow_schema(_SIGNATURE_SCHEMA))
    )
    anchored_df = signatures_df.where("anchor IS NOT NULL")
    shared_anchors = materialize_lookup(
        anchored_df.groupBy("anchor").count().where("count > 1").drop("count"), "anchor"
    )
    candidates_df = store(shared_anchors.attach(anchored_df, "left_semi"))

    location = F.struct(*_SPAN_SCHEMA.names, "origin")
    variants = candidates_df.groupBy("anchor", "digest")
    variants = store(
        variants.agg(
            F.min(location).alias("first"),
            (F.min(location) < F.max(location)).alias("is_copied"),
        )
    )
    duplicated = variants.where("is_copied").select(
        "anchor", "digest", F.xxhash64("first").alias("first_hash")
    )
    duplicated = materialize_lookup(duplicated, "anchor", "digest")
    is_later = F.xxhash64(location) != F.col("first_hash")
    duplicates_df = duplicated.attach(candidates_df, "inner").where(
        is_later if search.keep_first else "true"
    )
    duplicates_df = store(
        union_by_name(
            df.select(*_SPAN_SCHEMA.names)
            for df in (duplicates_df, signatures_df.where("anchor IS NULL"))
        )
    )

    group_sizes = materialize_lookup(
        variants.groupBy("anchor")
        .agg(F.count("*").alias("n_rivals"))
        .where("n_rivals > 1"),
        "anchor",
    )
    segments_df = store(
        group_sizes.attach(variants, "inner").select("anchor", "n_rivals", "first.*")
    )
    discard(
        signatures_df,
        shared_anchors.table,
        candidates_df,
        variants,
        duplicated.table,
        group_sizes.table,
    )
    return duplicates_df, segments_df


def _match_suffixes(fetched: Lookup, search: _DuplicateSearch) -> DataFrame:
    """Return the spans to remove where distinct segments with the same anchor share a window.

    Suffix sorting costs far more than the input size suggests, so the partition count is set explicitly.
    """
    spark = fetched.table.sparkSession
    ready_df = fetched.table.where("NOT is_crowded").drop("is_crowded")
    max_tasks = _TASKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(
        min(fetched.measures["ready_bytes"] // _TASK_BYTES, max_tasks),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = ready_df.repartition(n_tasks, "anchor").sortWithinPartitions(
        "anchor", *ROW_KEY, "start"
    )
    return sorted_df.mapInArrow(search.match, from_arrow_schema(_SPAN_SCHEMA))


def _fetch_segment_data(
    segments_df: DataFrame, passages_df: DataFrame, max_group: int
) -> Lookup:
    """Return each segment's ``data`` once, shuffling to deduplicate only if duplicate input rows require it."""
    request_col = F.struct(
        "anchor", "start", "end", (F.col("n_rivals") > max_group).alias("is_crowded")
    )
    requests = segments_df.groupBy(*ROW_KEY, "origin").agg(
        F.collect_list(request_col).alias("requests")
    )
    requests = materialize_lookup(
        requests,
        *ROW_KEY,
        "origin",
        n_segments=F.expr("coalesce(sum(size(requests)), 0)"),
    )
    joined_df = join_partitionwise(requests, passages_df, "inner")

    def attach_data(data: Column, req: Column) -> Column:
        return req.withField(
            "data",
            F.substring(
                data, req["start"] - F.col("origin") + 1, req["end"] - req["start"]
            ),
        )

    def materialize_with_metrics(df: DataFrame) -> Lookup:
        return materialize_lookup(
            df,
            n_crowded=F.count_if("is_crowded"),
            ready_bytes=total_bytes(df, "NOT is_crowded"),
        )

    segment_data = let(
        F.col("data"),
        lambda data: F.transform("requests", lambda req: attach_data(data, req)),
    )
    fetched = materialize_with_metrics(
        joined_df.select(*ROW_KEY, F.inline(segment_data)).drop("end")
    )
    if fetched.n_rows > requests.measures["n_segments"]:
        raw_df = fetched.table
        fetched = materialize_with_metrics(fetched.table.distinct())
        discard(raw_df)
    discard(requests.table)
    return fetched


def _merge_spans(spans_df: DataFrame, name: str) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.distinct().withColumn(
        "is_apart", F.col("start") > prev_max_end
    )
    runs = flagged_df.withColumn(
        "run", F.count_if("is_apart").over(doc_window)
    ).groupBy(*ROW_KEY, "run")
    runs = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy(*ROW_KEY).agg(F.sort_array(F.collect_list("span")).alias(name))
