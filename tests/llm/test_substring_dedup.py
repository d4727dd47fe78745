import hashlib
import os
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.anchors import iter_segments, find_shared_extents
from halfstar.llm.queries import repeated_passage_report
from halfstar.llm.substring_dedup import dedup_substrings
from halfstar.llm.suffix_array import SuffixArray
from tests.checking import rows_of
from tests.llm import corpus

REPETITIVE_BYTES = st.text("ab\x00", max_size=60).map(str.encode)


def brute_force_removal_masks(rows, min_bytes, keep_first):
    """Return a mask of the bytes to remove from each document, computed by indexing every window."""
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    masks = {doc_id: np.zeros(len(data), bool) for doc_id, data in texts.items()}
    occurrences_by_window = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (doc_id is not None, doc_id)):
        for start in range(len(texts[doc_id]) - min_bytes + 1):
            occurrences_by_window[texts[doc_id][start : start + min_bytes]].append(
                (doc_id, start)
            )
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            masks[doc_id][start : start + min_bytes] = True
    return masks


def keep_intact_characters(text, is_removed):
    """Return the text without any character that has at least one byte removed."""
    ends = np.cumsum([0, *(len(character.encode()) for character in text)])
    return "".join(
        character
        for character, start, end in zip(text, ends, ends[1:])
        if not is_removed[start:end].any()
    )


def get_segment_offsets(texts, window_bytes, anchor_bytes):
    """Return each text's segments as [start, end, anchor] offsets relative to that text."""
    offsets = np.cumsum([0, *map(len, texts)])
    segments_by_text = [[] for _ in texts]
    for batch in iter_segments(
        b"".join(texts), offsets[1:], window_bytes, anchor_bytes
    ):
        for text_index, *positions in batch.T.tolist():
            segments_by_text[text_index].append(
                [position - offsets[text_index] for position in positions]
            )
    return segments_by_text


def assert_equals_brute_force(spark, rows, min_bytes, keep_first, **options):
    docs = corpus.documents(spark, rows, "n_removed", "Kept_Bytes", "start", "origin")
    actual = corpus.collect_and_check_columns(
        dedup_substrings(docs, min_bytes, keep_first, **options)
    )
    expected = brute_force_removal_masks(rows, min_bytes, keep_first)
    assert len(actual) == len(rows)
    for row in actual:
        is_removed = expected[row["doc_id"]]
        data = np.frombuffer((row["text"] or "").encode(), np.uint8)
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        assert [
            offset for span in row["removed_spans"] for offset in span.values()
        ] == boundaries
        assert (row["n_removed"], row["kept_bytes"]) == (
            is_removed.sum(),
            data[~is_removed].tobytes(),
        )
        assert row["kept_text"] == keep_intact_characters(row["text"] or "", is_removed)


@settings(database=None, deadline=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4))
def test_previous_factors_are_the_longest_earlier_matches(texts):
    suffix_array = SuffixArray(texts)
    suffixes = [
        (text[start:], i)
        for i, text in enumerate(texts)
        for start in range(len(text) + 1)
    ]
    assert suffix_array.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )

    positions, sources, lengths = suffix_array.previous_factors(
        np.ones(len(suffixes), bool)
    )
    assert (sources < positions).all()
    for position, length in zip(positions, lengths.max(axis=0)):
        matches = (
            os.path.commonprefix([suffixes[position][0], earlier])
            for earlier, _ in suffixes[:position]
        )
        assert length == max(map(len, matches), default=0)


@settings(database=None, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES.map(lambda text: text * 9), min_size=1, max_size=4),
    st.integers(1, 60),
)
def test_depth_limited_sort_preserves_factors_up_to_depth(texts, depth):
    def get_clipped_factors(suffix_array):
        positions, _, lengths = suffix_array.previous_factors(
            np.ones(len(suffix_array.order), bool)
        )
        return sorted(zip(positions, lengths.max(axis=0).clip(max=depth)))

    assert get_clipped_factors(SuffixArray(texts, depth)) == get_clipped_factors(
        SuffixArray(texts)
    )


@settings(database=None, deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 9), st.integers(0, 8))
def test_each_window_has_one_segment_and_a_content_defined_anchor(
    data, anchor_bytes, extra_bytes
):
    window_bytes = anchor_bytes + extra_bytes
    starts = []
    anchors = defaultdict(set)
    for start, end, anchor in get_segment_offsets([data], window_bytes, anchor_bytes)[
        0
    ]:
        for window_start in range(start, end - window_bytes + 1):
            starts.append(window_start)
            anchors[data[window_start : window_start + window_bytes]].add(
                anchor - window_start
            )
    assert starts == list(range(len(data) - window_bytes + 1))
    assert all(
        len(offsets) == 1 and 0 <= min(offsets) <= extra_bytes
        for offsets in anchors.values()
    )


@settings(database=None, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=6),
    st.integers(1, 9),
    st.integers(0, 8),
    st.integers(1, 30),
)
def test_segmentation_is_independent_of_adjacent_texts_and_batch_size(
    texts, anchor_bytes, extra_bytes, batch_size
):
    sizes = anchor_bytes + extra_bytes, anchor_bytes
    expected = [get_segment_offsets([text], *sizes)[0] for text in texts]
    with mock.patch("halfstar.llm.anchors._WINDOWS_AT_ONCE", batch_size):
        assert get_segment_offsets(texts, *sizes) == expected


@settings(database=None, deadline=None)
@given(st.lists(REPETITIVE_BYTES, max_size=6), st.integers(1, 4), st.integers(0, 6))
def test_trimming_keeps_repeated_windows_and_reduces_unique_segment_to_anchor(
    texts, anchor_bytes, extra_bytes
):
    texts, size = [*texts, b"0123456789"], anchor_bytes + extra_bytes
    segments = [
        (text, *span)
        for text, spans in zip(texts, get_segment_offsets(texts, size, anchor_bytes))
        for span in spans
    ]
    parts = [text[start:end] for text, start, end, _ in segments]
    groups = np.array(
        [
            int.from_bytes(text[anchor : anchor + anchor_bytes], "big")
            for text, _, _, anchor in segments
        ]
    )
    data = b"".join(parts)
    ends = np.cumsum([len(part) for part in parts])
    counts = Counter(
        part[start : start + size]
        for part in parts
        for start in range(len(part) - size + 1)
    )

    begins, stops = find_shared_extents(data, ends, groups, size, anchor_bytes)
    for part, end, begin, stop in zip(parts, ends, begins, stops):
        repeated = (
            start
            for start in range(end - len(part), end - size + 1)
            if counts[data[start : start + size]] > 1
        )
        assert end - len(part) <= begin <= stop <= end and all(
            begin <= start <= stop - size for start in repeated
        )
    assert stops[-1] - begins[-1] == anchor_bytes


def test_duplicate_rows_with_shared_passage_do_not_match_themselves(spark):
    passage = corpus.generate_text(90, 0)
    first, second = (
        f"{corpus.generate_text(80, seed)} {passage} {corpus.generate_text(80, seed + 10)}"
        for seed in (1, 2)
    )
    assert_equals_brute_force(
        spark, [(1, first)] * 4 + [(2, second)] * 2, 200, keep_first=True
    )


def test_keeps_first_occurrence_and_removes_later_duplicates(spark):
    at_threshold = "".join(f"{i:03d}," for i in range(100))
    below_threshold = "".join(map(str, range(100, 233)))
    rows = corpus.make_edge_case_rows()
    rows += [
        (1, f"a{at_threshold}b{below_threshold}c"),
        (2, f"d{at_threshold}e{below_threshold}f"),
        (3, at_threshold[:200]),
        (4, at_threshold[200:]),
    ]
    rows += [
        (None, corpus.generate_text(150, 1002)),
        (5, corpus.generate_text(30_000, 1001)[100_000:]),
    ]
    rows += [(6, corpus.generate_text(200, 6))] * 2
    assert_equals_brute_force(spark, rows, 400, keep_first=True)


@pytest.mark.usefixtures("shuffled")
@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_oversized_anchor_groups_does_not_change_results(spark, keep_first):
    rng = np.random.default_rng(0)
    blocks = [
        "".join(rng.choice(list("abé"), length)) for length in (3, 7, 12, 20, 31, 45)
    ]
    rows = [(i, "".join(rng.choice(blocks, 6))) for i in range(40)]
    rows += [
        (100 + i, f"{i}{corpus.generate_text(12, 0)}{i}{'xy' * i}") for i in range(30)
    ]
    assert_equals_brute_force(spark, rows, 48, keep_first, max_group=2)


def test_kept_text_drops_partial_utf8_characters(spark):
    result_df = dedup_substrings(
        corpus.documents(spark, [(1, "é-shared-é"), (2, "x©-shared-èy")]), min_bytes=8
    )
    assert result_df.filter("doc_id = 2").select("kept_bytes", "kept_text").first() == (
        b"x\xc2\xa8y",
        "xy",
    )


def test_report_counts_all_long_duplicates_and_removes_only_later_occurrences(
    spark, awkward_corpus
):
    rows, expected = corpus.make_edge_case_rows(), []
    duplicate_masks = brute_force_removal_masks(rows, 400, keep_first=False)
    removal_masks = brute_force_removal_masks(rows, 200, keep_first=True)
    for doc_id, text, _ in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        is_duplicate = duplicate_masks[doc_id]
        is_removed = removal_masks[doc_id]
        n_spans = (np.diff(is_duplicate, prepend=False) & is_duplicate).sum()
        metrics = (
            len(data),
            is_duplicate.sum(),
            n_spans,
            hashlib.sha256(data[~is_duplicate]).hexdigest(),
        )
        expected.append(
            (
                doc_id,
                *metrics,
                is_removed.sum(),
                keep_intact_characters(text or "", is_removed),
            )
        )
    assert rows_of(repeated_passage_report(spark, awkward_corpus)) == expected
