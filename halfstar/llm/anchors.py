"""Split texts into overlapping segments so that identical windows fall in segments with the same anchor.

A window's anchor is its fixed-length substring with the lowest hash (a minimizer, Roberts et al. 2004),
so it depends only on the window's bytes. Adjacent windows usually share an anchor, and each run of
such windows forms one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from halfstar.llm.batches import group_starts

_HASH_MULTIPLIER = 0x9E3779B1
_WINDOWS_AT_ONCE = 2**16


def iter_segments(
    data: bytes, ends: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of segments for concatenated texts with end offsets ``ends``.

    Each array has four rows: the segment's text index, and its start, end and anchor offsets in ``data``.
    Every window of a text is in exactly one segment, and segmentation is independent of the text's offset.
    """
    offset = 0
    n_windows = len(data) - window_bytes + 1
    text_boundaries = np.union1d(ends, ends - window_bytes + 1)
    while offset < n_windows:
        minimizers = _minimizers(
            data[offset : offset + _WINDOWS_AT_ONCE + 2 * window_bytes],
            window_bytes,
            anchor_bytes,
        )
        # The segment after the last boundary may be incomplete, so defer it to the next iteration.
        first, last = np.searchsorted(
            text_boundaries, [offset, offset + len(minimizers) + 1]
        )
        boundaries = np.union1d(
            offset + group_starts(minimizers), text_boundaries[first:last]
        )
        starts = boundaries[:-1]
        stops = boundaries[1:] + window_bytes - 1
        text_indices = np.searchsorted(ends, starts, "right")
        segments = np.stack(
            [text_indices, starts, stops, offset + minimizers[starts - offset] % 2**31]
        )[:, stops <= ends[text_indices]]
        if segments.size:
            yield segments
        offset = int(boundaries[-1])


def find_shared_extents(
    data: bytes,
    ends: np.ndarray,
    groups: np.ndarray,
    window_bytes: int,
    anchor_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """For each concatenated segment, return the byte range that may share a window with another in its group.

    Identical windows have their anchor at the same offset, so a shared window extends to either side of the
    anchor only as far as its segment matches some other segment.
    """
    _, starts, _, anchors = np.concatenate(
        list(iter_segments(data, ends, window_bytes, anchor_bytes)), axis=1
    )
    width = window_bytes - anchor_bytes + 1
    preceding_bytes = sliding_window_view(
        np.pad(np.frombuffer(data, np.uint8), width), width
    )
    left_lcp = _longest_common_prefix_lengths(preceding_bytes[anchors, ::-1], groups)
    right_lcp = _longest_common_prefix_lengths(
        preceding_bytes[anchors + anchor_bytes + width], groups
    )
    return np.maximum(starts, anchors - left_lcp), np.minimum(
        ends, anchors + anchor_bytes + right_lcp
    )


def _longest_common_prefix_lengths(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with another row of its group, capped at width - 1."""
    order = np.lexsort(
        (np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), groups)
    )
    rows, groups = rows[order], groups[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    adjacent_lcp = mismatches.argmax(axis=1) * (groups[1:] == groups[:-1])
    max_lcp = np.empty_like(order)
    max_lcp[order] = np.maximum(np.append(adjacent_lcp, 0), np.append(0, adjacent_lcp))
    return max_lcp


def _minimizers(data: bytes, window_bytes: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's minimizer, packed with its hash in the high bits and its offset in the low 31 bits."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    for step in _doubling_steps(anchor_bytes):
        hashes = hashes[:-step] * pow(_HASH_MULTIPLIER, step, 2**32) + hashes[step:]
    minimizers = (hashes * _HASH_MULTIPLIER).astype(np.int64)
    buffer = np.arange(len(hashes))
    minimizers <<= 31
    minimizers |= buffer
    for step in _doubling_steps(window_bytes - anchor_bytes + 1):
        minimizers, buffer = (
            np.minimum(
                minimizers[:-step],
                minimizers[step:],
                out=buffer[: len(minimizers) - step],
            ),
            minimizers,
        )
    return minimizers


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``length`` by repeated doubling. The last may be shorter."""
    span = 1
    while span < length:
        step = min(span, length - span)
        yield step
        span += step
