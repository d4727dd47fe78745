"""Vectorized tokenization into dictionary-encoded tokens, without allocating a Python object per token."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_GAP, _LETTER, _MARK = range(3)


class Tokens(NamedTuple):
    """A vocabulary (``spellings``), with each token's vocabulary index and starting byte offset."""

    spellings: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def tokenize(data: bytes, delimiters: bytes, punctuation: bytes) -> Tokens:
    """Split ``data`` on ``delimiters`` and ``punctuation``, keeping each punctuation byte as its own token."""
    class_table = bytes(
        _GAP if byte in delimiters else _MARK if byte in punctuation else _LETTER
        for byte in range(256)
    )
    byte_classes = np.frombuffer(
        b"".join([bytes([_GAP]), data.translate(class_table), bytes([_GAP])]), np.uint8
    )
    is_boundary = (byte_classes[:-1] & byte_classes[1:]) != _LETTER
    starts, ends = (
        np.flatnonzero(is_boundary & (side != _GAP))
        for side in (byte_classes[1:], byte_classes[:-1])
    )
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
        pa.py_buffer(data.translate(None, delimiters)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return Tokens(
        encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), starts
    )
