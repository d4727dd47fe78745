"""Document fingerprinting with content-defined chunking (Xia et al. 2016, "FastCDC").

A chunk boundary is placed wherever the rolling gear hash has enough leading zeros. Boundaries depend on
the content, so an insertion changes the surrounding chunks and leaves later ones unchanged.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from halfstar.llm.batches import BLOCK_BYTES, map_texts

# Also the rolling window size: a byte is shifted out of the hash after this many more bytes.
_HASH_BITS = 16
_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_LENGTH_MASK = 2**12 - 1
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of ``min_bytes`` to ``max_bytes``; only the last chunk can be shorter.

    A boundary requires ``normalisation`` extra zero bits up to ``normal_bytes`` and that many fewer
    after it, which biases chunk lengths towards that size.
    """

    min_bytes: int = 16
    normal_bytes: int = 64
    max_bytes: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if (
            not _HASH_BITS
            <= self.min_bytes
            <= self.normal_bytes
            <= self.max_bytes
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must ascend, between {_HASH_BITS} and {_LENGTH_MASK} bytes."
            )

    def chunk_ends(self, text: Column | str) -> Column:
        """Return the end byte offset of each chunk. Null or empty text has no chunks."""

        def find_boundaries(texts: pa.Array) -> pa.Array:
            return pa.array(
                [list(self._ends(data)) for data in texts.to_pylist()],
                pa.list_(pa.int32()),
            )

        return map_texts(find_boundaries, "array<int>", text)

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's sorted, distinct chunk hashes, each with the chunk length packed into its low 12 bits.

        The result is independent of other rows, and is empty for null or empty text.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._digests, texts.to_pylist()), pa.list_(pa.int64()))

        return map_texts(compute_fingerprints, "array<bigint>", text)

    def compare(self, docs: DataFrame, *other_columns: str) -> DataFrame:
        """Add a ``fingerprint`` of ``text`` and compare it with other text columns.

        Each of ``other_columns`` adds ``<name>_fingerprint`` and ``near_<name>``, the ``containment`` of ``text``
        in that column. Rows are processed independently, so null and duplicate ids have no effect.
        """
        source_columns = {
            "fingerprint": "text",
            **{f"{name}_fingerprint": name for name in other_columns},
        }
        fingerprinted = docs.withColumns(
            {name: self.fingerprint(text) for name, text in source_columns.items()}
        )
        scores = {
            f"near_{name}": containment("fingerprint", f"{name}_fingerprint")
            for name in other_columns
        }
        return fingerprinted.withColumns(scores)

    def _digests(self, data: bytes) -> list[int]:
        chunks = itertools.pairwise([0, *self._ends(data)])
        return sorted(
            {
                xxh3_64_intdigest(data[start:end]) & _DIGEST_MASK | end - start
                for start, end in chunks
            }
        )

    def _ends(self, data: bytes) -> Iterator[int]:
        min_size = self.min_bytes
        normal_size = self.normal_bytes
        max_size = self.max_bytes
        base_threshold = 2 ** (_HASH_BITS - round(math.log2(normal_size)))
        block_start = 0
        while block_start < len(data):
            hashes = gear_hashes(
                data[block_start : block_start + BLOCK_BYTES + max_size]
            )
            strict_matches = (hashes < base_threshold >> self.normalisation).tobytes()
            loose_matches = (hashes < base_threshold << self.normalisation).tobytes()
            offset = 0
            block_size = min(len(hashes), BLOCK_BYTES)
            while offset < block_size:
                offset = (
                    strict_matches.find(1, offset + min_size - 1, offset + normal_size)
                    + 1
                    or loose_matches.find(1, offset + normal_size, offset + max_size)
                    + 1
                    or min(offset + max_size, len(hashes))
                )
                yield block_start + offset
            block_start += offset


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling ``hash = 2 * hash + gear[byte]`` at every byte, vectorized by doubling the window size."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    return hashes


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the byte-weighted fraction of the ``query`` fingerprint's chunks found in ``reference``, from 0 to 1.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    ratio = F.try_divide(_n_bytes(F.array_intersect(query, reference)), _n_bytes(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def _n_bytes(fingerprint: Column | str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        fingerprint, zero, lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK)
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with 16 lowercase hex digits per chunk."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
        )
    )
