"""Bloom filter join for lookups too large to broadcast, which avoids shuffling most unmatched rows.

The lookup's join keys are inserted into a blocked Bloom filter (Putze et al. 2007): a table of 64-bit words,
where each key sets a few bits in a single word. The filter is sized to fit within the broadcast limit.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import materialize_lookup
from halfstar.operators.lookup import Lookup

_BITS_PER_KEY = 3
_BYTES_PER_WORD = 24
# The false positive rate is under 1% at 4 keys per word. At 30 it is nearly 50%, and prefiltering no longer pays off.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 30


def join_with_bloom_filter(
    lookup: Lookup, df: DataFrame, how: str = "left", probe: DataFrame | None = None
) -> DataFrame:
    """Return the same rows as a left or inner ``lookup.attach``, shuffling only those that may match."""
    n_words = min(
        lookup.n_rows // _KEYS_PER_WORD + 1, lookup.broadcast_bytes // _BYTES_PER_WORD
    )
    if lookup.is_small or lookup.n_rows >= _MAX_KEYS_PER_WORD * n_words:
        return lookup.attach(df, how, probe)

    key_hash = F.xxhash64(*lookup.keys)
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(n_words)
    ).alias("_word")
    mask = _bloom_mask(key_hash)
    bloom_filter = materialize_lookup(
        lookup.table.groupBy(word_index).agg(F.bit_or(mask).alias("_bits")), "_word"
    )
    with_filter_bits = bloom_filter.attach(df.select("*", word_index))
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = lookup.attach(
        with_filter_bits.filter(may_match).drop("_word", "_bits"), how, probe
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        with_filter_bits.filter(~may_match).drop("_word", "_bits"),
        allowMissingColumns=True,
    )


def _bloom_mask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return functools.reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
