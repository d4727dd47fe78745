"""Byte-level byte-pair encoding (BPE) and decoding, implemented as DuckDB queries inside each Spark task.

Each byte of a word starts as a row holding its position, its token and the next token. A recursive query
joins these rows to the merge table and merges each word's leftmost lowest-ranked pair until no mergeable
pair remains. Long words are run through the same query in windows. Token ids match those produced by
tiktoken without special tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import to_list_array, map_texts, iter_text_blocks
from halfstar.llm.frames import with_struct_fields
from halfstar.llm.long_words import PIECE_BYTES, tokenize_in_windows
from halfstar.llm.vocabulary import (
    WORD_BLOCK_BYTES,
    WordCache,
    encode_by_word,
    newer_characters,
)

# Pre-tokenization regex used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_QUERY_ROWS = 2**18
_WORD_LISTS = pa.list_(pa.string())

_CONTRACT_PAIRS = """
WITH RECURSIVE symbols(word, pos, token, successor, is_final) AS (
    SELECT word, pos, token, successor, false FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN pos > site THEN pos - 1 ELSE pos END,
           CASE WHEN pos = site + 1 THEN merged ELSE token END,
           CASE WHEN pos = site - 1 THEN merged ELSE successor END,
           site IS NULL
    FROM symbols
    LEFT JOIN (
        SELECT word,
               (min((merged::BIGINT << 32) | pos) >> 32)::INT AS merged,
               (min((merged::BIGINT << 32) | pos) & 2147483647)::INT AS site
        FROM symbols JOIN merges USING (token, successor)
        WHERE NOT is_final
        GROUP BY word
    ) USING (word)
    WHERE NOT is_final AND pos IS DISTINCT FROM site
)
SELECT word, pos, token FROM symbols WHERE is_final
"""

_SPELL_TOKENS = """
SELECT line, unhex(string_agg(spelling, '' ORDER BY pos)), count(*)
FROM tokens JOIN spellings USING (token)
GROUP BY line
"""


@dataclass(frozen=True)
class BytePairCodec:
    """BPE tokenizer: a vocabulary (``bytes``, ``token``) and every token pair that forms a ``merged`` token."""

    vocabulary: pa.Table
    merges: pa.Table
    pattern: str
    newer: str

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a ``.tiktoken`` file. Each line holds a Base64-encoded token and its rank, which is also its id."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Build a codec from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        vocabulary = pa.table(
            {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
        )
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return cls(
            vocabulary,
            pa.table(list(columns), ["token", "successor", "merged"]),
            pattern,
            newer_characters(),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text to token ids, independently of other rows. Null or empty text gives an empty array."""
        return map_texts(
            _BytePairEncoder(self).encode,
            "array<int>",
            text,
            block_bytes=WORD_BLOCK_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; a null or unknown id raises an error."""
        encoder = _BytePairEncoder(self)

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return encoder.decode(id_lists)

        return decode(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add each text's token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""
        encoder = _BytePairEncoder(self)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, encoder.decode(ids)], ["ids", "decoded"]
            )

        result = map_texts(
            encode_and_decode,
            "ids array<int>, decoded binary",
            "text",
            block_bytes=WORD_BLOCK_BYTES,
        )
        return with_struct_fields(docs, result)


class _BytePairEncoder:
    """Per-task encoder and decoder that reuses its DuckDB connection and word cache across blocks."""

    def __init__(self, codec: BytePairCodec):
        self.vocabulary, self.merges, self.pattern, self.newer = vars(codec).values()
        self._memory, self._connection = WordCache(), None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pa.concat_arrays(
            [self._split(texts[block]) for block in iter_text_blocks(texts)]
        )
        return encode_by_word(
            words,
            lambda distinct_words: self._memory.recall(
                distinct_words, self._encode_words
            ),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        parts: list[list[bytes]] = [[] for _ in range(len(id_lists))]
        for start in range(0, len(ids), _QUERY_ROWS):
            tokens = ids[start : start + _QUERY_ROWS]
            lengths = np.diff((ends - start).clip(0, len(tokens)), prepend=0)
            text_indices = np.repeat(np.arange(len(id_lists), dtype=np.int32), lengths)
            rows = pa.table(
                {
                    "line": text_indices,
                    "pos": np.arange(len(tokens), dtype=np.int32),
                    "token": tokens,
                }
            )
            decoded = (
                self._database()
                .register("tokens", rows)
                .execute(_SPELL_TOKENS)
                .fetchall()
            )
            if sum(n_matched for *_, n_matched in decoded) < len(tokens):
                raise ValueError("Some ids are not in the vocabulary.")
            for text_idx, data, _ in decoded:
                parts[text_idx].append(data)
        return pa.array(map(b"".join, parts), pa.binary())

    def _database(self) -> duckdb.DuckDBPyConnection:
        """Lazily open an in-memory DuckDB connection. It is single-threaded because the Spark task has one core."""
        if self._connection is None:
            self._connection = duckdb.connect(
                config={"threads": 1, "temp_directory": ""}
            )
            self._connection.from_arrow(self.merges).create("merges")
            self._connection.from_arrow(self.vocabulary).select(
                "token, hex(bytes) AS spelling"
            ).create("spellings")
        return self._connection

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize texts into words. As in tiktoken, characters matching ``newer`` are not letters or digits."""
        pattern = regex.compile(self.pattern)

        def split_words(data: bytes, has_newer_chars: bool) -> list[str]:
            text = data.decode(errors="replace")
            if not has_newer_chars:
                return pattern.findall(text)
            masked = regex.sub(self.newer, "\N{REPLACEMENT CHARACTER}", text)
            return [
                text[match.start() : match.end()] for match in pattern.finditer(masked)
            ]

        newer_char_flags = pc.match_substring_regex(
            texts.cast(pa.string(), safe=False), self.newer
        )
        return pa.array(
            map(split_words, texts.to_pylist(), newer_char_flags.to_pylist()),
            _WORD_LISTS,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words already in the vocabulary skip the merge step."""
        words = words.cast(pa.binary())
        tokens = self._tokens_of(words)
        lengths = pc.binary_length(words).to_numpy()
        is_oov = tokens < 0
        is_short = (lengths > 0) & (lengths <= PIECE_BYTES)
        in_vocab_idx, short_idx, long_idx = map(
            np.flatnonzero, (~is_oov, is_oov & is_short, is_oov & ~is_short)
        )
        pieces = pa.array(
            tokenize_in_windows(words.take(long_idx).to_pylist(), self._spell_out),
            pa.list_(pa.binary()),
        )
        encoded = (
            to_list_array(tokens[in_vocab_idx], np.ones_like(in_vocab_idx)),
            self._contract(words.take(short_idx)),
            pa.ListArray.from_arrays(pieces.offsets, self._tokens_of(pieces.values)),
        )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([in_vocab_idx, short_idx, long_idx]))
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each byte string until none remain, and return the resulting token ids."""
        byte_tokens = self._tokens_of(pa.array([bytes([byte]) for byte in range(256)]))
        encoded = [to_list_array(byte_tokens[:0], [])]
        for block in iter_text_blocks(words, _QUERY_ROWS):
            connection = self._database().register(
                "letters", _letters(words[block], byte_tokens)
            )
            word, pos, token = connection.execute(_CONTRACT_PAIRS).fetchnumpy().values()
            n_ids = np.bincount(word)
            ordered_ids = np.empty(len(token), np.int32)
            ordered_ids[(np.cumsum(n_ids) - n_ids)[word] + pos] = token
            encoded.append(to_list_array(ordered_ids, n_ids))
        return pa.concat_arrays(encoded)

    def _spell_out(self, segments: list[bytes]) -> list[list[bytes]]:
        """Apply BPE merges like ``_contract``, but return token bytes instead of ids."""
        ids = self._contract(pa.array(segments, pa.binary()))
        token_bytes = (
            self.vocabulary["bytes"]
            .take(pc.index_in(ids.values, self.vocabulary["token"]))
            .combine_chunks()
        )
        return pa.ListArray.from_arrays(ids.offsets, token_bytes).to_pylist()

    def _tokens_of(self, words: pa.Array) -> np.ndarray:
        """Look up each word's token id, or -1 if it is out of vocabulary."""
        indices = pc.index_in(words, self.vocabulary["bytes"].combine_chunks())
        return self.vocabulary["token"].take(indices).fill_null(-1).to_numpy()


def _letters(words: pa.Array, byte_tokens: np.ndarray) -> pa.Table:
    """Build the merge query's input, with one row per byte. ``successor`` is -1 for the last byte of a word."""
    lengths = pc.binary_length(words).to_numpy()
    ends = np.cumsum(lengths, dtype=np.int32)
    joined = pc.binary_join(to_list_array(words, [len(words)]), b"")[0].as_buffer()
    tokens = byte_tokens[np.frombuffer(joined, np.uint8)]
    successors = np.roll(tokens, -1)
    successors[ends - 1] = -1
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    pos = np.arange(len(tokens), dtype=np.int32) - (ends - lengths)[word]
    return pa.table(
        {"word": word, "pos": pos, "token": tokens, "successor": successors}
    )
