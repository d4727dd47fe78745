"""Tokenizer loading and word-level deduplication, so each distinct word in a text block is encoded only once."""

from __future__ import annotations

import itertools
import os
import string
import sys
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from halfstar.llm.batches import to_list_array, iter_text_blocks

# Larger text blocks have a higher share of duplicate words.
WORD_BLOCK_BYTES = 16 * 2**20

_CALL_BYTES = 4096
_CACHE_BYTES = 32 * 2**20
_ID_LISTS = pa.list_(pa.int32())
_SPACING_SAMPLE = " One  two,\nthree\t4 \r\n'five'\x0b\x0cé ́ "


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in a local folder, which defaults to ``TOKENIZER_DIR``.

    The file's contents are serialized with the tasks, so executors don't need a local copy.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the tokenizers' folder, or set TOKENIZER_DIR.")
    return Path(folder, name)


def newer_characters() -> str:
    """Build a character class of U+FFFD and the letters and digits recognized by ``regex`` but not yet by tiktoken."""
    letter_or_digit = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(
        regex.findall(letter_or_digit, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=letter_or_digit,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unsupported = set(regex_chars) - set(
        encoding.decode(encoding.encode_ordinary(regex_chars))
    )
    codes = np.array(sorted(map(ord, unsupported | {"\N{REPLACEMENT CHARACTER}"})))
    ranges = (
        f"{chr(run[0])}-{chr(run[-1])}"
        for run in np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    )
    return f"[{''.join(ranges)}]"


def encode_by_word(
    words: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids for each list of words, calling ``encode`` only on the distinct words."""
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


class WordCache:
    """A cache of token ids by word, limited to ``max_bytes``.

    When full, it evicts the newer half, since common words tend to be seen first.
    """

    def __init__(self, max_bytes: int = _CACHE_BYTES):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)
        self._max_bytes = max_bytes

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids for distinct ``words``, calling ``encode`` only on cache misses."""
        input_indexes = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indexes = np.full(len(words), -1)
        cache_indexes[input_indexes[input_indexes >= 0]] = np.flatnonzero(
            input_indexes >= 0
        )
        misses = words.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, encode(misses)])
        ids = self._ids.take(cache_indexes)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids


class JsonTokenizer:
    """A callable wrapper around a ``tokenizers`` tokenizer that encodes texts without adding special tokens.

    If the tokenizer discards whitespace, words are encoded separately and their token ids are cached across
    calls, up to ``cache_bytes``. This does not affect the output.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self._definition = definition
        self._memory = WordCache(cache_bytes)
        self._tokenizer: Tokenizer | None = None
        self._drops_spacing = self._passes_plain_words = False

    @classmethod
    def load(cls, path: str | Path) -> JsonTokenizer:
        """Read a ``tokenizer.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Encode complete UTF-8 texts as token ids."""
        if self._tokenizer is None:
            self._start()
        if not self._drops_spacing:
            return self._encode(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        return encode_by_word(
            words,
            lambda distinct_words: self._memory.recall(
                distinct_words, self._encode_new
            ),
        )

    def _start(self) -> None:
        """Lazily initialize the tokenizer and encode sample inputs to detect which fast paths are safe."""
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        sample = " ".join([_SPACING_SAMPLE, *added_tokens])
        sample_ids, *ids_per_word = self._encode(
            pa.array([sample, *sample.split()])
        ).to_pylist()
        self._drops_spacing = sample_ids == list(
            itertools.chain.from_iterable(ids_per_word)
        )
        plain_words = pa.array(
            [string.ascii_lowercase, *filter(str.isalpha, map(str.lower, added_tokens))]
        )
        self._passes_plain_words = self._encode_plain(plain_words).equals(
            self._encode(plain_words)
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_plain = (
            pc.match_substring_regex(words, "^[a-z]+$").to_numpy(zero_copy_only=False)
            & self._passes_plain_words
        )
        plain_indexes = np.flatnonzero(is_plain)
        other_indexes = np.flatnonzero(~is_plain)
        ids = pa.concat_arrays(
            [
                self._encode_plain(words.take(plain_indexes)),
                self._encode(words.take(other_indexes)),
            ]
        )
        return ids.take(np.argsort(np.concatenate([plain_indexes, other_indexes])))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Call the model directly, as a fast path for words unaffected by normalization and pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words.to_pylist()],
            _ID_LISTS,
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [pa.array([], _ID_LISTS)]
        for block in iter_text_blocks(texts, _CALL_BYTES):
            strings = [
                text.decode(errors="replace")
                for text in texts[block].cast(pa.binary()).to_pylist()
            ]
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(strings)
            )
            ids.append(to_list_array(np.array(encoding.ids, np.int32), lengths))
        return pa.concat_arrays(ids)
