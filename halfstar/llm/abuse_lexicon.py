"""Insult lexicon for the abuse grammar: built-in terms, plus words and stems learned from labelled examples.

A lexicon maps entries to weights from 0 to 1. An entry ending in ``*`` is a stem and matches any word with that
prefix. Other languages and obfuscated spellings are covered to the extent that they appear in the labelled data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.abuse_grammar import ABUSE, TERMS_BY_SYMBOL, WORD
from halfstar.llm.batches import to_list_array, map_texts, iter_text_blocks
from halfstar.llm.frames import utf8
from halfstar.llm.tokens import tokenize

BASE_LEXICON = dict.fromkeys(TERMS_BY_SYMBOL[ABUSE], 1.0)
TOKENIZE_BLOCK_BYTES = 4 * 2**20

_PUNCTUATION = b'",:.!?;\n'
_SEPARATOR_BYTES = bytes(
    byte
    for byte in range(128)
    if not chr(byte).isalpha() and byte not in b"'" + _PUNCTUATION
)
# Typographic punctuation and the ASCII characters it is normalized to.
_PUNCTUATION_TO_ASCII = {
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    "…": ".",
    "—": ",",
    "\N{NO-BREAK SPACE}": " ",
}
_STEM_LENGTHS = range(4, 9)

_MIN_TOXIC_DOCS = 3
# Additive smoothing for each entry's clean count, so that rare entries don't score highly by chance.
_CLEAN_PSEUDOCOUNT = 3
# Clean examples are upweighted to at least this multiple of the toxic examples' total length.
_CLEAN_PER_TOXIC = 8
_MIN_WEIGHT = 0.5
_VOTES_PER_DOC, _MIN_VOTES = 5, 2


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, with a newline appended to each text.

    ``words`` is the vocabulary, lowercased and stripped of surrounding symbols. For each token, ``codes`` holds its
    index in ``words``, ``docs`` the index of its text, and ``starts`` its byte offset within that text.
    """

    words: pa.Array
    codes: np.ndarray
    docs: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a binary array of texts."""
        data = b"\n".join([*texts.to_pylist(), b""])
        for char, replacement in _PUNCTUATION_TO_ASCII.items():
            data = data.replace(
                char.encode(), replacement.encode().ljust(len(char.encode()))
            )
        raw_words, codes, starts = tokenize(data, _SEPARATOR_BYTES, _PUNCTUATION)
        joined = (
            pc.binary_join(to_list_array(raw_words, [len(raw_words)]), b" ")[0]
            .as_py()
            .decode(errors="replace")
        )
        words = pc.split_pattern([joined.lower().replace("’", "'")], " ").flatten()
        needs_strip = pc.and_not(
            pc.greater(pc.binary_length(words), 1), pc.utf8_is_alpha(words)
        )
        stripped = pc.replace_substring_regex(
            words.filter(needs_strip), r"^\PL+|[^\pL\pM]+$", ""
        )

        lengths = pc.binary_length(texts).to_numpy() + 1
        doc_starts = np.cumsum(lengths) - lengths
        doc_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(starts, doc_starts), append=len(starts)),
        )
        return cls(
            pc.replace_with_mask(words, needs_strip, stripped),
            codes,
            doc_indices,
            starts - doc_starts[doc_indices],
        )

    def roles(self) -> np.ndarray:
        """Return the grammar symbol for each of ``words``. Unlisted words and ``ABUSE`` terms map to ``WORD``."""
        symbol_by_term = {
            term: symbol
            for symbol, terms in TERMS_BY_SYMBOL.items()
            for term in terms
            if symbol != ABUSE
        }
        indices = pc.index_in(self.words, pa.array(symbol_by_term.keys()))
        return (
            pa.array(symbol_by_term.values(), pa.int8())
            .take(indices)
            .fill_null(WORD)
            .to_numpy()
        )

    def entries(self) -> Iterator[pa.Array]:
        """Yield candidate lexicon entries for ``words``: one array of full words, then one per stem length.

        An entry is null if the word is too short or its symbol is not ``WORD``.
        """
        words = pc.if_else(self.roles() == WORD, self.words, None)
        lengths = pc.utf8_length(words)
        yield pc.if_else(pc.greater(lengths, 0), words, None)
        for n_letters in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(words, 0, n_letters)
            yield pc.binary_join_element_wise(
                stems, pc.if_else(pc.greater_equal(lengths, n_letters), "*", None), ""
            )

    def first_fits(self, ranked_entries: pa.Array) -> np.ndarray:
        """Return the index of the first matching entry for each of ``words``, or ``len(ranked_entries)`` if none."""
        ranks = pc.index_in(pa.chunked_array(self.entries()), ranked_entries).fill_null(
            len(ranked_entries)
        )
        return ranks.to_numpy().reshape(-1, len(self.words)).min(axis=0)


def sort_entries_by_weight(lexicon: Mapping[str, float]) -> pa.Array:
    """Sort entries by descending weight, breaking ties in favour of the more specific entry."""
    return pa.array(
        sorted(
            lexicon, key=lambda entry: (-lexicon[entry], -len(entry.rstrip("*")), entry)
        ),
        pa.string(),
    )


def learn_lexicon(
    examples_df: DataFrame, max_entries: int = 50_000
) -> dict[str, float]:
    """Return ``BASE_LEXICON`` plus up to ``max_entries`` entries learned from the ``text`` and ``label`` columns.

    An entry's weight is the smoothed fraction of its occurrences that are in toxic examples. Each toxic example then
    votes for its five highest-weighted entries. This filters out words that merely co-occur with abuse, such as the
    rare words of a heavily duplicated page. Nothing is learned unless both classes are present.
    """
    bytes_by_label = dict(
        examples_df.groupBy("label").agg(F.sum(F.length(utf8("text")))).collect()
    )
    if not bytes_by_label.get(0) or not bytes_by_label.get(1):
        return dict(BASE_LEXICON)
    texts_df = examples_df.select("label", utf8("text").alias("data"))
    counts_by_entry = texts_df.mapInArrow(
        _count_entry_occurrences,
        "entry string, n_docs bigint, toxic bigint, clean bigint",
    ).groupBy("entry")
    smoothed_clean = (
        max(_CLEAN_PER_TOXIC * bytes_by_label[1] / bytes_by_label[0], 1)
        * F.sum("clean")
        + _CLEAN_PSEUDOCOUNT
    )
    weights_df = counts_by_entry.agg(
        (F.sum("toxic") / (F.sum("toxic") + smoothed_clean)).alias("weight"),
        F.sum("n_docs").alias("n_docs"),
    )
    weights_df = weights_df.filter(
        (F.col("n_docs") >= _MIN_TOXIC_DOCS) & (F.col("weight") >= _MIN_WEIGHT)
    ).drop("n_docs")
    candidates = (
        dict(weights_df.orderBy(F.desc("weight"), "entry").limit(max_entries).collect())
        | BASE_LEXICON
    )
    ranked_entries = sort_entries_by_weight(candidates)

    def select_top_entries(texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.of(texts)
        token_ranks = tokens.first_fits(ranked_entries)[tokens.codes]
        doc_indices, ranks = np.divmod(
            np.unique(
                (tokens.docs * len(ranked_entries) + token_ranks)[
                    token_ranks < len(ranked_entries)
                ]
            ),
            len(ranked_entries),
        )
        return pc.list_slice(
            to_list_array(
                ranked_entries.take(ranks),
                np.bincount(doc_indices, minlength=len(texts)),
            ),
            0,
            _VOTES_PER_DOC,
        )

    votes_df = examples_df.filter("label = 1").select(
        F.explode(map_texts(select_top_entries, "array<string>", "text")).alias("entry")
    )
    selected_rows = (
        votes_df.groupBy("entry").count().filter(F.col("count") >= _MIN_VOTES).collect()
    )
    return {entry: candidates[entry] for entry, _ in selected_rows} | BASE_LEXICON


def _count_entry_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each entry's toxic documents and occurrences by label, per block. A word counts once per document."""
    for batch in batches:
        for block in iter_text_blocks(batch["data"], TOKENIZE_BLOCK_BYTES):
            tokens = TokenizedTexts.of(batch["data"][block])
            is_toxic = batch["label"][block].to_numpy() == 1
            encoded_words = tokens.words.dictionary_encode()
            doc_indices, word_ids = _distinct_pairs(
                tokens.docs, encoded_words.indices.to_numpy()[tokens.codes]
            )
            encoded_entries = pa.concat_arrays(
                tokens._replace(words=encoded_words.dictionary).entries()
            ).dictionary_encode()
            # Entry ids are indexed by variant (full word or stem length) and word. The sentinel n_entries means none.
            n_entries, toxic_mask = (
                len(encoded_entries.dictionary),
                is_toxic[doc_indices],
            )
            entry_ids = (
                encoded_entries.indices.fill_null(n_entries)
                .to_numpy()
                .reshape(-1, len(encoded_words.dictionary))
            )
            word_counts = (
                np.bincount(word_ids[mask], minlength=entry_ids.shape[1])
                for mask in (toxic_mask, ~toxic_mask)
            )
            entry_counts = (
                np.bincount(entry_ids.ravel(), np.tile(counts, len(entry_ids))).astype(
                    int
                )
                for counts in word_counts
            )
            toxic_entry_ids = np.concatenate(
                [
                    _distinct_pairs(
                        doc_indices[toxic_mask], variant_ids[word_ids[toxic_mask]]
                    )[1]
                    for variant_ids in entry_ids
                ]
            )
            count_columns = (
                counts[:n_entries]
                for counts in (
                    np.bincount(toxic_entry_ids, minlength=n_entries),
                    *entry_counts,
                )
            )
            yield pa.record_batch(
                [encoded_entries.dictionary, *count_columns],
                ["entry", "n_docs", "toxic", "clean"],
            )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(left << 32 | right)
    return np.divmod(keys[np.diff(keys, prepend=-1) > 0], 2**32)
