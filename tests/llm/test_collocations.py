import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import phrase_counts
from halfstar.llm.collocations import mine_collocations, rank_collocations
from halfstar.llm.double_array import PhraseTrie
from halfstar.llm.frames import materialize_lookup
from halfstar.llm.phrase_counts import count_phrases
from halfstar.llm.queries import top_collocations
from tests.checking import rows_of
from tests.llm import corpus

WORDS = [f"w{index}".encode() for index in range(12)]


def reference_counts(rows, max_words=4):
    """Count n-grams by ``(lang, words)``. The empty n-gram holds the total word count for its language."""
    counts = Counter()
    for lang, text in rows:
        lang, lowercase_text = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercase_text):
            words = re.findall(r"[^ \t]+", segment)
            spans = (
                (start, start + n)
                for start in range(len(words))
                for n in range(max_words + 1)
            )
            counts.update(
                (lang, tuple(words[start:end]))
                for start, end in spans
                if end <= len(words)
            )
    return counts


def reference_collocations(rows, min_count, per_lang):
    counts, rows_by_lang = reference_counts(rows), {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        containing_phrase_counts = (
            other_count
            for (other_lang, other_words), other_count in candidates.items()
            if other_lang == lang
            and other_words != words
            and f" {' '.join(words)} " in f" {' '.join(other_words)} "
        )
        if 100 * max(containing_phrase_counts, default=0) < 80 * count:
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            weakest_split = min(
                split_counts,
                key=lambda part_counts: 2_000_000 * count // sum(part_counts),
            )
            rows_by_lang.setdefault(lang, []).append(
                (
                    " ".join(words),
                    count,
                    *weakest_split,
                    counts[lang, ()],
                    2_000_000 * count // sum(weakest_split),
                )
            )
    return [
        (lang, rank, *row)
        for lang, lang_rows in sorted(rows_by_lang.items())
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :per_lang
            ],
            1,
        )
    ]


def make_synthetic_rows():
    rng = random.Random(0)
    fragments = [
        *"abcdeÄä",
        "New York",
        "ad hoc rule of thumb",
        "🎬 ￿",
        "￿ 🎬",
        "x\x00 y\xa0z",
        "new",
        *".,\r\x0b\t!",
    ]
    langs = [None, "und", "", "en", "en", "en"]
    rows = [
        (rng.choice(langs), " ".join(rng.choices(fragments, k=rng.randrange(90))))
        for _ in range(300)
    ]
    return (
        rows
        + [
            (lang, text)
            for text in corpus.EDGE_CASE_TEXTS
            for lang in ("odd", "odd", "en")
        ]
        + [("mute", None)]
    )


def documents(spark, rows):
    return corpus.add_colliding_columns(
        spark.createDataFrame(rows, "lang string, text string"), "phrase", "n", "shard"
    )


@settings(database=None, deadline=None)
@given(
    st.sets(
        st.lists(st.sampled_from(WORDS[:9]), min_size=1, max_size=4).map(tuple),
        min_size=1,
    ),
    st.lists(st.integers(0, 11), max_size=40),
)
def test_trie_walk_matches_exactly_the_phrase_prefixes(phrases, word_ids):
    trie = PhraseTrie.build(pa.array(map(b" ".join, phrases)))
    word_ids = word_ids + [WORDS.index(word) for phrase in phrases for word in phrase]
    text = [WORDS[word_id] for word_id in word_ids]
    max_lengths = np.arange(len(word_ids), 0, -1).clip(max=4)
    for length, (starts, states) in enumerate(
        trie.walk(pa.array(WORDS), np.array(word_ids), max_lengths), 1
    ):
        prefixes = {phrase[:length] for phrase in phrases if len(phrase) >= length}
        assert starts.tolist() == [
            start
            for start in range(len(text))
            if tuple(text[start : start + length]) in prefixes
        ]
        assert trie.spell(states).to_pylist() == [
            b" ".join(text[start : start + length]) for start in starts
        ]


def test_trie_arrays_stay_dense_with_skewed_word_frequencies():
    ranks = np.random.default_rng(0).zipf(1.2, (60_000, 3)) % 20_000
    trie = PhraseTrie.build(
        pa.array(
            sorted({" ".join(map(str, word_ranks)).encode() for word_ranks in ranks})
        )
    )
    assert (trie.check >= 0).mean() > 0.8


@pytest.mark.parametrize(
    "broadcast_bytes",
    [2**26, 2**10, 0],
    ids=["in place", "pruned at shards", "at shards"],
)
@pytest.mark.parametrize("min_count", [1, 7])
def test_phrase_counts_match_reference(spark, monkeypatch, broadcast_bytes, min_count):
    # Force hash bucket collisions and multiple shards to simulate a large corpus.
    for name, value in {
        "_RANGE_BITS": 12,
        "_CANDIDATES_PER_TRIE": 700,
        "_TEXT_BYTES_PER_SHARD": 2**15,
    }.items():
        monkeypatch.setattr(phrase_counts, name, value)
    rows = make_synthetic_rows()
    expected = reference_counts(rows).items()
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in expected
        if n >= min_count or not words
    ]
    assert rows_of(
        count_phrases(documents(spark, rows), min_count, 4, broadcast_bytes)
    ) == sorted(expected)


def test_phrase_is_shuffled_only_if_prefix_and_suffix_are_in_bitmap(spark):
    texts = spark.createDataFrame(
        [("en", b"a b c d. b c"), ("de", b"b c")], "lang string, data binary"
    )
    frequent_words = materialize_lookup(
        spark.createDataFrame(
            [("en", b"b"), ("en", b"c"), ("de", b"b")], "lang string, phrase binary"
        )
    )
    config = phrase_counts._CountConfig(1, 2, 15)
    bitmap = phrase_counts._broadcast_frequent_bitmap(frequent_words, 1, 2**17)
    assert (
        len(bitmap.value) == 2**17
        and phrase_counts._broadcast_frequent_bitmap(frequent_words, 1, 2**17 - 1)
        is None
    )
    assert phrase_counts._count_with_shuffle(texts, config, 2, bitmap).collect() == [
        ("en", b"b c", 2)
    ]


def test_long_text_is_counted_without_truncation(spark):
    rows = [
        ("en", "to and fro " * 500_000 + "the end. " * 30),
        ("en", f"{'x' * 300_000} y," * 30),
    ]
    actual = {
        row.phrase: row.n for row in count_phrases(documents(spark, rows)).collect()
    }
    assert actual == {
        " ".join(words): n
        for (_, words), n in reference_counts(rows).items()
        if n >= 30
    }


@pytest.mark.usefixtures("no_broadcasts", "shuffled")
def test_collocations_match_brute_force_with_ties_at_cutoff(spark):
    rows = make_synthetic_rows()
    assert rows_of(
        mine_collocations(documents(spark, rows), 6, per_lang=40)
    ) == reference_collocations(rows, 6, 40)


def test_report_matches_brute_force(spark, tmp_path):
    langs, texts = zip(*make_synthetic_rows())
    table = pa.table({"doc_id": range(len(texts)), "lang": langs, "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = rows_of(top_collocations(spark, str(tmp_path)))
    assert actual == reference_collocations(make_synthetic_rows(), 30, 2000)
    assert {"new york", "ad hoc rule of"} <= {
        row[2] for row in actual
    } and "ad hoc" not in {row[2] for row in actual}


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**61 - 1
    left_count = 2**62 + 5
    right_count = 2**62 + 2**61
    rows = [
        ("en", "", 2**63 - 1),
        ("en", "a", left_count),
        ("en", "b", right_count),
        ("en", "a b", phrase_count),
    ]
    result_df = rank_collocations(
        spark.createDataFrame(rows, "lang string, phrase string, n long")
    )
    assert rows_of(result_df) == [
        (
            "en",
            1,
            "a b",
            phrase_count,
            left_count,
            right_count,
            2**63 - 1,
            2_000_000 * phrase_count // (left_count + right_count),
        )
    ]
