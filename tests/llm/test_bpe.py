import hashlib
import itertools
import random
import subprocess
import sys

import pyarrow as pa
import pytest
import tiktoken
from pyspark import cloudpickle
from pyspark.errors import PythonException

from halfstar.llm import bpe, long_words
from halfstar.llm.bpe import SPLIT_PATTERN, BytePairCodec
from halfstar.llm.queries import byte_pair_report
from halfstar.llm.vocabulary import tokenizer_file
from tests.checking import rows_of
from tests.llm import corpus


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(tokenizer_file("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoder(codec):
    ranks = dict(zip(*codec.vocabulary.to_pydict().values()))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_in_one_task(codec, texts):
    return bpe._BytePairEncoder(codec).encode(pa.array(texts, pa.binary())).to_pylist()


def random_strings(alphabet, lengths):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=length)) for length in lengths]


def test_token_ids_match_tiktoken_and_round_trip(spark, codec):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "=" * 256,
        "=" * 257,
        "a" * 100_001,
        corpus.generate_text(100_000, 1),
        "twice",
        "twice",
    ]
    texts += random_strings(
        "".join(filter(None, corpus.EDGE_CASE_TEXTS[:-2])), range(300)
    ) + random_strings("etaoinsh", [255, 256, 5000])
    docs = corpus.documents(
        spark, zip(itertools.cycle([1, None]), texts), "ids", "Decoded"
    )
    actual = corpus.collect_and_check_columns(codec.round_trip(docs))
    encode = make_tiktoken_encoder(codec)
    assert len(actual) == len(texts)
    for row in actual:
        assert row["ids"] == encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_pretokenization_matches_tiktoken_for_all_unicode_scripts(spark, codec):
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 4096]
        )
        for start in range(0, len(code_points), 4096)
    ]
    actual = (
        corpus.documents(spark, enumerate(texts))
        .select("text", codec.encode("text").alias("ids"))
        .toArrow()
    )
    assert actual["ids"].to_pylist() == list(
        map(make_tiktoken_encoder(codec), actual["text"].to_pylist())
    )


def test_merges_match_tiktoken_for_arbitrary_rank_order(spark):
    tokens = [
        "".join(letters).encode()
        for length in (2, 3, 4)
        for letters in itertools.product("ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + random.Random(1).sample(
        tokens, 18
    )
    codec = BytePairCodec.from_ranks({token: rank for rank, token in enumerate(tokens)})
    docs = corpus.documents(
        spark, enumerate(random_strings("ab", [*range(40), *[4] * 40, 250, 400]))
    )
    encode = make_tiktoken_encoder(codec)
    assert all(
        ids == encode(text)
        for text, ids in docs.select("text", codec.encode("text")).collect()
    )


@pytest.mark.parametrize("seed", range(8))
def test_cascading_merges_across_segment_boundaries_match_tiktoken(monkeypatch, seed):
    monkeypatch.setattr(long_words, "PIECE_BYTES", 3 + seed)
    monkeypatch.setattr(bpe, "newer_characters", lambda: "#")
    rng = random.Random(seed)
    chain = "cdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Whether each pair in the chain merges depends on the next pair (odd seeds) or the previous one (even seeds).
    pairs = [chain[start : start + 2] for start in range(len(chain) - 1)][
        :: (-1) ** seed
    ]
    short_tokens = [
        "".join(letters)
        for length in range(2, 7)
        for letters in itertools.product("ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in pairs + rng.sample(short_tokens, 90)
    ]
    codec = BytePairCodec.from_ranks({token: rank for rank, token in enumerate(tokens)})
    words = [
        *random_strings("ab", range(65, 200, 9)),
        "b" + "a" * 300,
        "ab" * 99,
        chain * 2,
        f"a{chain}a{chain[1:]}",
    ]
    assert encode_in_one_task(codec, words) == list(
        map(make_tiktoken_encoder(codec), words)
    )


def test_long_words_are_merged_in_few_batches_of_short_segments(monkeypatch, codec):
    original_letters = bpe._letters
    segment_lengths = []

    def letters_spy(segments, byte_tokens):
        segment_lengths.append([len(segment) for segment in segments.to_pylist()])
        return original_letters(segments, byte_tokens)

    monkeypatch.setattr(bpe, "_letters", letters_spy)
    words = [
        *random_strings("etaoinshrdlu", [100_000]),
        *random_strings("漢字かな", [10_000]),
        " " + "a" * 100_000,
        " " + "=" * 70_000,
    ]
    assert encode_in_one_task(codec, words) == list(
        map(make_tiktoken_encoder(codec), words)
    )
    assert (
        len(segment_lengths) < 20
        and max(map(max, segment_lengths)) < 1000
        and 100_000 < sum(map(sum, segment_lengths)) < 300_000
    )


def test_decode_returns_raw_bytes_and_raises_on_unknown_ids(spark, codec):
    partial_char_ids = make_tiktoken_encoder(codec)("🎬")[:1]
    ids_df = spark.createDataFrame(
        [(None,), ([],), (partial_char_ids,)], "ids array<int>"
    )
    assert [data for (data,) in ids_df.select(codec.decode("ids")).collect()] == [
        b"",
        b"",
        b"\xf0\x9f",
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.sql("SELECT array(1, 50256) AS ids").select(codec.decode("ids")).collect()


def test_report_contains_token_id_and_text_digests(spark, codec, awkward_corpus):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_tiktoken_encoder(codec)
    encoded = [
        (doc_id, text or "", encode(text or ""))
        for doc_id, text, _ in corpus.make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert rows_of(byte_pair_report(spark, awkward_corpus)) == expected


def test_codec_unpickles_on_worker_without_halfstar_installed(codec):
    worker_script = "import pickle, sys; sys.modules['halfstar'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(codec),
        check=True,
        timeout=60,
    )
