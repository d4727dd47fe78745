import hashlib
import itertools

import pytest
from xxhash import xxh3_64_intdigest

from halfstar.llm import chunking
from halfstar.llm.chunking import Chunker, fingerprint_to_hex, containment, gear_hashes
from halfstar.llm.queries import build_revision_report
from tests.llm import corpus

GEAR_TABLE = [int(gear_hashes(bytes([byte]))[0]) for byte in range(256)]


def reference_chunk_boundaries(data):
    ends, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        zero_bits = 7 if end - start <= 64 else 5
        if (
            (end - start >= 16 and rolling_hash >> 16 - zero_bits == 0)
            or end - start == 256
            or end == len(data)
        ):
            ends.append(end)
            start, rolling_hash = end, 0
    return ends


def chunk_set(text):
    data = (text or "").encode()
    return {
        data[start:end]
        for start, end in itertools.pairwise([0, *reference_chunk_boundaries(data)])
    }


def test_chunk_boundaries_match_rolling_hash_reference(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(500, 1),
        corpus.generate_text(500, 1),
        corpus.generate_text(170_000, 2),
    ]
    chunker = Chunker()
    result_df = corpus.documents(spark, zip(itertools.cycle([1, None]), texts)).select(
        "text",
        chunker.chunk_ends("text"),
        fingerprint_to_hex(chunker.fingerprint("text")),
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    assert len(
        {(text or "", fingerprint_hex) for text, _, fingerprint_hex in rows}
    ) == len({text or "" for text in texts})
    for text, ends, fingerprint_hex in rows:
        assert ends == reference_chunk_boundaries((text or "").encode())
        assert len(fingerprint_hex) == 16 * len(chunk_set(text))


def test_containment_is_byte_fraction_of_shared_chunks_and_robust_to_shifts(spark):
    text = corpus.generate_text(2000, 1)
    other_text = corpus.generate_text(2000, 2)
    pairs = [
        (text, f"x{text}"),
        (text[:5000], other_text + text),
        (text, text[:6000] + other_text),
        (text, other_text),
    ]
    pairs += [(None, ""), ("", text), (text, None)]
    chunker = Chunker()
    containment_col = containment(
        chunker.fingerprint("part"), chunker.fingerprint("whole")
    )
    actual = [
        score
        for (score,) in spark.createDataFrame(pairs, "part string, whole string")
        .select(containment_col)
        .collect()
    ]

    expected = [
        sum(map(len, chunk_set(a) & chunk_set(b))) / sum(map(len, chunk_set(a)))
        for a, b in pairs[:4]
    ]
    assert actual == pytest.approx([*expected, 1, 0, 0])
    assert actual[:4] == pytest.approx([1, 1, 6000 / len(text), 0], abs=0.08)


def make_revisions_df(spark, rows):
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, edited string, next string"
    )
    return corpus.add_colliding_columns(
        docs, "fingerprint", "Near_Edited", "next_fingerprint", "n_chars"
    )


def test_report_matches_reference_on_edge_case_long_and_duplicate_rows(spark):
    def reference_fingerprint(text):
        digests = (
            xxh3_64_intdigest(chunk) & chunking._DIGEST_MASK | len(chunk)
            for chunk in chunk_set(text)
        )
        return "".join(f"{digest:016x}" for digest in sorted(digests))

    def reference_containment(part, whole):
        part_chunks = chunk_set(part)
        return (
            sum(map(len, part_chunks & chunk_set(whole))) / sum(map(len, part_chunks))
            if part
            else float(not whole)
        )

    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(40_000, 1),
        corpus.generate_text(300, 2),
    ]
    triples = [
        (text, text and text[:-400] + "edit", next_text)
        for text, next_text in zip(texts, [*texts[1:], None])
    ]
    rows = [
        (doc_id, *triple)
        for doc_id, triple in zip(
            itertools.cycle([None, 1, 1]), triples + triples[-1:] * 3
        )
    ]
    expected = [
        (doc_id, len(text or ""), hashlib.sha256((edited or "").encode()).hexdigest())
        + (
            reference_fingerprint(text),
            reference_fingerprint(edited),
            reference_containment(text, edited),
            reference_containment(text, next_text),
        )
        for doc_id, text, edited, next_text in rows
    ]
    assert build_revision_report(make_revisions_df(spark, rows)).collect() == expected
    assert build_revision_report(make_revisions_df(spark, [])).collect() == []


def test_compare_overwrites_output_columns_and_preserves_others(spark):
    (row,) = corpus.collect_and_check_columns(
        Chunker().compare(
            make_revisions_df(spark, [(1, "same", "same", None)]), "edited", "next"
        )
    )
    assert (row["near_edited"], row["near_next"], row["next_fingerprint"]) == (1, 0, [])


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError):
        Chunker(min_bytes=8)
