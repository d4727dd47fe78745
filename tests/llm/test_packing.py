import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.packing import SizeClasses, assemble_sequences, pack_documents
from halfstar.llm.queries import packing_manifest
from halfstar.llm.vocabulary import JsonTokenizer, tokenizer_file
from tests.checking import run_sql
from tests.llm import corpus


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_harmonic_packing(doc_lengths, capacity=2048, max_padding=32):
    """Run sequential harmonic bin packing; return full sequences and leftover (doc_id, start, length) segments."""
    slot_counts = [*range(1, 9), 10, 12, 15, 18, 22, 27, 33, 41, 51, 63, 78]
    full_sequences = []
    open_sequences = defaultdict(list)
    for doc_id, n_tokens in doc_lengths.items():
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, capacity)
            if not any(
                0 <= capacity // n_slots - length <= max_padding
                for n_slots in slot_counts
            ):
                length = max(
                    capacity // n_slots
                    for n_slots in slot_counts
                    if capacity // n_slots < length
                )
            n_slots = max(
                n_slots for n_slots in slot_counts if n_slots * length <= capacity
            )
            open_sequences[n_slots].append((doc_id, start, length))
            if len(open_sequences[n_slots]) == n_slots:
                full_sequences.append(open_sequences.pop(n_slots))
            start += length
    return full_sequences, sorted(
        segment for segments in open_sequences.values() for segment in segments
    )


def assert_contiguous(segments, group_col, offset_col):
    segments = segments.sort_values([group_col, offset_col])
    assert (
        segments[offset_col]
        == segments.groupby(group_col).length.cumsum() - segments.length
    ).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_blockwise_encoding_matches_full_text_encoding(name):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(5000, 1), ""]
    actual = JsonTokenizer.load(tokenizer_file(name))(
        pa.array([(text or "").encode() for text in ["cut", *texts]])[1:]
    )
    assert actual.to_pylist() == reference_token_ids(name, texts)


@pytest.mark.parametrize("memory_bytes", [0, 20_000, 2**20])
def test_token_ids_are_independent_of_word_cache_size(memory_bytes):
    tokenizer = JsonTokenizer(
        tokenizer_file("word_bpe_49k.json").read_text(), memory_bytes
    )
    texts = [corpus.generate_text(500, seed % 4) for seed in range(6)]
    actual = [tokenizer(pa.array([text.encode()]))[0].as_py() for text in texts]
    assert actual == reference_token_ids("word_bpe_49k.json", texts)


@settings(database=None, deadline=None)
@given(st.integers(1, 9000), st.sampled_from([1, 7, 100, 2048]))
def test_segments_cover_document_and_respect_max_padding(n_tokens, capacity):
    size_classes = SizeClasses.of(capacity)
    starts, lengths = zip(*size_classes.cut(n_tokens, max_padding=32))
    assert [*starts, n_tokens] == [0, *np.cumsum(lengths)]
    assert all(0 <= size_classes.width_for(length) - length <= 32 for length in lengths)
    assert len(list(size_classes.cut(n_tokens, max_padding=capacity))) == -(
        -n_tokens // capacity
    )


def test_packing_stays_harmonic_with_leftovers_from_many_partitions(spark):
    def tokenize_bytes(texts):
        return pa.array(
            [list(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    rows = [
        (doc_id, "abcdefghijklmnopqrstuvwxyz"[: doc_id % 27]) for doc_id in range(400)
    ]
    rows += [(None, "nameless"), (500, None), (5, "abcde")]
    docs = corpus.documents(spark, rows, "ids", "length", "sequence_id").repartition(20)
    packed_df = pack_documents(
        docs, tokenize_bytes, end_id=1, capacity=8, max_padding=8, leftovers_per_task=30
    )
    segments = packed_df.toPandas()
    size_classes = SizeClasses.of(8)

    assert segments.length.sum() == sum(len(text or "") + 1 for _, text in rows)
    assert_contiguous(segments, "sequence_id", "offset")
    widths = segments.length.map(size_classes.width_for).groupby(segments.sequence_id)
    is_harmonic = (widths.nunique() == 1) & (widths.size() == 8 // widths.max())
    assert (~is_harmonic).sum() < len(size_classes.widths)

    ids_by_sequence = (
        segments.sort_values("offset").groupby("sequence_id").ids.agg(b"".join)
    )
    actual = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, capacity=8, pad_id=2).collect()
    }
    assert actual == {
        sequence_id: ids + b"\2\0\0\0" * (8 - len(ids) // 4)
        for sequence_id, ids in ids_by_sequence.items()
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_corpus"])
def test_manifest_covers_every_token_once_with_low_padding(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = run_sql(data_dir, "FROM documents").to_pydict()
    segments = packing_manifest(spark, data_dir).toPandas()
    tokens_by_doc = {
        doc_id: [*token_ids, 1]
        for doc_id, token_ids in zip(
            docs["doc_id"], reference_token_ids("word_bpe_49k.json", docs["text"])
        )
    }

    assert_contiguous(segments, "doc_id", "start")
    assert_contiguous(segments, "sequence_id", "offset")
    assert segments.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for segment in segments.itertuples():
        token_ids = np.array(tokens_by_doc[segment.doc_id], "<u4")
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[segment.start :][: segment.length]),
        )
    sequence_lengths = segments.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.96 * 2048


def test_single_file_manifest_matches_reference_harmonic_packing(spark, tmp_path):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(int(1.02**index), index) for index in range(400)),
    ]
    pq.write_table(corpus.table(enumerate(texts)), tmp_path / "documents.parquet")
    full_sequences, leftovers = reference_harmonic_packing(
        dict(
            enumerate(
                len(ids) + 1 for ids in reference_token_ids("word_bpe_49k.json", texts)
            )
        )
    )
    sequences = defaultdict(list)
    for row in (
        packing_manifest(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        sequences[row.sequence_id].append(row[:3])
    actual = list(sequences.values())
    assert (
        actual[: len(full_sequences)] == full_sequences
        and sorted(
            segment
            for segments in actual[len(full_sequences) :]
            for segment in segments
        )
        == leftovers
    )
