import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm.classifier import ByteNetwork, fit_network
from halfstar.llm.examples import labelled_sample
from halfstar.llm.queries import quality_scores
from tests.checking import rows_of
from tests.llm import corpus


def random_network(n_filters=4):
    rng = np.random.default_rng(0)
    shapes = [(5, 257, n_filters), (n_filters, 6), 6, 6, 1]
    return ByteNetwork(*(rng.normal(0, 0.4, shape) for shape in shapes))


def reference_probability(network, text):
    byte_ids = list((text or "").encode())
    byte_ids += [256] * (256 - len(byte_ids))
    chunks = [
        byte_ids[start : start + 256] for start in range(0, len(byte_ids) - 256, 240)
    ] + [byte_ids[-256:]]
    logits = []
    for chunk in chunks:
        activations = [
            network.filters[range(5), chunk[start : start + 5]].sum(axis=0)
            for start in range(len(chunk) - 4)
        ]
        hidden = np.maximum(
            np.max(activations, axis=0) @ network.hidden + network.hidden_bias, 0
        )
        logits.append(hidden @ network.output + network.output_bias[0])
    return 1 / (1 + np.exp(-np.mean(logits)))


def test_scores_match_reference_forward_pass_over_full_text(spark, tmp_path):
    random_network().save(spark, str(tmp_path / "network.json"))
    network = ByteNetwork.load(spark, str(tmp_path / "network.json"))
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(
            corpus.generate_text(2000, 1)[:length]
            for length in (240, 256, 257, 497, 9000, 9000)
        ),
    ]
    docs = corpus.documents(spark, zip(itertools.cycle([1, None]), texts))
    actual = docs.select("text", network.score("text")).collect()
    assert len(actual) == len(texts)
    for text, score in actual:
        assert score == pytest.approx(reference_probability(network, text), abs=1e-5)


def test_gradients_match_finite_differences_for_any_number_of_chunks():
    rng = np.random.default_rng(1)
    network = random_network()
    texts = [
        "",
        corpus.generate_text(20, 1),
        corpus.generate_text(90, 2),
        corpus.generate_text(700, 3),
    ]
    labels = np.array([1, 0, 1, 0])

    def compute_loss(name, delta):
        perturbed = ByteNetwork(
            **{**vars(network), name: getattr(network, name) + delta}
        )
        return -sum(
            np.log(abs(1 - label - reference_probability(perturbed, text)))
            for text, label in zip(texts, labels)
        )

    for name, gradient in vars(
        network.gradients(pa.array(map(str.encode, texts)), labels)
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2, rel=1e-4
        )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = corpus.documents(
        spark, [(1, "a"), (2, None), (None, "b")], "label", "chunks"
    )
    labels = spark.createDataFrame(
        [(1, None), (2, 7), (None, 1), (9, 0)], "doc_id long, good int"
    )
    assert (
        docs.select(fit_network(docs, labels, "good").score("text")).collect()
        == [(0.5,)] * 3
    )


def test_detects_held_out_low_quality_text_without_label_leakage(spark, tmp_path):
    # Synthetic text corruptions. Held-out labels are flipped so that any leakage into training lowers accuracy.
    corruptions = [
        lambda words: " ".join(f"{word}$$$" for word in words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(words[:1] * len(words)),
    ]
    texts = [corpus.generate_text(30 + doc_id % 200, doc_id) for doc_id in range(600)]
    texts[::4] = [
        corrupt(text.split())
        for corrupt, text in zip(itertools.cycle(corruptions), texts[::4])
    ]
    true_labels = np.arange(600) % 4 > 0
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(600)]
    )
    pq.write_table(corpus.table(enumerate(texts)), tmp_path / "documents.parquet")
    labels = pa.table(
        {"doc_id": range(600), "quality": (true_labels ^ held_out).astype(int)}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    actual = quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    np.testing.assert_array_equal(actual.held_out, held_out)
    np.testing.assert_array_equal(actual.predicted, actual.score >= 0.5)
    assert (actual.predicted == true_labels)[held_out].mean() > 0.98
    assert abs(actual.score - true_labels)[held_out].mean() < 0.05


def test_learns_to_detect_single_noise_block_anywhere_in_long_text(spark):
    rng = random.Random(0)
    texts = [corpus.generate_text(1000, seed) for seed in range(400)]
    for index in range(0, 400, 2):
        offset, noise = rng.randrange(len(texts[index])), "".join(
            rng.choices("$#%&*|<>0123 ", k=800)
        )
        texts[index] = texts[index][:offset] + noise + texts[index][offset:]
    docs = corpus.documents(spark, enumerate(texts))
    network = fit_network(
        docs,
        spark.range(200).selectExpr("id AS doc_id", "id % 2 AS good"),
        "good",
        min_steps=20,
    )
    held_out = (
        docs.where("doc_id >= 200").select("doc_id", network.score("text")).collect()
    )
    assert np.mean([(score >= 0.5) == doc_id % 2 for doc_id, score in held_out]) >= 0.95


def test_training_uses_every_example_without_truncation(spark):
    # A byte's weights are only updated if that byte is read, and each marker byte ends exactly one text.
    marker_bytes = dict(zip(range(3, 300, 9), range(1, 32)))
    texts = [
        "x" * (50_000 if doc_id == 3 else 300) + chr(marker_bytes.get(doc_id, 120))
        for doc_id in range(300)
    ]
    docs = corpus.documents(spark, enumerate(texts))
    labels = spark.range(300).selectExpr("id AS doc_id", "id % 2 AS y")
    initial_filters, trained_filters = (
        fit_network(docs, labels, "y", epochs=epochs, min_steps=0).filters
        for epochs in (0, 2)
    )
    assert np.flatnonzero(
        (initial_filters != trained_filters).any(axis=(0, 2))
    ).tolist() == [*marker_bytes.values(), 120]


def test_sample_limits_row_count_keeps_full_text_and_ignores_duplicates(spark):
    rows = [(doc_id, corpus.generate_text(3000, doc_id)) for doc_id in range(30)]
    labels = spark.range(60).selectExpr("id % 30 AS doc_id", "1 AS good")
    duplicated_rows = rows * 3 + [(doc_id, "🎬 another text") for doc_id in range(30)]
    samples = (
        labelled_sample(corpus.documents(spark, input_rows), labels, "good", 8)
        for input_rows in (rows, duplicated_rows)
    )
    baseline, actual = map(rows_of, samples)
    assert (
        baseline == actual
        and len(baseline) == 8
        and all(rows[doc_id] == (doc_id, text) for doc_id, _, text in baseline)
    )
