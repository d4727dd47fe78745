import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.llm.queries import vector_code_report
from halfstar.llm.vector_codes import Codebooks, ClusterAssignments, fit_codebooks
from tests.checking import get_physical_plan, rows_of
from tests.llm import corpus

INVALID_VECTORS = [
    None,
    [None] * 8,
    [1.0] * 7 + [None],
    [math.nan] * 8,
    [0.0] * 7 + [math.inf],
    [-math.inf] * 8,
]


def reference_lloyd(vectors, n_parts, n_entries, rounds):
    """Return the codebooks and each vector's code and error, using Python ints and the first vectors as seeds."""

    def find_nearest(subvector, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    subvector_dim = len(vectors[0]) // n_parts
    codebooks = []
    assignments = []
    for start in range(0, len(vectors[0]), subvector_dim):
        subvectors = [
            [math.floor(1024 * x) for x in vector[start : start + subvector_dim]]
            for vector in vectors
        ]
        codebook = subvectors[:n_entries]
        for _ in range(rounds):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest(subvector, codebook)[1]].append(subvector)
            codebook = [
                [sum(column) // len(cluster) for column in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(index for _, index in matches), sum(error for error, _ in matches))
        for matches in zip(*assignments)
    ]


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def test_report_matches_reference_lloyd_with_duplicates_ties_and_invalid_rows(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            rng.normal(0, 0.3, (300, 8)),
            rng.integers(-3, 3, (200, 8)) / 1024,
            np.ones((200, 8)),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).tolist()
    rows = [
        ((i - 9) * 2**40, vector, (None, 0, 7)[i % 3])
        for i, vector in enumerate(INVALID_VECTORS + vectors)
    ]
    row_type = pa.struct(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_struct_array(pa.array(rows[::-1], row_type)),
        tmp_path / "embeddings.parquet",
    )

    (codebooks, encoded), valid_rows, error_by_label = (
        reference_lloyd(vectors, 4, 256, 4),
        rows[len(INVALID_VECTORS) :],
        Counter(),
    )
    for (*_, label), (_, error) in zip(valid_rows, encoded):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, (code, error) in zip(valid_rows, encoded)
    ]
    assert rows_of(vector_code_report(spark, str(tmp_path))) == expected
    assert not [
        table for table in spark.catalog.listTables() if "members" in table.name
    ]


def test_codes_are_exact_with_odd_dimensions_duplicate_ids_and_large_components(spark):
    vectors = (2**19 + np.random.default_rng(1).integers(0, 9, (40, 5)) / 1024).tolist()
    vectors[:2] = sorted(vectors[:2])
    rows = [*zip([0, 0, *range(2, 39), None], vectors), (-1, []), (-2, [1.0] * 6)]
    docs = corpus.add_colliding_columns(
        embeddings(spark, rows), "code", "Error", "position", "entry", "part"
    )
    codebooks = fit_codebooks(docs, n_parts=2, n_entries=5, rounds=2)
    expected_entries, expected_codes = reference_lloyd(
        [[*vector, 0.0] for vector in vectors], 2, 5, 2
    )
    actual = [
        (row["embedding"], (row["code"], row["error"]))
        for row in corpus.collect_and_check_columns(codebooks.encode(docs))
    ]
    assert codebooks.entries.tolist() == expected_entries and sorted(actual) == sorted(
        zip(vectors, expected_codes)
    )
    with pytest.raises(ValueError, match="lower scale"):
        fit_codebooks(embeddings(spark, [(1, [1e300])]))


def test_saved_codebooks_reconstruct_vectors_with_reported_error(spark, tmp_path):
    vectors = embeddings(
        spark, enumerate(np.random.default_rng(2).normal(size=(60, 6)).tolist())
    )
    fit_codebooks(vectors, n_parts=3, n_entries=16, rounds=1).save(
        spark, str(tmp_path / "books.json")
    )
    codebooks = Codebooks.load(spark, str(tmp_path / "books.json"))
    for vector, decoded, error in (
        codebooks.encode(vectors)
        .select("embedding", codebooks.decode("code"), "error")
        .collect()
    ):
        assert (
            (np.floor(1024 * np.array(vector)) - 1024 * np.array(decoded)) ** 2
        ).sum() == error
    assert spark.range(1).select(
        codebooks.decode(F.lit(None).cast("binary"))
    ).collect() == [(None,)]


def test_only_reassigned_subvectors_are_shuffled(spark, monkeypatch):
    points = np.vstack(
        [np.random.default_rng(3).normal(size=(400, 4)), np.zeros((200, 4))]
    )
    vectors = embeddings(spark, enumerate(points.tolist()))
    initial_codebooks = fit_codebooks(vectors, n_parts=2, n_entries=8, rounds=0)
    assignments = ClusterAssignments.settle(vectors, initial_codebooks, n_buckets=8)
    plan = get_physical_plan(assignments.totals(2))
    assert "Bucketed: true" in plan and plan.count("hashpartitioning") == 1
    assert (
        assignments.table.groupBy("position", "entry", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60
    )

    updated_codebooks = assignments.means(initial_codebooks)
    original_repartition = type(vectors).repartition
    shuffle_counts = []

    def spy_repartition(df, *args):
        shuffle_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(vectors), "repartition", spy_repartition)
    assignments = assignments.migrate(updated_codebooks)
    before, after = (
        b"".join(row.code for row in sorted(codebooks.encode(vectors).collect()))
        for codebooks in (initial_codebooks, updated_codebooks)
    )
    assert (
        shuffle_counts == [sum(old != new for old, new in zip(before, after))]
        and 0 < shuffle_counts[0] < 600
    )
    assert assignments.table.count() == 1200
    assignments.discard()
