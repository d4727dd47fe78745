import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from halfstar.llm.clusters import find_connected_components
from halfstar.llm.queries import simhash_groups
from halfstar.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from halfstar.llm.trie_join import Trie
from tests.checking import rows_of
from tests.llm import corpus


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_labels(keys, max_distance):
    """Label each key with the lowest index in its connected component."""
    adjacency = np.bitwise_count(keys[:, None] ^ keys) <= max_distance
    labels = np.arange(len(keys))
    while (
        (min_labels := np.where(adjacency, labels, len(keys)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def make_clustered_keys(n_keys, seed):
    """Generate distinct keys that form chains and clusters at small Hamming distances."""
    rng = np.random.default_rng(seed)
    keys = [0, 2**64 - 1, 2**63]
    while len(keys) < n_keys:
        flip_mask = sum(
            1 << int(bit)
            for bit in rng.choice(64, rng.choice([1, 3, 4, 4, 5, 6, 30]), replace=False)
        )
        keys.append(keys[rng.integers(len(keys))] ^ flip_mask)
    return np.unique(np.array(keys, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_trie_join_matches_pairwise_comparison_per_group(max_distance):
    groups = [
        make_clustered_keys(900, 1),
        np.array([5], np.uint64),
        np.arange(300, dtype=np.uint64),
        make_clustered_keys(50, 2),
    ]
    starts = np.cumsum([0, *map(len, groups)])[:-1]
    expected = [
        start + reference_component_labels(keys, max_distance)
        for start, keys in zip(starts, groups)
    ]
    actual = Trie(np.concatenate(groups), starts).components(max_distance)
    np.testing.assert_array_equal(actual, np.concatenate(expected))


def test_splitting_oversized_groups_preserves_components(spark):
    keys = np.sort(make_clustered_keys(400, 3).view(np.int64))
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": keys})),
        max_distance=4,
        max_group=16,
    )
    roots = dict(find_connected_components(edges).table.collect())
    assert [roots.get(key, key) for key in keys] == keys[
        reference_component_labels(keys.view(np.uint64), 4)
    ].tolist()


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = np.random.default_rng(0).permutation(100).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (500, 999),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).table
    assert rows_of(roots.groupBy("root").count()) == [(0, 100), (500, 101)]


def test_report_matches_brute_force(spark, awkward_corpus):
    ids, texts, _ = zip(*corpus.make_edge_case_rows())
    fingerprints = list(map(plain_simhash, texts))
    labels = reference_component_labels(np.array(fingerprints, np.uint64), 4)
    assert len(set(labels)) < len(set(fingerprints))
    expected = [
        (doc_id, f"{value:016x}", ids[label])
        for doc_id, value, label in zip(ids, fingerprints, labels)
    ]
    assert rows_of(simhash_groups(spark, awkward_corpus)) == expected


@pytest.mark.usefixtures("shuffled")
def test_keeps_one_row_per_near_duplicate_group(spark):
    text = corpus.generate_text(3000, 1)
    other_text = corpus.generate_text(80, 2)
    unique_text = corpus.generate_text(80, 3)
    rows = [
        (9, text),
        (4, f"{text} more"),
        (None, text),
        (5, other_text),
        (5, other_text),
        (None, unique_text),
        (7, None),
        (6, " "),
    ]
    docs = corpus.documents(spark, rows, "fingerprint")
    deduplicated = corpus.collect_and_check_columns(drop_near_duplicates(docs))
    assert len(deduplicated) == 4 and {
        (row["doc_id"], row["text"]) for row in deduplicated
    } == {rows[1], rows[3], rows[5], rows[7]}
    groups = rows_of(find_near_duplicate_groups(docs).drop("fingerprint"))
    assert groups == [
        (None, None),
        (None, 4),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (7, 6),
        (9, 4),
    ]
