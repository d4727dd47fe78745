import hashlib
import itertools
import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.bin_packing import (
    BinCapacityTree,
    best_fit_decreasing,
    pack_into_n_bins,
)
from halfstar.llm.queries import shard_manifest
from halfstar.llm.sharding import assign_shards, assign_slots, write_shards
from tests.checking import rows_of, run_sql
from tests.llm import corpus

SIZES = st.lists(st.integers(1, 40), max_size=60)


def reference_bin_packing(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, best_bin = min(
            ((free, bin_id) for bin_id, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        if best_bin == len(free_space):
            free_space.append(capacity)
        free_space[best_bin] -= size
        assignments.append(best_bin)
    return assignments


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def expand_bin_runs(runs):
    return [run.bin for run in runs for _ in range(run.n_items)]


@settings(database=None, deadline=None)
@given(SIZES, st.integers(1, 90))
def test_best_fit_decreasing_matches_per_item_reference(sizes, capacity):
    assert expand_bin_runs(
        best_fit_decreasing(histogram(sizes), capacity)
    ) == reference_bin_packing(sizes, capacity)


@settings(database=None, deadline=None)
@given(SIZES, st.integers(1, 8))
def test_pack_into_n_bins_balances_load(sizes, n_bins):
    loads = [0] * n_bins
    for size, bin_id in zip(
        sorted(sizes, reverse=True),
        expand_bin_runs(pack_into_n_bins(histogram(sizes), n_bins)),
        strict=True,
    ):
        loads[bin_id] += size
    assert max(loads) <= sum(sizes) / n_bins + max(sizes, default=0)


def test_capacity_tree_stays_balanced_after_sorted_inserts_and_pops():
    tree = BinCapacityTree()
    for free_space in range(4096):
        tree.add(free_space, 0)
    assert [tree.pop_tightest(1000)[0] for _ in range(3000)] == list(range(1000, 4000))
    assert tree.height <= 1.45 * math.log2(1096)
    assert tree.pop_tightest(4096) is None


@pytest.mark.usefixtures("either_join")
def test_sharding_by_capacity_matches_best_fit_decreasing(spark):
    rows = [(i, f"{i % 40:02d}" * (i % 40 % 7 + 1)) for i in range(60)]
    rows += [(None, None), (70, None), (71, ""), rows[3]] + [
        (100 + i, "hot copy") for i in range(30)
    ]
    docs = corpus.documents(spark, rows, "shard", "SLOT", "size")
    actual = corpus.collect_and_check_columns(
        assign_slots(assign_shards(docs, F.length("text"), F.col("text"), capacity=50))
    )

    sizes = Counter()
    for _, text in rows:
        sizes[text] += len(text or "") or 1
    groups = sorted(sizes, key=lambda text: (-sizes[text], text is not None, text))
    assert {(row["text"], row["shard"]) for row in actual} == set(
        zip(groups, reference_bin_packing(sizes.values(), 50))
    )
    counts = Counter(row["shard"] for row in actual)
    shard_slots = sorted((row["shard"], row["slot"]) for row in actual)
    assert shard_slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert len(actual) == len(rows)


def test_written_shards_respect_capacity_for_huge_sizes(spark, tmp_path):
    df = spark.range(30).selectExpr(
        "id AS doc_id", "1000000000007 + 1000003 * id AS size"
    )
    write_shards(
        assign_shards(df, F.col("size"), F.col("doc_id"), capacity=31 * 10**11),
        tmp_path / "shards",
    )
    assert {
        n
        for _, n in spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("shard")
        .count()
        .collect()
    } == {3}


def test_large_groups_that_fit_exactly_share_a_shard(spark):
    df = spark.range(2).selectExpr("id AS doc_id", "65537 AS size")
    for capacity, expected_shards in [(131_074, [0, 0]), (131_073, [0, 1])]:
        result_df = assign_shards(df, F.col("size"), F.col("doc_id"), capacity=capacity)
        assert sorted(row.shard for row in result_df.collect()) == expected_shards


def test_manifest_matches_python_reference(spark, awkward_corpus):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text, _ in corpus.make_edge_case_rows()
    }
    sizes = Counter()
    for data in texts.values():
        sizes[data] += len(data) + 8
    actual = rows_of(shard_manifest(spark, awkward_corpus))
    texts_by_shard = [
        {texts[row[0]] for row in actual if row[4] == shard} for shard in range(24)
    ]
    capacity = max(
        sum(map(sizes.get, shard_texts))
        for shard_texts in texts_by_shard
        if len(shard_texts) > 1
    )
    groups = sorted(sizes, key=lambda data: (-sizes[data], hashlib.md5(data).digest()))
    shards = dict(zip(groups, reference_bin_packing(sizes.values(), capacity)))
    slots = defaultdict(itertools.count)
    assert actual == [
        (
            doc_id,
            len(data) + 8,
            zlib.crc32(data),
            "bytes",
            shards[data],
            next(slots[shards[data]]),
            None,
        )
        for doc_id, data in texts.items()
    ]


def test_assign_shards_requires_shard_count_or_capacity(spark):
    with pytest.raises(ValueError):
        assign_shards(corpus.documents(spark, []), F.lit(1), F.col("text"))


def test_manifest_balances_shards_and_colocates_duplicates(spark, sample_dir):
    expected = run_sql(
        sample_dir, "SELECT doc_id, text, strlen(text) + 8 AS size FROM documents"
    ).to_pandas()
    manifest = shard_manifest(spark, sample_dir).toPandas().merge(expected)
    loads = manifest.groupby("shard")["size"].sum()
    assert len(manifest) == len(expected) and list(loads.index) == list(range(24))
    assert loads.min() > 0.9 * loads.median()
    assert loads.max() <= max(
        1.02 * loads.median(), manifest.groupby("text")["size"].sum().max()
    )
    assert (manifest.groupby("text").shard.nunique() == 1).all()
    assert (manifest.slot == manifest.groupby("shard").doc_id.rank() - 1).all()
