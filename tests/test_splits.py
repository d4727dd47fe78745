import hashlib
import math
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_LEVELS
from halfstar.operators.sampling import (
    StratifiedSampler,
    quartile_breaks,
    stratified_holdout,
)
from halfstar.operators.splits import Split, split_development
from halfstar.plans.inputs import read_valid_ratings
from halfstar.plans.preparation import validation_split
from halfstar.sources.tables import read_input, read_table
from tests import made_up
from tests.checking import assert_tables_equal, get_physical_plan


def ticket(rating_id):
    return hashlib.md5(f"draw:1:{rating_id}".encode()).hexdigest()


def assert_lowest_hashes_selected(sampled_df, fraction):
    for _, stratum in sampled_df.toPandas().groupby("stratum"):
        expected_ids = sorted(stratum.rating_id, key=ticket)[
            : math.ceil(len(stratum) * fraction)
        ]
        assert set(stratum.rating_id[stratum.held_out]) == set(expected_ids)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=10, max_size=10).filter(any))
def test_breaks_are_distinct_quartiles_above_minimum(counts):
    ratings = np.repeat(RATING_LEVELS, counts)
    assert quartile_breaks(counts) == sorted(
        set(np.quantile(ratings, [0.25, 0.5, 0.75])) - {ratings.min()}
    )


@pytest.mark.parametrize(
    "search",
    [{}, {"buckets": 4}, {"digits": 1}],
    ids=["one scan", "many scans", "tied tickets"],
)
def test_holdout_selects_lowest_hashes_per_stratum(frame, search):
    ratings_df = frame(
        "ratings", made_up.add_row_ids(made_up.make_synthetic_ratings(40, 40, 0.7))
    )
    assert_lowest_hashes_selected(
        stratified_holdout(
            ratings_df, StratifiedSampler("draw", Fraction(1, 5), **search)
        ),
        Fraction(1, 5),
    )


def test_sample_size_is_exact_with_skewed_hashes(frame):
    ratings_df = frame(
        "ratings",
        [
            (rating_id, 1, 1, 3.0, 0)
            for rating_id in range(8000)
            if ticket(rating_id) > "f"
        ],
    )
    assert_lowest_hashes_selected(
        stratified_holdout(ratings_df, StratifiedSampler("draw", Fraction(1, 10))),
        Fraction(1, 10),
    )


def test_stratified_holdout_does_not_shuffle(spark, awkward_dir):
    sampled_df = stratified_holdout(
        read_valid_ratings(spark, awkward_dir),
        StratifiedSampler("draw", Fraction(1, 5)),
    )
    assert "Exchange" not in get_physical_plan(sampled_df)


def test_split_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir, awkward_split
):
    reordered_df = (
        read_valid_ratings(spark, awkward_dir)
        .repartition(7, "movie_id")
        .sortWithinPartitions(F.desc("ts"))
    )
    assert_tables_equal(
        split_development(reordered_df).rows, Split.load(spark, awkward_split).rows
    )


def test_split_is_deterministic_under_task_retries(spark, awkward_dir, awkward_split):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    ratings_df = read_valid_ratings(spark, awkward_dir).repartition(4, "rating_id")
    flaky_df = ratings_df.mapInArrow(fail_on_first_attempt, ratings_df.schema)
    assert_tables_equal(
        split_development(flaky_df).rows, Split.load(spark, awkward_split).rows
    )


def test_stored_split_preserves_all_rows_and_has_no_cold_start_keys(
    spark, awkward_dir, awkward_split
):
    split = Split.load(spark, awkward_split)
    assert_tables_equal(split.rows.drop("side"), read_valid_ratings(spark, awkward_dir))
    assert_tables_equal(
        spark.read.parquet(f"{awkward_split}/sides.parquet/part=dev").drop("side"),
        split.dev,
    )
    assert re.search(
        r"PartitionFilters: .*side#\d+ = test", get_physical_plan(split.test)
    )
    assert not split.of("dropped").isEmpty()
    for key in ("user_id", "movie_id"):
        assert split.test.join(split.train, key, "left_anti").isEmpty()
        assert split.validation.join(split.dev, key, "left_anti").isEmpty()


def test_invalid_rows_are_quarantined_and_counted(spark, awkward_dir, tmp_path):
    validation_split(spark, awkward_dir, str(tmp_path))
    counts = dict(read_table(spark, tmp_path, "row_counts").collect())
    assert (
        counts["invalid_ratings"]
        == read_table(spark, tmp_path, "invalid_ratings").count()
        == 11
    )
    assert sum(counts.values()) == read_input(spark, awkward_dir, "ratings").count()
