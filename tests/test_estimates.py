"""Test that the approximate jobs stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import sketches
from halfstar.plans import evaluation, exploration, preparation
from halfstar.plans.inputs_sql import FULL_ON_TEST
from halfstar.sources.tables import read_input, write_table
from tests import brute_force, made_up
from tests.checking import assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def long_tail_dir(spark, tmp_path_factory):
    """Write synthetic ratings with more distinct users and movies than any of the sketches can track exactly."""
    data_dir = str(tmp_path_factory.mktemp("long_tail"))
    ratings = spark.range(300_000).selectExpr(
        "id AS rating_id",
        "pmod(xxhash64(id), 120000) AS user_id",
        "if(id % 3 = 0, bigint(200 / (1 + pmod(xxhash64(id, 1), 200))), id) AS movie_id",
        "if(id % 10 = 1, 0.5D, 4D) AS rating",
        f"{made_up.SUNDAY}L + id % 7 * {20 * made_up.WEEK} AS ts",
    )
    write_table(ratings, data_dir, "ratings")
    write_table(spark.createDataFrame(made_up.table("movies", [])), data_dir, "movies")
    return data_dir


@pytest.fixture(scope="module")
def exact(long_tail_dir):
    return brute_force.residual_rows(long_tail_dir)


def test_hashed_holdout_selects_ten_percent_independently_of_other_rows(
    spark, long_tail_dir
):
    full_split = preparation.approx_holdout_split(spark, long_tail_dir)
    assert full_split.where("held_out").count() == pytest.approx(30_000, abs=600)
    in_subset = F.col("rating_id") < 5000
    subset_split = sketches.hashed_holdout(
        read_input(spark, long_tail_dir, "ratings").where(in_subset).repartition(5)
    )
    assert_tables_equal(
        subset_split.select(full_split.columns), full_split.where(in_subset)
    )


def test_weekly_reach(spark, long_tail_dir, exact):
    actual = (
        exploration.approx_weekly_reach(spark, long_tail_dir)
        .toPandas()
        .sort_values("week")
    )
    by_week = exact.groupby("week")
    np.testing.assert_array_equal(actual.n, by_week.size())
    np.testing.assert_allclose(
        actual.approx_users, by_week.user_id.nunique(), rtol=0.03
    )
    np.testing.assert_allclose(
        actual.approx_movies, by_week.movie_id.nunique(), rtol=0.03
    )
    cumulative_users = [
        exact.user_id[exact.week <= week].nunique() for week in actual.week
    ]
    np.testing.assert_allclose(actual.approx_users_to_date, cumulative_users, rtol=0.03)


def test_most_rated_movies(spark, long_tail_dir, exact):
    actual = (
        exploration.approx_most_rated(spark, long_tail_dir)
        .toPandas()
        .set_index(["level", "movie_id"])
    )
    shares = exact.groupby("rating").movie_id.value_counts(normalize=True)
    assert (
        set(shares.index[shares >= 0.005])
        <= set(actual.index)
        <= set(shares.index[shares >= 0.004])
    )
    np.testing.assert_allclose(
        actual.approx_n / actual.n_level, shares[actual.index], atol=0.001
    )


def test_residual_quantiles(spark, long_tail_dir, exact):
    actual = evaluation.approx_residual_quantiles(spark, long_tail_dir).collect()
    assert len(actual) == 7 * exact.year.nunique()
    for year, pct, n, estimate in actual:
        residuals = exact.residual[exact.year == year]
        assert n == len(residuals)
        assert (residuals < estimate - 1e-9).mean() <= pct / 100 + 0.001
        assert (residuals <= estimate + 1e-9).mean() >= pct / 100 - 0.001


def test_bootstrap_interval_matches_delta_method(spark, awkward_dir, awkward_split):
    actual = evaluation.bootstrap_rmse_interval(
        spark, awkward_dir, awkward_split
    ).first()
    scored = run_sql(
        awkward_dir, f"WITH {FULL_ON_TEST} FROM scored WHERE prediction IS NOT NULL"
    ).to_pandas()
    rmse = brute_force.rmse(scored, "prediction")
    centered_sse_by_user = (
        ((scored.rating - scored.prediction) ** 2 - rmse**2)
        .groupby(scored.user_id)
        .sum()
    )
    se = np.linalg.norm(centered_sse_by_user) / (2 * len(scored) * rmse)
    assert (actual.n, actual.n_users, actual.rmse) == (
        len(scored),
        len(centered_sse_by_user),
        pytest.approx(rmse),
    )
    assert (actual.low, actual.high) == pytest.approx(
        (rmse - 1.96 * se, rmse + 1.96 * se), abs=se
    )
