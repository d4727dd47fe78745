import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.functions.metrics import desc_rounded
from halfstar.operators.effects import fit_baseline
from halfstar.operators.lookup import Lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.recommend import top_k_unrated
from halfstar.operators.splits import Split
from halfstar.plans.inputs import read_valid_ratings
from halfstar.plans.inputs_sql import SPLIT, model, trial
from tests.checking import assert_tables_equal, rows_of, run_sql


@pytest.fixture(scope="module")
def baseline(spark, awkward_dir):
    return fit_baseline(read_valid_ratings(spark, awkward_dir))


def with_inverted_ratings(spark, job_kwargs, folder, *sides):
    """Save a copy of the split with ratings inverted in `sides`, and return job arguments that point to it."""
    rating = F.when(F.col("side").isin(*sides), 5.5 - F.col("rating")).otherwise(
        F.col("rating")
    )
    Split.store(
        Split.load(spark, job_kwargs["split_dir"]).rows.withColumn("rating", rating),
        str(folder),
    )
    return {**job_kwargs, "split_dir": str(folder)}


def assert_baseline_matches_reference(result, data_dir, side):
    model_ctes = model(trial("train"), trial(side), ["movie", "user"])
    expected = run_sql(
        data_dir,
        f"WITH {SPLIT}, {model_ctes} SELECT rating_id, rating, fallback AS baseline FROM scored",
    )
    assert_tables_equal(result.select("rating_id", "rating", "baseline"), expected)


@pytest.mark.parametrize("k", [10, 100])
def test_returns_full_recommendations_when_top_movies_are_already_rated(spark, k):
    rated_by_user = {
        1: {195},
        2: set(range(128)),
        3: set(range(200)) - {3, 70, 199},
        4: set(range(200)),
        5: set(range(1, 60)),
    }
    pairs = [(user, movie) for user in rated_by_user for movie in rated_by_user[user]]
    rated_df = spark.createDataFrame(pairs * 2, "user_id long, movie_id long")
    users = Lookup.of(spark.range(1, 6).toDF("user_id"), "user_id")
    recommendations = top_k_unrated(
        users, spark.range(200).toDF("movie_id"), ["movie_id"], rated_df, k
    )
    recommendations = recommendations.select("user_id", "rank", "movie_id")
    expected_by_user = {
        user: sorted(set(range(200)) - movies)[:k]
        for user, movies in rated_by_user.items()
    }
    assert rows_of(recommendations) == [
        (user, *entry)
        for user in rated_by_user
        for entry in enumerate(expected_by_user[user], 1)
    ]


def self_join_similarities(residuals, ranking):
    rank_score = F.abs("weight") if ranking.either_sign else F.col("weight")
    pairs = (
        residuals.join(
            residuals.selectExpr(
                "user_id", "movie_id AS similar_id", "residual AS other"
            ),
            "user_id",
        )
        .where("movie_id <> similar_id")
        .groupBy("movie_id", "similar_id")
        .agg(
            F.expr("count(*) AS n_common"),
            F.expr(
                "sum(residual * other) / sqrt(sum(residual * residual) * sum(other * other)) AS similarity"
            ),
        )
        .where("n_common >= 20")
        .withColumn(
            "weight",
            F.col("similarity")
            * F.col("n_common")
            / (F.col("n_common") + ranking.shrinkage),
        )
    )
    top_pairs = top_k_per_group(
        pairs, ["movie_id"], [desc_rounded(rank_score), "similar_id"], ranking.k
    )
    return top_pairs.select(
        "movie_id", "rank", "similar_id", "n_common", "similarity", "weight"
    )
