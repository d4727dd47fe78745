from pyspark.sql import functions as F

from halfstar.operators.residual_sums import Folds, Penalties, level_sums
from halfstar.plans.inputs import read_valid_ratings
from tests.checking import assert_tables_equal, track_shuffle_rows
from tests.test_skewed_joins import shuffled_to_meet


def test_sweep_movie_join_shuffles_only_ratings_of_rare_movies(spark, skewed_dir):
    ratings_df = read_valid_ratings(spark, skewed_dir).withColumn(
        "fold", F.expr("int(rating_id % 3)")
    )
    sweep_args = ratings_df, [], [Penalties.shared(5.0)], Folds([0]), 10_000
    expected = level_sums(*sweep_args).table
    with shuffled_to_meet(spark, "movie_id") as shuffled_tables:
        assert_tables_equal(level_sums(*sweep_args).table, expected)
    assert sum(map(len, shuffled_tables)) == 600


def test_ratings_are_packed_before_shuffling_to_user_blocks(spark):
    columns = (
        "id AS rating_id",
        "id div 400 AS user_id",
        "id % 23 AS movie_id",
        "3D AS rating",
        "int(id % 4) AS fold",
    )
    with track_shuffle_rows(spark) as row_counts:
        sums = level_sums(
            spark.range(20_000).selectExpr(*columns),
            [],
            [Penalties.shared(5.0)],
            Folds([0]),
            10_000,
        )
    assert sums.table.select("n_fit", "n_held", "held_sum").collect() == [
        (15_000, 5000, 0.0)
    ]
    assert sum(row_counts) < 1000
