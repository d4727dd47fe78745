"""Single-pass approximate aggregations whose shuffle size is independent of user and movie cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import nearest_week, utc_year
from halfstar.functions.hashing import uniform

# 2 ** 14 registers give a standard error of about 0.8%.
_HLL_BITS = 14


def hashed_holdout(
    ratings: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Add a ``held_out`` flag based on a hash of the rating ID, so assignments are stable as the dataset grows."""
    return ratings.withColumn("held_out", uniform(seed, "rating_id") < fraction)


def estimate_weekly_reach(ratings: DataFrame) -> DataFrame:
    """Return weekly rating counts with approximate distinct counts of users, movies and cumulative users."""
    weekly_sketches = ratings.groupBy(nearest_week().alias("week")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
        F.hll_sketch_agg("movie_id", _HLL_BITS).alias("movies"),
    )
    cumulative_users = F.hll_union_agg("users").over(Window.orderBy("week"))
    return weekly_sketches.select(
        "week",
        "n",
        F.hll_sketch_estimate("users").alias("approx_users"),
        F.hll_sketch_estimate("movies").alias("approx_movies"),
        F.hll_sketch_estimate(cumulative_users).alias("approx_users_to_date"),
    )


def estimate_yearly_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Return approximate percentiles by year and ``pct``, with a rank error of at most ``n / accuracy``."""
    yearly_df = df.groupBy(utc_year().alias("year")).agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            value_col, [pct / 100 for pct in percentiles], accuracy
        ).alias("quantiles"),
    )
    entries = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles")).alias(
        "pct", value_col
    )
    return yearly_df.select("year", "n", entries).select("year", "pct", "n", value_col)


def find_frequent_movies(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all movies that account for at least ``min_share`` of the ratings at each rating level.

    False positives are possible, but never below 80% of ``min_share``. A frequent-items sketch with
    m counters overcounts by at most 3.5 / m of the rows. The sketch is sized to keep this error below
    a tenth of ``min_share``, and the threshold is set midway between 80% and 100% of ``min_share``.
    """
    top_k = int(2 / min_share)
    n_counters = int(40 / min_share)
    top_movies_by_level = ratings.groupBy(F.col("rating").alias("level")).agg(
        F.count("*").alias("n_level"),
        F.expr(f"approx_top_k(movie_id, {top_k}, {n_counters}) AS frequent"),
    )
    return top_movies_by_level.select(
        "level", F.inline("frequent").alias("movie_id", "approx_n"), "n_level"
    ).filter(F.col("approx_n") >= 0.9 * min_share * F.col("n_level"))
