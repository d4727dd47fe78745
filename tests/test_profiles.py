from datetime import date, timedelta

import numpy as np
import pytest

from halfstar.operators import profiles, trend
from tests import made_up
from tests.checking import rows_of


def make_weekly_df(spark, mean_by_week):
    rows = [
        (date(2020, 1, 5) + timedelta(weeks=week), float(value))
        for week, value in mean_by_week.items()
    ]
    return spark.createDataFrame(rows, "week date, mean_rating double")


def test_bins_are_right_closed_and_gaps_are_zero_filled(spark):
    df = spark.createDataFrame([(1.0,), (1.25,), (2.0,)], "value double")
    assert rows_of(profiles.aggregate_by_bin(df, "value")) == [
        (1.0, 2),
        (1.5, 0),
        (2.0, 1),
    ]


@pytest.mark.parametrize(
    "stars", [[0.5, 4.0] * 7, [3.5] * 3], ids=["on both ends", "all equal"]
)
def test_one_sd_bounds_are_inclusive(frame, stars):
    ratings = frame(
        "ratings", made_up.add_row_ids((1, 1, rating, 0) for rating in stars)
    )
    assert profiles.summarize_ratings(ratings).first().pct_within == 100
    assert profiles.filter_within_one_sd(ratings).count() == len(stars)


def test_null_and_empty_genres_are_distinct_levels(frame):
    ratings = frame(
        "ratings", made_up.add_row_ids((1, movie, 3.0, 0) for movie in range(4))
    )
    movies = frame(
        "movies",
        [(0, "a", ""), (1, "b", None), (2, "c", "Road"), (9, "never rated", "Heist")],
    )
    assert profiles.count_distinct_levels(ratings, movies).first().n_genres == 3
    profile = profiles.profile_genre_combinations(
        profiles.compute_movie_moments(ratings), movies
    ).select("rank", "genres", "n", "se")
    assert rows_of(profile) == [
        (1, "", 1, None),
        (2, "Road", 1, None),
        (3, None, 2, 0.0),
    ]


def test_smoother_reproduces_parabola(spark):
    parabola = np.polynomial.Polynomial([3, 0.02, -0.0004])
    weeks = [0, 1, 2, 5, 6, 9, 20, 21, 30, 44, 45, 60]
    curve = trend.compute_trend_curve(
        make_weekly_df(spark, {week: parabola(week) for week in weeks})
    ).toPandas()
    np.testing.assert_allclose(
        curve.sort_values("point").trend, parabola(np.linspace(0, 60, 80))
    )


@pytest.mark.parametrize(
    ("n_weeks", "n_rows", "n_trends"), [(1, 0, 0), (2, 80, 0), (5, 80, 0), (7, 80, 80)]
)
def test_trend_or_band_is_undefined_with_too_few_weeks(
    spark, n_weeks, n_rows, n_trends
):
    band = trend.compute_trend_band(
        make_weekly_df(spark, {week: week % 3 for week in range(n_weeks)})
    )
    assert rows_of(band.selectExpr("count(*)", "count(trend)", "count(se)")) == [
        (n_rows, n_trends, 0)
    ]
