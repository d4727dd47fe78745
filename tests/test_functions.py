from datetime import date

import pytest
from pyspark.sql import functions as F

from halfstar.functions.dates import nearest_week, utc_year
from halfstar.functions.metrics import rmse
from halfstar.functions.scale import is_valid


def evaluate_column(spark, schema, values, column):
    return [
        row[0]
        for row in spark.createDataFrame([(value,) for value in values], schema)
        .select(column)
        .collect()
    ]


def test_timestamps_round_to_nearest_sunday(spark):
    week_by_ts = {
        1596931200: date(2020, 8, 9),
        1597233599: date(2020, 8, 9),
        1597233600: date(2020, 8, 16),
        0: date(1970, 1, 4),
        -43201: date(1969, 12, 28),
        None: None,
    }
    assert evaluate_column(spark, "ts bigint", week_by_ts, nearest_week()) == list(
        week_by_ts.values()
    )


def test_years_change_at_utc_midnight(spark):
    assert evaluate_column(
        spark, "ts bigint", [1609459199, 1609459200], utc_year()
    ) == [2020, 2021]


def test_is_valid_never_returns_null(frame):
    ratings = [0.5, 5.0, 0.0, 5.5, 3.7, float("nan"), None]
    rows = [(1, 1, 1, rating, 0) for rating in ratings]
    rows += [(1, None, 1, 3.0, 0), (1, 1, None, 3.0, 0), (1, 1, 1, 3.0, None)]
    assert [row[0] for row in frame("ratings", rows).select(is_valid()).collect()] == [
        True,
        True,
    ] + [False] * 8


def test_rmse_is_null_if_any_prediction_is_null(spark):
    df = spark.createDataFrame(
        [(4.0, 3.0), (1.0, 4.0), (2.0, None)], "rating double, prediction double"
    )
    assert df.agg(rmse()).first()[0] is None
    assert df.filter(F.col("prediction").isNotNull()).agg(rmse()).first()[
        0
    ] == pytest.approx(5**0.5)
