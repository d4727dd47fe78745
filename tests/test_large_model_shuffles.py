"""Test that jobs stay exact and use packed joins when the user and movie effects are too large to broadcast."""

import functools

import pytest
from halfstar.plans import models, models_sql
from tests import made_up
from tests.checking import (
    assert_tables_equal,
    run_sql,
    session_settings,
    track_shuffle_rows,
)
from tests.test_skewed_joins import LOW_BROADCAST_THRESHOLD_CONF


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write 30,000 ratings and 6000 requests from 300 users, spread evenly over 307 movies."""
    ratings = [
        (n // 100, n % 307, 1.0 + n * n % 13 % 5, n % 3 * made_up.WEEK)
        for n in range(30_000)
    ]
    return made_up.write_folder(
        tmp_path_factory.mktemp("dense"),
        ratings=made_up.add_row_ids(ratings),
        movies=[
            (movie, None, ["Heist|Road", "Ghost", None][movie % 3])
            for movie in range(300)
        ],
        score_requests=made_up.add_row_ids(
            (n % 310 or None, n % 311, n % 4 * made_up.WEEK) for n in range(6000)
        ),
    )


def test_unpacked_requests_are_shuffled_only_for_deduplication(
    spark, dense_dir, tmp_path
):
    models.fit_effects(spark, dense_dir, str(tmp_path))
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), track_shuffle_rows(
        spark
    ) as shuffle_counts:
        predictions = models.score_with_saved_model(
            spark, dense_dir, model_dir=f"{tmp_path}/model"
        )
    assert_tables_equal(
        predictions, run_sql(dense_dir, models_sql.SCORE_WITH_SAVED_MODEL)
    )
    assert sum(shuffle_counts) < 1.5 * 6000


def test_fit_does_not_shuffle_unpacked_ratings(spark, dense_dir):
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), track_shuffle_rows(
        spark
    ) as shuffle_counts:
        assert_tables_equal(
            models.fit_effects(spark, dense_dir),
            run_sql(dense_dir, models_sql.FIT_EFFECTS),
        )
    assert max(shuffle_counts) < 3000


def test_holdout_predictions_use_packed_joins(spark, dense_dir):
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        predictions = models.predict_ratings(spark, dense_dir)
        with track_shuffle_rows(spark) as shuffle_counts:
            assert_tables_equal(
                predictions, run_sql(dense_dir, models_sql.PREDICT_RATINGS)
            )
    assert sum(shuffle_counts) < 500
