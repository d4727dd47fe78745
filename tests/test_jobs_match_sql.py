"""Test that every job with a reference SQL query returns the same result as that query."""

import importlib.util
import inspect

import pytest

from halfstar.cli import JOBS
from tests import made_up
from tests.checking import assert_tables_equal, run_sql


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


SQL_BY_JOB = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}


def check(spark, name, data_dir, split_dir=None):
    job = JOBS[name]
    options = (
        {"split_dir": split_dir}
        if "split_dir" in inspect.signature(job).parameters
        else {}
    )
    assert_tables_equal(
        job(spark, data_dir, **options),
        run_sql(data_dir, SQL_BY_JOB[name]),
        tolerance=1e-7,
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_edge_cases(spark, awkward_dir, awkward_split, name):
    check(spark, name, awkward_dir, awkward_split)


@pytest.mark.parametrize(
    "name", ["model_leaderboard", "rating_quality_audit", "rating_trend_band"]
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", ["development_split", "fit_effects", "lambda_sweep"])
def test_matches_sql_with_broadcast_disabled(spark, awkward_dir, awkward_split, name):
    check(spark, name, awkward_dir, awkward_split)


@pytest.mark.parametrize(
    "name",
    [
        "exploration_report",
        "model_leaderboard",
        "rating_quality_audit",
        "score_with_saved_model",
        "yearly_backtest",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


def test_matches_sql_when_test_weeks_are_missing_from_train(spark, tmp_path):
    ratings = made_up.make_synthetic_ratings(20, 20, 0.9)
    unique_week_ratings = [
        (*fields, week * made_up.WEEK) for week, (*fields, _) in enumerate(ratings)
    ]
    check(
        spark,
        "model_leaderboard",
        made_up.write_folder(
            tmp_path, ratings=made_up.add_row_ids(unique_week_ratings)
        ),
    )


def test_matches_sql_with_empty_training_set(spark, tmp_path):
    check(
        spark,
        "model_final",
        made_up.write_folder(
            tmp_path, ratings=made_up.add_row_ids([(1, 1, 3.0, 0)] * 2)
        ),
    )
