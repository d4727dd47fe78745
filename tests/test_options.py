"""Test that jobs honor non-default options, whether passed directly or on the command line."""

import math

import pytest

from halfstar.cli import main
from halfstar.plans import evaluation, exploration, models, preparation
from halfstar.plans.inputs import read_valid_ratings
from tests.checking import rows_of


def run(spark, folder, *cli_args):
    main([*cli_args, "--result", str(folder / "result")])
    return spark.read.parquet(str(folder / "result")).toPandas()


def test_custom_penalties(spark, awkward_dir, awkward_split, tmp_path):
    curves = run(
        spark,
        tmp_path,
        "lambda_sweep",
        awkward_dir,
        "--split-dir",
        awkward_split,
        "--lams",
        "3",
        "40",
    )
    assert sorted(curves.lam) == [3] * 4 + [40] * 4
    assert rows_of(
        evaluation.cross_validate_lambda(spark, awkward_dir, lams=[40]).select("lam")
    ) == [(40,)]
    leaderboard = models.model_leaderboard(
        spark, awkward_dir, split_dir=awkward_split, lams=[11]
    ).toPandas()
    assert set(leaderboard.lam.dropna()) == {0, 11} and leaderboard.rmse.notna().all()


def test_custom_split_fractions(spark, awkward_dir, tmp_path):
    split = run(
        spark,
        tmp_path,
        "development_split",
        awkward_dir,
        "--validation-share",
        "1/4",
        "--test-share",
        "0.4",
    )
    assert (split.side == "validation").mean() == pytest.approx(0.25, abs=0.01)
    assert (split.side == "train").mean() == pytest.approx(0.75 * 0.6, abs=0.01)
    strata = (
        preparation.stratified_split(spark, awkward_dir, share=0.3)
        .toPandas()
        .groupby("stratum")
        .held_out
    )
    assert strata.sum().tolist() == [math.ceil(3 * n / 10) for n in strata.size()]


def test_custom_rating_levels_and_top_k(spark, awkward_dir, tmp_path):
    ranking = run(
        spark,
        tmp_path,
        "most_rated_at_level",
        awkward_dir,
        "--levels",
        "1",
        "3",
        "5",
        "--k",
        "1",
    )
    assert sorted(zip(ranking.level, ranking["rank"])) == [(1, 1), (3, 1), (5, 1)]


def test_custom_bin_width(spark, awkward_dir):
    ratings = read_valid_ratings(spark, awkward_dir).toPandas().rating
    expected = [
        (centre, ((ratings > centre - 1) & (ratings <= centre + 1)).sum())
        for centre in (0, 2, 4)
    ]
    assert (
        rows_of(exploration.rating_histogram(spark, awkward_dir, bin_width=2))
        == expected
    )
