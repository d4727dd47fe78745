from datetime import date

import pytest
from pyspark.sql import functions as F

from halfstar.operators.effects import ALL_EFFECTS, EffectModel, summarize_errors
from halfstar.operators.residual_sums import Folds, Penalties
from halfstar.operators.splits import Split
from halfstar.operators.sweep import compute_holdout_errors
from halfstar.operators.tuning import compute_penalty_curves
from halfstar.plans import models, models_sql
from halfstar.plans.inputs import load_model_rows, load_model_split
from halfstar.sources.tables import read_table
from tests import made_up
from tests.checking import assert_tables_equal, rows_of, run_sql

SCHEMA = "rating_id bigint, user_id bigint, movie_id bigint, rating double, week date, genres string"
FIRST = date(2020, 8, 2)
SECOND = date(2020, 8, 9)
THIRD = date(2020, 8, 16)

# Hand-calculated values for each penalty: the effects, sorted by level, followed by the test RMSE.
EXPECTED_BY_LAMBDA = {
    0: (
        [3 / 2, 1 / 4, -7 / 4],
        [1 / 8, 1 / 8, -1 / 4],
        [1 / 6, -1 / 6],
        [-1 / 8, 1 / 16],
        0.391977,
    ),
    1: (
        [1, 1 / 6, -7 / 6],
        [5 / 18, 1 / 18, -1 / 3],
        [17 / 72, -17 / 72],
        [2 / 9, -2 / 15],
        0.318671,
    ),
}


@pytest.fixture
def train(spark):
    rows = [
        (1, 10, 5.0, FIRST, None),
        (1, 20, 3.0, FIRST, "B"),
        (2, 10, 4.0, SECOND, None),
        (2, 30, 2.0, SECOND, "B"),
        (3, 20, 3.5, FIRST, "B"),
        (3, 30, 0.5, SECOND, "B"),
    ]
    return spark.createDataFrame(made_up.add_row_ids(rows), SCHEMA)


@pytest.fixture
def test(spark):
    rows = [
        (1, 30, 1.5, SECOND, "B"),
        (2, 20, 3.0, FIRST, "B"),
        (3, 10, 4.5, FIRST, None),
    ]
    return spark.createDataFrame(made_up.add_row_ids(rows, start=7), SCHEMA)


def make_split(train, test):
    return Split(
        train.withColumn("side", F.lit("train")).union(
            test.withColumn("side", F.lit("test"))
        )
    )


@pytest.mark.parametrize("lam", EXPECTED_BY_LAMBDA)
def test_effects_match_hand_calculated_values(train, test, lam):
    *expected_effects, expected_rmse = EXPECTED_BY_LAMBDA[lam]
    model = EffectModel.fit(train, ALL_EFFECTS, lam)
    assert (model.mu, model.n_ratings) == (3.0, 6)
    for lookup, expected in zip(model.tables.values(), expected_effects):
        assert [value for *_, value in rows_of(lookup.table)] == pytest.approx(expected)
    assert summarize_errors(model.predict(test)).first().rmse == pytest.approx(
        expected_rmse, abs=1e-6
    )


def test_penalty_sweep_matches_hand_calculated_values(train, test):
    curve = compute_penalty_curves(make_split(train, test), [ALL_EFFECTS], lams=[0, 1])
    curve = curve.select("lam", F.round("rmse", 6), "is_best")
    assert rows_of(curve) == [
        (0, EXPECTED_BY_LAMBDA[0][-1], False),
        (1, EXPECTED_BY_LAMBDA[1][-1], True),
    ]


def test_unseen_week_is_unscored_without_fallback(spark, train, test):
    test = test.union(spark.createDataFrame([(10, 1, 10, 4.0, THIRD, None)], SCHEMA))
    model = EffectModel.fit(train, ALL_EFFECTS, 1)
    assert rows_of(summarize_errors(model.predict(test))) == [(4, 1, None)]
    fallback = model.predict(test, unseen_as_zero=True).filter("rating_id = 10").first()
    assert (fallback.prediction, fallback.n_unseen) == (
        pytest.approx(3 + 1 + 5 / 18 + 2 / 9),
        1,
    )


def test_rmse_tie_selects_smallest_penalty(train, test):
    constant_dfs = [df.withColumn("rating", F.lit(3.5)) for df in (train, test)]
    curve = compute_penalty_curves(make_split(*constant_dfs), [ALL_EFFECTS])
    assert rows_of(curve.filter("is_best").select("lam", "rmse")) == [(0.0, 0.0)]


def test_splitting_hot_users_across_blocks_preserves_holdout_errors(spark, awkward_dir):
    df = load_model_rows(spark, awkward_dir).withColumn("fold", F.pmod("rating_id", 3))
    effect_orders = [ALL_EFFECTS, ("movie", "user", "genres", "week")]
    sweep_args = (
        effect_orders,
        [Penalties.shared(0), Penalties(2, 7, 3)],
        Folds(range(3)),
    )
    assert_tables_equal(
        compute_holdout_errors(df, *sweep_args, block_rows=320),
        compute_holdout_errors(df, *sweep_args),
    )


def test_tuned_model_is_saved_with_tuning_curve(
    spark, awkward_dir, awkward_split, tmp_path
):
    result = models.model_reg_week(
        spark, awkward_dir, str(tmp_path), awkward_split
    ).first()
    saved_model = EffectModel.load(spark, f"{tmp_path}/model")
    metrics = summarize_errors(
        saved_model.predict(load_model_split(spark, awkward_dir, awkward_split).test)
    ).first()
    assert (saved_model.lam, metrics.rmse) == (result.lam, pytest.approx(result.rmse))
    assert read_table(spark, tmp_path, "tuning_curves").count() == 41


def test_saved_model_scores_without_training_data(spark, awkward_dir, tmp_path):
    models.fit_effects(spark, awkward_dir, str(tmp_path / "fitted"))
    no_ratings_dir = made_up.write_folder(
        tmp_path / "data", **made_up.make_edge_case_tables() | {"ratings": []}
    )
    predictions = models.score_with_saved_model(
        spark, no_ratings_dir, model_dir=str(tmp_path / "fitted/model")
    )
    assert_tables_equal(
        predictions, run_sql(awkward_dir, models_sql.SCORE_WITH_SAVED_MODEL)
    )


def test_fit_with_output_folder_writes_each_table_once(
    spark, train, tmp_path, monkeypatch
):
    original_parquet = type(train.write).parquet
    written_tables = []

    def spy_parquet(writer, path, **options):
        written_tables.append(
            path.rpartition("/")[2].partition("-")[0].removesuffix(".parquet")
        )
        original_parquet(writer, path, **options)

    expected = EffectModel.fit(train, ALL_EFFECTS, 1)
    monkeypatch.setattr(type(train.write), "parquet", spy_parquet)
    fitted = EffectModel.fit(train, ALL_EFFECTS, 1, folder=str(tmp_path))
    # The only scratch table ("table") holds the sums grouped by week and genres.
    assert written_tables == ["movie", "user", "table", "week", "genres"]
    for model in fitted, EffectModel.load(spark, str(tmp_path)):
        assert_tables_equal(model.to_table(), expected.to_table())


def test_refit_is_atomic_and_does_not_affect_loaded_models(spark, train, tmp_path):
    model_dir = str(tmp_path)
    effects = ["movie", "user"]
    original_rows = rows_of(
        EffectModel.fit(train, effects, 0, folder=model_dir).to_table()
    )
    with pytest.raises(Exception, match="stopped by the test"):
        failing_df = train.withColumn(
            "user_id", F.raise_error("stopped by the test").cast("bigint")
        )
        EffectModel.fit(failing_df, effects, 9, folder=model_dir)
    loaded_model = EffectModel.load(spark, model_dir)
    assert loaded_model.lam == 0

    refit_rows = rows_of(
        EffectModel.fit(train, effects, 1, folder=model_dir).to_table()
    )
    assert (
        rows_of(loaded_model.to_table())
        == original_rows
        != refit_rows
        == rows_of(EffectModel.load(spark, model_dir).to_table())
    )


def test_partially_written_model_fails_to_load(spark, tmp_path):
    (tmp_path / "model.json").touch()
    with pytest.raises(FileNotFoundError):
        EffectModel.load(spark, str(tmp_path))
