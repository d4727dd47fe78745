"""Tests for computing the holdout RMSE of many additive model variants from ratings partitioned by user."""

import itertools

import numpy as np
import pytest

from halfstar.operators.effects import ALL_EFFECTS, LEVEL_COLUMNS, model_name
from halfstar.operators.family import make_variant
from halfstar.operators.splits import Split
from halfstar.operators.tuning import compare_effect_orders
from halfstar.operators.variant_errors import compute_variant_errors
from tests.checking import session_settings, track_shuffle_rows


@pytest.fixture
def rows(spark):
    return spark.range(6000).selectExpr(
        "if(id % 3 = 0, -1, pmod(hash(id, 1), 150)) AS user_id",
        "pmod(hash(id, 2), 150) AS movie_id",
        "date_from_unix_date(7 * pmod(hash(id, 3), 9)) AS week",
        "array('Heist', 'Ghost', NULL)[movie_id % 3] AS genres",
        "1D + pmod(hash(id, 4), 5) AS rating",
        "if(id % 5 = 0, 'test', 'train') AS side",
    )


def compute_holdout_rmse(ratings_pdf, effects, lam):
    is_train = ratings_pdf.side == "train"
    residuals = ratings_pdf.rating - ratings_pdf.rating[is_train].mean()
    for effect in effects:
        level = ratings_pdf[LEVEL_COLUMNS[effect]].map(str)
        residuals -= (residuals * is_train).groupby(level).transform("sum") / (
            is_train.groupby(level).transform("sum") + lam
        )
    return np.sqrt((residuals[~is_train] ** 2).mean())


def test_all_effect_orders_match_reference_and_shuffle_ratings_once(spark, rows):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}
    ), track_shuffle_rows(spark) as row_counts:
        actual = dict(compare_effect_orders(Split(rows)).collect())
    ratings_pdf = rows.toPandas()
    orders = itertools.permutations(ALL_EFFECTS)
    assert actual == pytest.approx(
        {
            model_name(order): compute_holdout_rmse(ratings_pdf, order, 5)
            for order in orders
        },
        abs=1e-12,
    )
    assert [count for count in row_counts if count > 3000] == [6000]


def test_large_user_is_not_split_across_blocks_and_unseen_level_gives_null_rmse(rows):
    split = Split(rows.where("movie_id > 0 OR side = 'test'"))
    variants = {
        "seen": make_variant(["week", "user", "genres"], 0),
        "unseen": make_variant(["user", "movie"], 0),
    }
    actual = dict(
        compute_variant_errors(
            split.train, split.test, variants, block_rows=2000
        ).collect()
    )
    expected = compute_holdout_rmse(
        split.rows.toPandas(), ["week", "user", "genres"], 0
    )
    assert actual == {"seen": pytest.approx(expected, abs=1e-12), "unseen": None}
