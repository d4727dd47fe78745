"""DuckDB reference queries for the tuning and diagnostic jobs."""

import itertools
from collections.abc import Iterable, Sequence

from halfstar.plans.inputs_sql import (
    FULL_ON_TEST,
    LAMS,
    LEVELS,
    RATED,
    RMSE,
    SINGLE_GENRES,
    SPLIT,
    model,
    smoother_sql,
    trial,
)
from halfstar.plans.models_sql import error_curve_sql


def _error_curves_sql(models: Iterable[Sequence[str]], lams: str) -> str:
    names = ("+".join(effects) or "none" for effects in models)
    return " UNION ALL ".join(
        f"SELECT '{name}' AS model, lam, rmse FROM ({error_curve_sql(name, lams)})"
        for name in names
    )


def _is_best_sql(metric: str, tiebreakers: str, partition_clause: str = "") -> str:
    return f"{metric} IS NOT NULL AND row_number() OVER ({partition_clause} ORDER BY {metric} NULLS LAST, {tiebreakers}) = 1 AS is_best"


_SWEEP_MODELS = [
    ["movie", "user", *extra_effects]
    for extra_effects in ([], ["genres"], ["week"], ["week", "genres"])
]
LAMBDA_SWEEP = f"WITH {SPLIT} SELECT *, {_is_best_sql('rmse', 'lam', 'PARTITION BY model')} FROM ({_error_curves_sql(_SWEEP_MODELS, LAMS)})"

_EFFECT_SUBSETS = [
    subset for size in range(5) for subset in itertools.combinations(LEVELS, size)
]
EFFECT_ABLATION = f"""
WITH {SPLIT}, errors AS MATERIALIZED ({_error_curves_sql(_EFFECT_SUBSETS, "5")})
SELECT model, rmse, (SELECT rmse FROM errors WHERE model = 'none') - rmse AS gain FROM errors"""

EFFECT_ORDER_COMPARISON = f"WITH {SPLIT} SELECT model, rmse FROM ({_error_curves_sql(itertools.permutations(LEVELS), '5')})"

_PENALTY_PAIRS = "SELECT *, unnest(range(11)) AS trial FROM (SELECT *, unnest(range(11)) AS lam FROM {})"
SEPARATE_LAMBDA_GRID = f"""
WITH {SPLIT}, {model(_PENALTY_PAIRS.format("train"), _PENALTY_PAIRS.format("test"), ["movie", "user"], penalties={"user": "trial"})}
SELECT lam::INTEGER AS lam_movie, trial::INTEGER AS lam_user, rmse, {_is_best_sql("rmse", "lam, trial")}
FROM ({_PENALTY_PAIRS.format("(SELECT 1)")})
LEFT JOIN (SELECT lam, trial, {RMSE} AS rmse FROM scored GROUP BY lam, trial) USING (lam, trial)"""

CROSS_VALIDATE_LAMBDA = f"""
WITH {RATED},
folded AS (
    SELECT user_id, movie_id, week, genres, rating,
        ('0x' || md5('fold:1:' || rating_id)[:8])::BIGINT % 5 AS fold, {LAMS} AS lam
    FROM rated),
trials AS (SELECT *, unnest(range(5)) AS trial FROM folded),
{model("FROM trials WHERE fold <> trial", "FROM trials WHERE fold = trial", list(LEVELS))},
errors AS (SELECT lam, sqrt(avg((rating - fallback) ^ 2)) AS rmse FROM scored GROUP BY lam, trial)
SELECT lam, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse, {_is_best_sql("avg(rmse)", "lam")}
FROM (SELECT {LAMS} AS lam) LEFT JOIN errors USING (lam) GROUP BY lam"""

YEARLY_BACKTEST = f"""
WITH {RATED},
trials AS (SELECT *, 5 AS lam, unnest((SELECT list(DISTINCT year) FROM rated)) AS trial FROM rated),
{model("FROM trials WHERE year < trial", "FROM trials WHERE year = trial", ["movie", "user", "genres"])}
SELECT year, n_fit, count(*) AS n_scored, count(*) FILTER (n_movie IS NULL OR n_user IS NULL) AS n_cold,
    sqrt(avg((rating - fallback) ^ 2)) AS rmse, sqrt(avg((rating - mu) ^ 2)) AS baseline_rmse
FROM scored WHERE n_fit > 0 GROUP BY year, n_fit"""

MODEL_SMOOTH_TIME = f"""
WITH {SPLIT}, {model(trial("train"), trial("test"), ["movie", "user"])},
{smoother_sql("SELECT epoch(week) AS x, avg(residual) AS y FROM left_2 GROUP BY week", "SELECT epoch(week) AS g FROM test")}
SELECT count(*) AS n_test, count(*) - count(prediction) AS n_unscored, {RMSE} AS rmse
FROM (SELECT rating, prediction + trend AS prediction FROM scored LEFT JOIN smoothed ON g = epoch(week))"""

ERROR_BY_SUPPORT = f"""
WITH {SPLIT}, {model(trial("train", "unnest([0, 5])"), trial("test", "unnest([0, 5])"), ["movie", "user"])}
SELECT dimension, (2 ^ floor(log2(n_train + 0.5)))::BIGINT AS support, count(*) FILTER (lam = 0) AS n,
    sqrt(avg((rating - prediction) ^ 2) FILTER (lam = 0)) AS rmse_plain,
    sqrt(avg((rating - prediction) ^ 2) FILTER (lam = 5)) AS rmse_shrunk
FROM (SELECT *, unnest(['movie', 'user']) AS dimension, unnest([n_movie, n_user]) AS n_train FROM scored)
GROUP BY dimension, support"""

ERROR_BY_GENRE = f"""
WITH {FULL_ON_TEST}
SELECT genre, count(*) AS n, avg(rating - prediction) AS bias, {RMSE} AS rmse
FROM (SELECT *, {SINGLE_GENRES} AS genre FROM scored WHERE prediction IS NOT NULL) GROUP BY genre"""

LARGEST_ERRORS = f"""
WITH {FULL_ON_TEST}
SELECT row_number() OVER (ORDER BY round(abs(rating - prediction), 9) DESC, rating_id)::INTEGER AS rank,
    rating_id, user_id, movie_id, title, rating, prediction, rating - prediction AS error, n_movie AS n_train
FROM scored WHERE prediction IS NOT NULL QUALIFY rank <= 100"""

PREDICTION_CALIBRATION = f"""
WITH {FULL_ON_TEST}, binned AS (SELECT *, ceil(2 * prediction - 0.5)::BIGINT AS number FROM scored)
SELECT number / 2 AS bin, count(rating) AS n, avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
    count(*) FILTER (prediction < 0.5 OR prediction > 5) AS n_off_scale
FROM (SELECT unnest(generate_series(min(number), max(number))) AS number FROM binned)
LEFT JOIN binned USING (number) GROUP BY number"""

MODEL_GAIN_SIGNIFICANCE = f"""
WITH {FULL_ON_TEST},
gains AS (
    SELECT unnest({list(LEVELS)}) AS effect,
        (rating - unnest([mu, mu + b_movie, mu + b_movie + b_user, prediction - b_genres])) ^ 2
        - (rating - unnest([mu + b_movie, mu + b_movie + b_user, prediction - b_genres, prediction])) ^ 2 AS gain
    FROM scored WHERE prediction IS NOT NULL)
SELECT effect, count(gain) AS n, avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(n) AS se, mean_gain > 2 * se AS helps
FROM (SELECT unnest({list(LEVELS)}) AS effect) LEFT JOIN gains USING (effect) GROUP BY effect"""
