"""DuckDB reference queries for the model jobs."""

from halfstar.plans.inputs_sql import (
    FULL_ON_TEST,
    LAMS,
    LEVELS,
    N_UNSCORED,
    RATED,
    RMSE,
    SPLIT,
    WEEK,
    model,
    trial,
)


def error_curve_sql(model_name: str, lams: str = LAMS) -> str:
    """Build a query for a model's test RMSE at each penalty. ``model_name`` lists its effects, e.g. ``movie+user``."""
    effects = [effect for effect in model_name.split("+") if effect != "none"]
    return f"""
WITH {model(trial("train", lams), trial("test", lams), effects)}
SELECT lam::DOUBLE AS lam, coalesce(n_test, 0) AS n_test, coalesce(n_unscored, 0) AS n_unscored, rmse
FROM (SELECT {lams} AS lam)
LEFT JOIN (SELECT lam, count(*) AS n_test, {N_UNSCORED} AS n_unscored, {RMSE} AS rmse FROM scored GROUP BY lam)
USING (lam)"""


def _unregularized_sql(method: str, model_name: str) -> str:
    return f"SELECT '{method}' AS method, * EXCLUDE (lam) FROM ({error_curve_sql(model_name, '0')})"


def _tuned_sql(method: str, model_name: str) -> str:
    best_lam_sql = (
        f"FROM ({error_curve_sql(model_name)}) ORDER BY rmse NULLS LAST, lam LIMIT 1"
    )
    return f"SELECT '{method}' AS method, * REPLACE (if(rmse IS NULL, NULL, lam) AS lam) FROM ({best_lam_sql})"


_MEAN = """
SELECT 'Simple average' AS method, *, (SELECT count(*) FROM test) AS n_test,
    (SELECT sqrt(avg((rating - mu) ^ 2)) FROM test) AS rmse
FROM (SELECT avg(rating) AS mu, count(*) AS n_train FROM train)"""
_MOVIE_USER = _unregularized_sql("Film and user effects", "movie+user")
_WEEK = _unregularized_sql("Film, user, and time effects", "movie+user+week")
_GENRES = _unregularized_sql("Film, user, and genre effects", "movie+user+genres")
_FULL = _unregularized_sql(
    "Film, user, time, and genre effects", "movie+user+week+genres"
)
_REG_MOVIE_USER = _tuned_sql("Regularized film and user effects", "movie+user")
_REG_GENRES = _tuned_sql(
    "Regularized film, user, and genre effects", "movie+user+genres"
)
_REG_WEEK = _tuned_sql("Regularized film, user, and time effects", "movie+user+week")
_REG_FULL = _tuned_sql(
    "Regularized film, user, time, and genre effects", "movie+user+week+genres"
)

_CHOSEN = "(SELECT lam FROM chosen)"
_TRAIN_MEAN = "(SELECT avg(rating) FROM train)"
_FINAL = f"""
WITH chosen AS MATERIALIZED ({_REG_FULL}),
{model(trial("dev", _CHOSEN), trial("validation", _CHOSEN), list(LEVELS), mu=_TRAIN_MEAN)}
SELECT 'Final model' AS method, {_CHOSEN} AS lam, {_TRAIN_MEAN} AS mu, (SELECT count(*) FROM dev) AS n_dev,
    count(*) AS n_validation, {N_UNSCORED} AS n_unscored, {RMSE} AS rmse, rmse < 0.8649 AS meets_target
FROM scored"""

MODEL_MEAN = f"WITH {SPLIT} {_MEAN}"
MODEL_MOVIE_USER = f"WITH {SPLIT} {_MOVIE_USER}"
MODEL_WEEK = f"WITH {SPLIT} {_WEEK}"
MODEL_GENRES = f"WITH {SPLIT} {_GENRES}"
MODEL_FULL = f"WITH {SPLIT} {_FULL}"
MODEL_REG_MOVIE_USER = f"WITH {SPLIT} {_REG_MOVIE_USER}"
MODEL_REG_GENRES = f"WITH {SPLIT} {_REG_GENRES}"
MODEL_REG_WEEK = f"WITH {SPLIT} {_REG_WEEK}"
MODEL_REG_FULL = f"WITH {SPLIT} {_REG_FULL}"
MODEL_FINAL = f"WITH {SPLIT} FROM ({_FINAL})"

LEADERBOARD_FROM_SPLIT = f"""
SELECT 1 AS step, method, NULL::DOUBLE AS lam, 'test' AS scored_on, n_test AS n_holdout, rmse FROM ({_MEAN})
UNION ALL SELECT 2, method, 0, 'test', n_test, rmse FROM ({_MOVIE_USER})
UNION ALL SELECT 3, method, 0, 'test', n_test, rmse FROM ({_WEEK})
UNION ALL SELECT 4, method, 0, 'test', n_test, rmse FROM ({_GENRES})
UNION ALL SELECT 5, method, 0, 'test', n_test, rmse FROM ({_FULL})
UNION ALL SELECT 6, method, lam, 'test', n_test, rmse FROM ({_REG_MOVIE_USER})
UNION ALL SELECT 7, method, lam, 'test', n_test, rmse FROM ({_REG_GENRES})
UNION ALL SELECT 8, method, lam, 'test', n_test, rmse FROM ({_REG_WEEK})
UNION ALL SELECT 9, method, lam, 'test', n_test, rmse FROM ({_REG_FULL})
UNION ALL SELECT 10, method, lam, 'validation', n_validation, rmse FROM ({_FINAL})"""

MODEL_LEADERBOARD = f"WITH {SPLIT} {LEADERBOARD_FROM_SPLIT}"

PREDICT_RATINGS = f"""
WITH {FULL_ON_TEST}
SELECT rating_id, rating, b_movie, b_user, b_week, b_genres, prediction, (rating - prediction) ^ 2 AS squared_error
FROM scored"""

FIT_EFFECTS = f"""
WITH {RATED}, {model(trial("rated"), trial("rated"), list(LEVELS))}
SELECT 'mean' AS effect, NULL::VARCHAR AS level, count(*) AS n, avg(rating) AS value FROM rated
UNION ALL SELECT 'movie', level::VARCHAR, n, value FROM movie_effects
UNION ALL SELECT 'user', level::VARCHAR, n, value FROM user_effects
UNION ALL SELECT 'week', level::VARCHAR, n, value FROM week_effects
UNION ALL SELECT 'genres', level, n, value FROM genres_effects"""

SCORED_REQUESTS = f"""{RATED},
requests AS (
    SELECT DISTINCT score_requests.*, genres, {WEEK} AS week FROM score_requests LEFT JOIN movies USING (movie_id)),
{model(trial("rated"), trial("requests"), list(LEVELS))}"""

SCORE_WITH_SAVED_MODEL = f"WITH {SCORED_REQUESTS} SELECT request_id, fallback AS prediction, n_unseen FROM scored"
