"""DuckDB reference queries for the serving jobs whose results can be expressed in SQL."""

from halfstar.plans.inputs_sql import EVENTS, LEVELS, RATED, RMSE, model

_TRAINING_ROWS = """
SELECT *, unnest([0, 1]) AS trial, 5 AS lam FROM rated
UNION ALL BY NAME SELECT *, 1 AS trial, 5 AS lam FROM dated WHERE NOT is_recent"""

RETRAIN_AND_PROMOTE_MODEL = f"""
WITH {RATED}, {EVENTS},
dated AS (SELECT *, received_at > max(received_at) OVER () - INTERVAL 28 DAY AS is_recent FROM feed),
{model(_TRAINING_ROWS, "SELECT *, unnest([0, 1]) AS trial, 5 AS lam FROM dated WHERE is_recent", list(LEVELS))},
errors AS (
    SELECT trial, count(*) AS n_holdout, count(*) FILTER (n_user IS NULL OR n_movie IS NULL) AS n_cold, {RMSE} AS rmse
    FROM (SELECT * REPLACE (fallback AS prediction) FROM scored) GROUP BY trial)
SELECT model, coalesce(n_fit, 0) AS n_fit, coalesce(n_holdout, 0) AS n_holdout, coalesce(n_cold, 0) AS n_cold,
    rmse, rmse < 0.8649 AS meets_target, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, trial) = 1 AS in_service
FROM (VALUES (0, 'current'), (1, 'candidate')) names (trial, model)
LEFT JOIN mean USING (trial) LEFT JOIN errors USING (trial)"""

POINT_IN_TIME_SCORES = f"""
WITH {RATED}, {EVENTS},
known AS MATERIALIZED (
    SELECT user_id, movie_id, rating, ts * 1000000 AS since FROM rated
    UNION ALL SELECT user_id, movie_id, rating, epoch_us(received_at) FROM feed),
overall AS (
    SELECT since, sum(count(*)) OVER so_far AS n_known, sum(sum(rating)) OVER so_far / n_known AS mu
    FROM known GROUP BY since WINDOW so_far AS (ORDER BY since)),
per_movie AS MATERIALIZED (
    SELECT movie_id, since, sum(count(*)) OVER so_far AS n, sum(sum(rating)) OVER so_far AS total
    FROM known GROUP BY movie_id, since WINDOW so_far AS (PARTITION BY movie_id ORDER BY since)),
asked AS MATERIALIZED (
    SELECT requests.*, n_known, mu FROM (SELECT DISTINCT *, ts * 1000000 AS moment FROM score_requests) requests
    ASOF LEFT JOIN overall ON moment > since),
histories AS MATERIALIZED (
    SELECT request_id, moment, mu, known.movie_id, rating
    FROM asked JOIN known ON asked.user_id = known.user_id AND since < moment),
users AS (
    SELECT request_id, count(*) AS n_user, sum(rating - mu - (total - n * mu) / (n + 5)) / (count(*) + 5) AS effect
    FROM histories ASOF JOIN per_movie ON histories.movie_id = per_movie.movie_id AND moment > since
    GROUP BY request_id)
SELECT request_id, coalesce(n_known, 0)::BIGINT AS n_known, coalesce(n, 0)::BIGINT AS n_movie,
    coalesce(n_user, 0) AS n_user, mu, coalesce((total - n * mu) / (n + 5), 0) AS b_movie,
    coalesce(effect, 0) AS b_user, mu + b_movie + b_user AS prediction
FROM asked ASOF LEFT JOIN per_movie ON asked.movie_id = per_movie.movie_id AND moment > since
LEFT JOIN users USING (request_id)"""
