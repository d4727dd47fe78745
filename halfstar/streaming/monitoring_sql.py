"""DuckDB reference queries for the final output of the monitoring jobs."""

from halfstar.plans.inputs_sql import EVENTS, LEVELS, RATED, model, trial
from halfstar.plans.models_sql import SCORED_REQUESTS

STREAM_MODEL_ERROR = f"""
WITH {RATED}, {EVENTS}, {model(trial("rated"), trial("feed"), list(LEVELS))}
SELECT week, count(*) AS n, count(*) FILTER (n_user IS NULL OR n_movie IS NULL) AS n_cold,
    avg(rating - fallback) AS bias, sqrt(avg((rating - fallback) ^ 2)) AS rmse, rmse < 0.8649 AS meets_target
FROM scored GROUP BY week"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {SCORED_REQUESTS}, {EVENTS}
SELECT request_id, event_id, feed.ts - scored.ts AS wait_seconds, fallback AS prediction, rating,
    rating - fallback AS error
FROM scored JOIN feed USING (user_id, movie_id) WHERE wait_seconds BETWEEN 0 AND 604800"""
