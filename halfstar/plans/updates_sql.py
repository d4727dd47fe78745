"""DuckDB reference queries for the incremental update jobs."""

from halfstar.plans.inputs_sql import BASELINE_ON_ALL, EVENTS, RATED, model, trial

_LOG_AND_FEED = f"""{RATED}, {EVENTS},
everything AS (
    SELECT user_id, movie_id, rating, ts, 'log' AS source, rating_id AS id FROM rated
    UNION ALL SELECT user_id, movie_id, rating, ts, 'feed', event_id FROM feed)"""

MERGE_RATING_FEED = f"""
WITH {_LOG_AND_FEED}
SELECT * EXCLUDE (id) FROM everything
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, source, id DESC) = 1"""

_EFFECTS = """
SELECT 'movie' AS effect, level AS id, n, value FROM movie_effects
UNION ALL SELECT 'user', level, n, value FROM user_effects"""

REFRESH_EFFECTS = f"""
SELECT effect, id, later.n, later.value, later.value - earlier.value AS shift
FROM (WITH {_LOG_AND_FEED}, {model(trial("everything"), trial("everything"), ["movie", "user"])} {_EFFECTS}) later
LEFT JOIN (WITH {BASELINE_ON_ALL} {_EFFECTS}) earlier USING (effect, id)"""
