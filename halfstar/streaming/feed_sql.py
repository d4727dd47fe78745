"""DuckDB reference queries for the final output of the feed jobs."""

from halfstar.plans.inputs_sql import EVENTS

STREAM_ENRICH_FEED = f"WITH {EVENTS} SELECT * EXCLUDE (received_at) FROM feed"

STREAM_WEEKLY_MEAN = f"WITH {EVENTS} SELECT week, count(*) AS n, avg(rating) AS mean_rating FROM feed GROUP BY week"

STREAM_MOVIE_EFFECTS = f"""
WITH {EVENTS}
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
    sum(rating - (SELECT avg(rating) FROM feed)) / (n + 5) AS effect
FROM feed GROUP BY movie_id"""

STREAM_WEEKLY_TOP_MOVIES = f"""
WITH {EVENTS}
SELECT week, movie_id, title, count(*) AS n, rank() OVER (PARTITION BY week ORDER BY count(*) DESC)::INTEGER AS rank
FROM feed GROUP BY week, movie_id, title QUALIFY rank <= 5"""

STREAM_LATEST_RATINGS = f"""
WITH {EVENTS}
SELECT user_id, movie_id, event_id, rating, ts, count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM feed QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) = 1"""
