"""DuckDB reference queries for the descriptive jobs."""

from halfstar.plans.inputs_sql import RATED, SINGLE_GENRES, SPLIT, smoother_sql

# The study's nine reports read from the `picked` CTE, which holds either all valid ratings or the training set.
_SUMMARY = """
WITH spread AS (
    SELECT count(*) AS n, avg(rating) AS mean_rating, stddev_pop(rating) AS sd, mean_rating - sd AS low,
        mean_rating + sd AS high
    FROM picked)
SELECT *, (SELECT 100 * avg((rating BETWEEN low - 1e-12 AND high + 1e-12)::INTEGER) FROM picked) AS pct_within
FROM spread"""

_LEVEL_COUNTS = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT week) AS n_weeks, count(DISTINCT [genres]) AS n_genres
FROM picked"""

_HISTOGRAM = """
SELECT bin, count(rating) AS n
FROM (SELECT unnest(generate_series((2 * min(rating))::BIGINT, (2 * max(rating))::BIGINT)) / 2 AS bin FROM picked)
LEFT JOIN picked ON rating = bin GROUP BY bin"""

_MOST_RATED = """
SELECT rating AS level, movie_id, title, count(*) AS n,
    rank() OVER (PARTITION BY rating ORDER BY count(*) DESC)::INTEGER AS rank
FROM picked WHERE rating IN (2.5, 4.5) GROUP BY rating, movie_id, title QUALIFY rank <= 5"""

_WEEKLY = (
    "SELECT week, count(*) AS n, avg(rating) AS mean_rating FROM picked GROUP BY week"
)

_SMOOTHED = f"""
series AS (SELECT epoch(week) AS x, avg(rating) AS y FROM picked GROUP BY week),
grid AS (
    SELECT point::INTEGER AS point, low + (high - low) * (point - 1) / 79 AS g
    FROM (SELECT min(x) AS low, max(x) AS high, unnest(generate_series(1, 80)) AS point FROM series) WHERE high > low),
{smoother_sql("FROM series", "SELECT g FROM grid UNION SELECT x FROM series")}"""

_TREND = f"WITH {_SMOOTHED} SELECT point, g AS grid_ts, trend FROM grid LEFT JOIN smoothed USING (g)"

_ERROR_BARS = """sum(rating) / count(*) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se,
    mean_rating - 2 * se AS low, mean_rating + 2 * se AS high"""

_PROFILE = f"""
SELECT *, row_number() OVER (ORDER BY mean_rating, genres NULLS LAST)::INTEGER AS rank
FROM (SELECT genres, count(*) AS n, {_ERROR_BARS} FROM picked GROUP BY genres)"""

_POPULAR_PROFILE = f"{_PROFILE} WHERE n >= 1000"

_TOP_MOVIES = """
SELECT row_number() OVER (ORDER BY rating DESC, movie_id)::INTEGER AS rank, *
FROM (SELECT movie_id, title, sum(rating) / count(*) AS rating, count(*) AS n FROM picked GROUP BY movie_id, title)
QUALIFY rank <= 10"""


def _on_all_ratings(report_sql: str) -> str:
    return f"WITH {RATED}, picked AS (FROM rated) FROM ({report_sql})"


RATING_SUMMARY = _on_all_ratings(_SUMMARY)
DISTINCT_LEVEL_COUNTS = _on_all_ratings(_LEVEL_COUNTS)
RATING_HISTOGRAM = _on_all_ratings(_HISTOGRAM)
MOST_RATED_AT_LEVEL = _on_all_ratings(_MOST_RATED)
WEEKLY_MEAN = _on_all_ratings(_WEEKLY)
RATING_TREND = _on_all_ratings(_TREND)
GENRE_PROFILE = _on_all_ratings(_PROFILE)
POPULAR_GENRE_PROFILE = _on_all_ratings(_POPULAR_PROFILE)
TOP_MOVIES = _on_all_ratings(_TOP_MOVIES)

EXPLORATION_REPORT = f"""
WITH {SPLIT}, picked AS (FROM train)
SELECT 'rating_summary' AS section, unnest(['mean_rating', 'sd', 'low', 'high', 'pct_within']) AS label,
    unnest([mean_rating, sd, low, high, pct_within]) AS value FROM ({_SUMMARY})
UNION ALL SELECT 'distinct_level_counts', 'n_genres', n_genres FROM ({_LEVEL_COUNTS})
UNION ALL SELECT 'rating_histogram', printf('%.1f', bin), n FROM ({_HISTOGRAM})
UNION ALL SELECT 'most_rated_at_level', printf('%.1f:%d', level, movie_id), n FROM ({_MOST_RATED})
UNION ALL SELECT 'weekly_mean', week::VARCHAR, mean_rating FROM ({_WEEKLY})
UNION ALL SELECT 'rating_trend', point::VARCHAR, trend FROM ({_TREND})
UNION ALL SELECT 'genre_profile', genres, mean_rating FROM ({_PROFILE})
UNION ALL SELECT 'popular_genre_profile', genres, mean_rating FROM ({_POPULAR_PROFILE})
UNION ALL SELECT 'top_movies', movie_id::VARCHAR, rating FROM ({_TOP_MOVIES})"""

RATING_TREND_BAND = _on_all_ratings(
    f"""
WITH {_SMOOTHED},
noise AS (
    SELECT CASE WHEN count(trend) = count(*) AND count(*) >= 8 THEN sum((y - trend) ^ 2)
        / (SELECT sum(((x = g)::INTEGER - l) ^ 2) FROM smoother_weights WHERE g IN (SELECT x FROM series)) END
    FROM series LEFT JOIN smoothed ON g = x)
SELECT *, trend - 1.959964 * se AS low, trend + 1.959964 * se AS high
FROM (SELECT point, trend, sqrt((FROM noise) * l_squares) AS se FROM grid LEFT JOIN smoothed USING (g))"""
)

RATINGS_WITHIN_SD = f"""
WITH {RATED}
SELECT rating_id, user_id, movie_id, rating, rating - avg(rating) OVER () AS centered
FROM rated QUALIFY abs(centered) <= stddev_pop(rating) OVER () + 1e-12"""

HALF_STAR_SHARE = f"""
WITH {RATED}
SELECT year, count(*) AS n, count(*) FILTER (rating % 1 > 0) AS n_half, 100 * n_half / n AS pct_half,
    count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (rating % 1 > 0) AS n_half_users
FROM rated GROUP BY year"""

SINGLE_GENRE_PROFILE = f"""
WITH {RATED}
SELECT genre, count(*) AS n, count(DISTINCT movie_id) AS n_movies, {_ERROR_BARS}
FROM (SELECT *, {SINGLE_GENRES} AS genre FROM rated) GROUP BY genre"""

MOVIE_RATING_COUNTS = f"""
WITH {RATED} SELECT movie_id, title, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY movie_id, title"""

MOVIE_RECEPTION_DRIFT = f"""
WITH {RATED},
centred AS (
    SELECT movie_id, title, ts, (ts - avg(ts) OVER movie) / 31557600 AS t, rating - avg(rating) OVER movie AS y
    FROM rated WINDOW movie AS (PARTITION BY movie_id)),
slopes AS (
    SELECT movie_id, sum(t * y) / sum(t * t) AS slope FROM centred GROUP BY movie_id
    HAVING count(*) >= 50 AND max(ts) - min(ts) >= 365 * 86400)
SELECT movie_id, title, count(*) AS n, slope, sqrt(sum((y - slope * t) ^ 2) / (n - 2) / sum(t * t)) AS slope_se
FROM centred JOIN slopes USING (movie_id) GROUP BY movie_id, title, slope"""

USER_RATING_PROFILE = f"""
WITH {RATED}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
    stddev_samp(rating) / sqrt(n) AS se, avg(rating - movie_mean) AS leniency, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM rated) GROUP BY user_id"""

_SCORES = f"""{RATED},
scores AS (
    SELECT movie_id, title, genres, count(*) AS n, mu + sum(rating - mu) / (n + 5) AS score,
        sum(rating) / n AS mean_rating
    FROM (SELECT *, avg(rating) OVER () AS mu FROM rated) GROUP BY movie_id, title, genres, mu)"""

TOP_MOVIES_REGULARIZED = f"""
WITH {_SCORES}
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank, * EXCLUDE (genres),
    rank() OVER (ORDER BY mean_rating DESC) AS plain_rank
FROM scores QUALIFY rank <= 10"""

TOP_MOVIES_PER_GENRE = f"""
WITH {_SCORES}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank,
    movie_id, title, n, score
FROM (SELECT *, {SINGLE_GENRES} AS genre FROM scores) QUALIFY rank <= 10"""
