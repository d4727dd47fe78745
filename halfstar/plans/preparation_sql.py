"""DuckDB reference queries for the data quality and splitting jobs."""

from halfstar.plans.inputs_sql import EVENTS, IS_VALID, RATED, SPLIT, WEEK, draw

RATING_QUALITY_AUDIT = f"""
WITH counts AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (user_id IS NULL) AS null_user,
        count(*) FILTER (movie_id IS NULL) AS null_movie,
        count(*) FILTER (rating IS NULL) AS null_rating,
        count(*) FILTER (ts IS NULL) AS null_ts,
        count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
        count(*) FILTER (movie_id IS NOT NULL AND listed IS NULL) AS unlisted_movie,
        count(*) FILTER (listed AND coalesce(genres, '') = '') AS no_genres,
        count(*) FILTER ({IS_VALID}) AS "valid",
        "valid" - count(DISTINCT (user_id, movie_id, rating, ts)) FILTER ({IS_VALID}) AS double_post,
        "valid" - count(DISTINCT (user_id, movie_id)) FILTER ({IS_VALID}) AS repeated_pair
    FROM ratings LEFT JOIN (SELECT *, true AS listed FROM movies) USING (movie_id))
SELECT *, n / (SELECT nullif(all_rows, 0) FROM counts) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n)"""

ENRICH_RATINGS = f"""
SELECT ratings.*, title, genres, make_timestamp(ts * 1000000) AS rated_at, {WEEK} AS week
FROM ratings LEFT JOIN movies USING (movie_id)"""

COLD_START_STATUS = f"""
WITH {RATED}, {EVENTS}
SELECT event_id, user_id, movie_id, ['new_both', 'new_user', 'new_movie', 'known'][
    1 + (movie_id IN (SELECT movie_id FROM rated))::INTEGER
    + 2 * (user_id IN (SELECT user_id FROM rated))::INTEGER] AS status
FROM feed"""

STRATIFIED_SPLIT = f"""
WITH {RATED}, {draw("holdout", "rated", 5)}
SELECT rating_id, stratum, drawn AS held_out FROM holdout_draw"""

VALIDATION_SPLIT = f"""
WITH {RATED}, {draw("outer", "rated", 10)}
SELECT rating_id, stratum, if(covered, 'validation', 'dev') AS side, drawn AND NOT covered AS returned
FROM outer_draw"""

DEVELOPMENT_SPLIT = (
    f"WITH {SPLIT} SELECT rating_id, user_id, movie_id, rating, ts, side FROM sides"
)

SPLIT_BALANCE = f"""
WITH {SPLIT},
overall AS (
    SELECT rating, count(*) / (SELECT count(*) FROM rated) AS expected FROM rated GROUP BY rating),
own AS (
    SELECT side, rating, count(*) / sum(count(*)) OVER (PARTITION BY side) AS found FROM sides GROUP BY side, rating),
gaps AS (
    SELECT side, max(abs(coalesce(found, 0) - expected)) AS max_level_gap
    FROM (SELECT *, unnest(['train', 'test', 'dropped', 'validation']) AS side FROM overall)
    LEFT JOIN own USING (side, rating) GROUP BY side)
SELECT side, count(*) AS n, count(*) / (SELECT count(*) FROM rated) AS share, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating, stddev_pop(rating) AS sd, max_level_gap
FROM sides JOIN gaps USING (side) GROUP BY side, max_level_gap"""

CLEAN_CATALOGUE = r"""
WITH tidied AS (
    SELECT movie_id, trim(regexp_replace(nfc_normalize(COLUMNS('title|genres')), '[ \t]+', ' ', 'g'), ' ') AS "\0"
    FROM movies),
cleaned AS (
    SELECT movie_id, nullif(trim(regexp_replace(title, '\([0-9]{4}\)$', ''), ' '), '') AS name,
        try_cast(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER) AS year,
        nullif(array_to_string(list_sort(list_distinct(
            [nullif(lower(trim(piece, ' ')), '') FOR piece IN string_split(genres, '|')])), '|'), '') AS genres
    FROM tidied),
merged AS (
    SELECT *, if(name IS NULL OR year IS NULL, movie_id, min(movie_id) OVER (PARTITION BY lower(name), year)) AS kept_id
    FROM cleaned)
SELECT movie_id, kept_id, name, year, genres, coalesce(sum(own) OVER (PARTITION BY kept_id), 0)::BIGINT AS n
FROM merged LEFT JOIN (SELECT movie_id, count(*) AS own FROM ratings GROUP BY movie_id) USING (movie_id)"""
