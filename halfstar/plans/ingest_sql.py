"""DuckDB reference queries for the ingestion jobs."""

from halfstar.plans.inputs_sql import WEEK

PARSED_RATINGS = r"""parsed_ratings AS (
    SELECT line_no, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
        try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS ts
    FROM (SELECT line_no, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f FROM rating_lines)
    WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
        AND regexp_full_match(f[3], '[0-9]+(\.[05]0*)?') AND try_cast(f[3] AS DOUBLE) BETWEEN 0.5 AND 5
        AND regexp_full_match(f[4], '[0-9]{1,10}'))"""

PARSED_MOVIES = """parsed_movies AS (
    SELECT line_no, CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}') THEN f[1]::BIGINT END AS movie_id,
        coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines))"""

LOAD_RATING_DATASET = f"""
WITH {PARSED_RATINGS}, {PARSED_MOVIES},
listed AS (FROM parsed_movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1)
SELECT parsed_ratings.*, title, genres, {WEEK} AS week FROM parsed_ratings LEFT JOIN listed USING (movie_id)"""

REJECTED_LINE_REASONS = r"""
SELECT CASE WHEN f = [''] THEN 'blank' WHEN len(f) < 4 THEN 'too_few_fields' WHEN len(f) > 4 THEN 'too_many_fields'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_user_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_movie_id'
        WHEN NOT (regexp_full_match(f[3], '[0-9]+(\.[05]0*)?') AND try_cast(f[3] AS DOUBLE) BETWEEN 0.5 AND 5)
            THEN 'bad_rating'
        WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'bad_ts' END AS reason,
    count(*) AS n, min(line_no) AS first_line_no, arg_min(line, line_no) AS example
FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f FROM rating_lines)
GROUP BY reason HAVING reason IS NOT NULL"""
