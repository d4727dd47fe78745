"""DuckDB reference queries for the exact recommendation jobs."""

from halfstar.plans.inputs_sql import BASELINE_ON_ALL, RATED, SPLIT, model, trial


def _top_unrated_sql(ratings_table: str) -> str:
    """Build a CTE with each user's top 10 unrated movies from ``ranking``.

    For a user with n ratings, only the first n + 10 positions need to be checked.
    """
    return f"""lists AS (
    SELECT *, row_number() OVER (PARTITION BY ranker, user_id ORDER BY place)::INTEGER AS rank
    FROM (SELECT user_id, unnest(generate_series(1, count(*) + 10)) AS place FROM {ratings_table} GROUP BY user_id)
    JOIN ranking USING (place) ANTI JOIN {ratings_table} USING (user_id, movie_id) QUALIFY rank <= 10)"""


RECOMMEND_UNRATED_MOVIES = f"""
WITH {RATED}, {model(trial("rated"), trial("rated"), ["movie", "user", "genres"])},
ranking AS (
    SELECT *, 'effects' AS ranker, row_number() OVER (ORDER BY round(appeal, 9) DESC, movie_id) AS place
    FROM (SELECT DISTINCT movie_id, mu, b_movie + b_genres AS appeal FROM scored)),
{_top_unrated_sql("rated")}
SELECT user_id, rank, movie_id, mu + appeal + value AS prediction FROM lists JOIN user_effects ON level = user_id"""

RECOMMENDATION_HIT_RATE = f"""
WITH {SPLIT}, {model(trial("train"), trial("test"), ["movie"])},
ranking AS (
    SELECT *, row_number() OVER (PARTITION BY ranker ORDER BY score DESC, movie_id) AS place
    FROM (SELECT level AS movie_id, unnest(['effect', 'popularity']) AS ranker, unnest([round(value, 9), n]) AS score
          FROM movie_effects)),
{_top_unrated_sql("train")},
liked AS (SELECT DISTINCT user_id, movie_id FROM test ANTI JOIN train USING (user_id, movie_id) WHERE rating >= 4),
users AS (
    SELECT ranker, user_id, count(rank) AS own_hits, count(*) AS own_liked
    FROM (SELECT *, unnest(['effect', 'popularity']) AS ranker FROM liked)
    LEFT JOIN lists USING (ranker, user_id, movie_id) GROUP BY ranker, user_id)
SELECT ranker, count(user_id) AS n_users, coalesce(sum(own_hits), 0)::BIGINT AS hits,
    sum(own_hits) / (10 * n_users) AS precision_at_10, avg(own_hits / own_liked) AS recall_at_10
FROM (SELECT unnest(['effect', 'popularity']) AS ranker) LEFT JOIN users USING (ranker) GROUP BY ranker"""

SIMILAR_MOVIES = f"""
WITH {BASELINE_ON_ALL},
cells AS MATERIALIZED (SELECT user_id, movie_id, avg(residual) AS r FROM left_2 GROUP BY user_id, movie_id),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
        sum(a.r * b.r) / sqrt(sum(a.r * a.r) * sum(b.r * b.r)) AS similarity
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY a.movie_id, b.movie_id
    HAVING n_common >= 20 AND sum(a.r * a.r) >= 1e-12 AND sum(b.r * b.r) >= 1e-12)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INTEGER AS rank,
    similar_id, n_common, similarity
FROM pairs QUALIFY rank <= 10"""
