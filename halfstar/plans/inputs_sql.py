"""DuckDB building blocks that the jobs' SQL shares: valid rows, the split and the additive model.

They follow the definitions literally, with whole-table windows and one refit per penalty, so they
check the jobs by a different route.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

LEVELS = {"movie": "movie_id", "user": "user_id", "week": "week", "genres": "genres"}
LAMS = "unnest(range(41)) / 4"

IS_VALID = """(user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND coalesce(rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5), false))"""
WEEK = "(DATE '1970-01-04' + (7 * floor((ts - 259200) / 604800 + 0.5))::INTEGER)"
YEAR = "year(make_timestamp(ts * 1000000))::INTEGER"
SINGLE_GENRES = """unnest(list_distinct(
    [trim(name, ' ') FOR name IN string_split(genres, '|') IF trim(name, ' ') <> '']))"""

RATED = f"""rated AS MATERIALIZED (
    SELECT ratings.*, title, genres, {WEEK} AS week, {YEAR} AS year
    FROM ratings LEFT JOIN movies USING (movie_id) WHERE {IS_VALID})"""

EVENTS = f"""feed AS (
    SELECT DISTINCT rating_feed.*, title, genres, {WEEK} AS week
    FROM rating_feed LEFT JOIN movies USING (movie_id) WHERE {IS_VALID})"""


def draw(name: str, source: str, one_in: int) -> str:
    """``<name>_draw``: the source rows with ``stratum``, ``drawn`` and ``covered``."""
    return f"""
{name}_quartiles AS (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) AS q FROM {source}),
{name}_strata AS (
    SELECT * EXCLUDE (q), len([i FOR i IN [2, 3, 4] IF rating > q[i] AND q[i] > q[i - 1]])::INTEGER AS stratum
    FROM (SELECT *, (SELECT q FROM {name}_quartiles) AS q FROM {source})),
{name}_ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{name}:1:' || rating_id), rating_id)
        <= ceil(count(*) OVER (PARTITION BY stratum) / {one_in}) AS drawn
    FROM {name}_strata),
{name}_draw AS MATERIALIZED (
    SELECT *, drawn AND user_id IN (SELECT user_id FROM {name}_ranked WHERE NOT drawn)
        AND movie_id IN (SELECT movie_id FROM {name}_ranked WHERE NOT drawn) AS covered
    FROM {name}_ranked)"""


SIDES = f"""{draw("outer", "rated", 10)},
dev AS MATERIALIZED (SELECT * EXCLUDE (stratum, drawn, covered) FROM outer_draw WHERE NOT covered),
validation AS MATERIALIZED (SELECT * EXCLUDE (stratum, drawn, covered) FROM outer_draw WHERE covered),
{draw("inner", "dev", 5)},
train AS MATERIALIZED (SELECT * EXCLUDE (stratum, drawn, covered) FROM inner_draw WHERE NOT drawn),
test AS MATERIALIZED (SELECT * EXCLUDE (stratum, drawn, covered) FROM inner_draw WHERE covered),
sides AS (
    SELECT *, 'validation' AS side FROM validation
    UNION ALL
    SELECT * EXCLUDE (stratum, drawn, covered), CASE WHEN covered THEN 'test' WHEN drawn THEN 'dropped' ELSE 'train' END
    FROM inner_draw)"""

SPLIT = f"{RATED}, {SIDES}"


def trial(source: str, lam: str = "5") -> str:
    """A table's rows as one trial of ``model``."""
    return f"SELECT *, 0 AS trial, {lam} AS lam FROM {source}"


def model(
    fit: str,
    score: str,
    effects: Sequence[str],
    mu: str = "avg(rating)",
    penalties: Mapping[str, str] | None = None,
) -> str:
    """Fit one model per ``trial`` and ``lam`` of the query ``fit``, and apply it to the query ``score``.

    Gives ``mean``, a table ``<effect>_effects`` for each effect, and ``scored``. There ``prediction`` is
    null for an unseen level, which adds 0 to ``fallback``.
    """
    steps = [
        f"mean AS (SELECT trial, count(*) AS n_fit, {mu} AS mu FROM ({fit}) GROUP BY trial)",
        f"left_0 AS (SELECT *, rating - mu AS residual FROM ({fit}) JOIN mean USING (trial))",
    ]
    joins, columns = [], ["r.*", "mu", "n_fit"]
    for index, effect in enumerate(effects):
        table = f"{effect}_effects"
        penalty = (penalties or {}).get(effect, "lam")
        join = (
            f"LEFT JOIN {table} ON {table}.trial = r.trial AND {table}.lam IS NOT DISTINCT FROM r.lam "
            f"AND {table}.level IS NOT DISTINCT FROM r.{LEVELS[effect]}"
        )
        steps += [
            f"""{table} AS MATERIALIZED (
                SELECT trial, lam, {LEVELS[effect]} AS level, count(*) AS n,
                    sum(residual) / (count(*) + {penalty}) AS value
                FROM left_{index} GROUP BY trial, lam, level)""",
            f"left_{index + 1} AS (SELECT r.* REPLACE (residual - value AS residual) FROM left_{index} r {join})",
        ]
        joins.append(join)
        columns += [f"{table}.n AS n_{effect}", f"{table}.value AS b_{effect}"]
    columns += [
        " + ".join(["mu", *(f"b_{effect}" for effect in effects)]) + " AS prediction",
        " + ".join(["mu", *(f"coalesce(b_{effect}, 0)" for effect in effects)])
        + " AS fallback",
        " + ".join(["0", *(f"(n_{effect} IS NULL)::INTEGER" for effect in effects)])
        + " AS n_unseen",
    ]
    scored = f"scored AS (SELECT {', '.join(columns)} FROM ({score}) r LEFT JOIN mean USING (trial) {' '.join(joins)})"
    return ",\n".join([*steps, scored])


RMSE = "CASE WHEN count(prediction) = count(*) THEN sqrt(avg((rating - prediction) ^ 2)) END"
N_UNSCORED = "count(*) FILTER (n_unseen > 0)"

BASELINE_ON_ALL = f"{RATED}, {model(trial('rated'), trial('rated'), ['movie', 'user'])}"
FULL_ON_TEST = f"{SPLIT}, {model(trial('train'), trial('test'), list(LEVELS))}"


def smoother_sql(series: str, positions: str) -> str:
    """``smoother_weights`` (g, x, y, l) and ``smoothed`` (g, trend, l_squares), for queries of (x, y) and of g."""
    return f"""
reach AS (
    SELECT g, x, y, nth_value(abs(x - g), greatest(floor(0.75 * m), 1)::BIGINT) OVER (
        PARTITION BY g ORDER BY abs(x - g) ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS h
    FROM (SELECT *, unnest((SELECT list(DISTINCT g) FROM ({positions}))) AS g
          FROM (SELECT *, count(*) OVER () AS m FROM ({series})))),
near AS (SELECT *, (x - g) / h AS u, (1 - abs(u) ^ 3) ^ 3 AS w FROM reach WHERE abs(x - g) < h),
moments AS (
    SELECT g, sum(w) AS s0, sum(w * u) AS s1, sum(w * u ^ 2) AS s2, sum(w * u ^ 3) AS s3, sum(w * u ^ 4) AS s4,
        s2 * s4 - s3 * s3 AS c0, s2 * s3 - s1 * s4 AS c1, s1 * s3 - s2 * s2 AS c2
    FROM near GROUP BY g HAVING count(*) >= 3),
smoother_weights AS (
    SELECT g, x, y, w * (c0 + c1 * u + c2 * u * u) / (s0 * c0 + s1 * c1 + s2 * c2) AS l
    FROM near JOIN moments USING (g)),
smoothed AS (SELECT g, sum(l * y) AS trend, sum(l * l) AS l_squares FROM smoother_weights GROUP BY g)"""
