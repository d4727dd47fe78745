"""Small test datasets. All ids, titles and ratings are synthetic, and many rows are intentionally invalid."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_ID, _TEXT = pa.int64(), pa.string()
_RATING_FIELDS = {"user_id": _ID, "movie_id": _ID, "rating": pa.float64(), "ts": _ID}
SCHEMAS = {
    "ratings": pa.schema({"rating_id": _ID, **_RATING_FIELDS}),
    "movies": pa.schema({"movie_id": _ID, "title": _TEXT, "genres": _TEXT}),
    "rating_feed": pa.schema(
        {"event_id": _ID, **_RATING_FIELDS, "received_at": pa.timestamp("us")}
    ),
    "score_requests": pa.schema(
        {"request_id": _ID, "user_id": _ID, "movie_id": _ID, "ts": _ID}
    ),
    "rating_lines": pa.schema({"line_no": _ID, "line": _TEXT}),
    "movie_lines": pa.schema({"line_no": _ID, "line": _TEXT}),
}

DAY = 86_400
WEEK = 7 * DAY
SUNDAY = 1_596_931_200

GENRES = (
    *(
        "Heist",
        "Heist|Road",
        "Road|Heist",
        "heist",
        "Road",
        "Ghost|Ghost",
        "Ghost |Féerie|",
        "Féerie",
    ),
    *(None, "", " ", "|", "Ｚ", "🎬"),
)
BAD_RATING_LINES = (
    *(
        "",
        " ",
        "user::movie::stars::time",
        "1::2::3",
        "1::2::3::4::",
        "1::2::3::4::5",
        "1:::2::3::4",
        "1,2,3,4",
    ),
    *(
        "-1::2::3::4",
        '"1"::2::3::4',
        "1::2::3,5::4",
        "1::2::NA::4",
        "1::2::４::4",
        "1::2::3.7::4",
        "1::2::0::4",
    ),
    *(
        "1::2::5.5::4",
        "1::2::3.::4",
        "1::2::.5::4",
        "1::2::3e0::4",
        "1::2::3::15969312000",
        "1::2::3::4\t",
    ),
    *(
        "1::2::3::4\u2028",
        "\ufeff1::2::3::4",
        "1" * 19 + "::2::3::4",
        "1::2::3::4" * 500,
    ),
)


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the named input table."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), folder / f"{name}.parquet")
    return str(folder)


def add_row_ids(rows: Iterable[Sequence], start: int = 1) -> list[tuple]:
    """Prepend a sequential id to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def make_synthetic_ratings(
    n_users: int, n_movies: int, density: float, seed: int = 0
) -> list[tuple]:
    """Generate (user, movie, rating, ts) rows from movie and user effects, three latent factors and noise."""
    rng = np.random.default_rng(seed)
    interactions = rng.normal(0, 0.65, (n_users, 3)) @ rng.normal(
        0, 0.65, (3, n_movies)
    )
    ratings = (
        3.2
        + rng.normal(0, 0.4, (n_users, 1))
        + rng.normal(0, 0.4, n_movies)
        + interactions
    )
    ratings = np.clip(
        np.round(2 * (ratings + rng.normal(0, 0.4, ratings.shape))) / 2, 0.5, 5
    )
    users, movies = np.nonzero(rng.random(ratings.shape) < density)
    timestamps = (
        SUNDAY
        + 4 * WEEK * rng.integers(-30, 1, len(users))
        + rng.integers(-3 * DAY, 3 * DAY, len(users))
    )
    return list(
        zip(
            users.tolist(),
            movies.tolist(),
            ratings[users, movies].tolist(),
            timestamps.tolist(),
        )
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all six tables with 64-bit and negative ids, nulls, duplicates, rare keys and a hot movie (1/3 of rows)."""
    rng = np.random.default_rng(1)

    def sample_rating() -> float:
        return int(rng.integers(1, 11)) / 2

    def to_user_id(index: int) -> int:
        return (index - 20) * 2**40

    def to_movie_id(index: int) -> int:
        return (index - 5) * 2**40

    rows = [
        (to_user_id(u), to_movie_id(m), rating, ts)
        for u, m, rating, ts in make_synthetic_ratings(70, 80, 0.55)
    ]
    timestamps = [ts for *_, ts in rows]
    rows += [
        (to_user_id(u % 400), to_movie_id(3), sample_rating(), timestamps[u])
        for u in range(1600)
    ]
    rows += [
        (to_user_id(1), to_movie_id(m), sample_rating(), timestamps[m])
        for m in range(130)
    ]
    rows += [
        (to_user_id(900 + i), to_movie_id(900 + i // 2), sample_rating(), timestamps[i])
        for i in range(12)
    ]
    rows += rows[:40]
    invalid_rows = [
        (None, 0, 3.0, SUNDAY),
        (0, None, 3.0, SUNDAY),
        (0, 0, None, SUNDAY),
        (0, 0, 3.0, None),
        (None,) * 4,
    ]
    invalid_rows += [
        (0, 0, rating, SUNDAY)
        for rating in (0.0, -1.0, 3.7, 99.0, float("nan"), float("inf"))
    ]

    samples = rng.integers((390, 120, -8), (410, 135, 60), (400, 3)).tolist()
    feed_rows = [
        (to_user_id(u), to_movie_id(m), sample_rating(), SUNDAY + half_days * DAY // 2)
        for u, m, half_days in samples
    ]
    events = [
        (*event, 0) for event in add_row_ids(feed_rows + feed_rows[:30] + invalid_rows)
    ]
    delays = itertools.cycle([0, 1, -1, WEEK, WEEK + 1, DAY])
    valid_requests = [
        (u, m, ts - delay) for (u, m, _, ts), delay in zip(feed_rows[:120], delays)
    ]
    requests = add_row_ids(
        [
            *valid_requests,
            (None, to_movie_id(3), SUNDAY),
            (to_user_id(1), None, SUNDAY),
            (to_user_id(1), to_movie_id(3), None),
        ]
    )

    rating_lines = [
        f"{u}::{m}::{rating:g}::{ts}"
        for u, m, rating, ts in make_synthetic_ratings(40, 40, 0.6, seed=2)
    ]
    rating_lines += [
        f" 007 :: 0003 :: 04.50 :: {SUNDAY} ",
        f"{'9' * 18}::1::0.5::{SUNDAY}",
        *rating_lines[:5],
        *BAD_RATING_LINES,
    ]
    movie_lines = [f'{m}::Film {m % 30}: "Q", t ::{GENRES[m % 8]}' for m in range(35)]
    movie_lines += [
        "",
        "id::title::genres",
        "3::A::B::C",
        "36::Only",
        "37::A:::B",
        " 038 ",
        "x39::T::G",
    ]

    def shuffled(items: list) -> list:
        return [items[index] for index in rng.permutation(len(items))]

    return {
        "ratings": shuffled(add_row_ids(rows + invalid_rows, start=-100)),
        "movies": [
            (
                to_movie_id(m),
                f"Film {m % 50}" if m % 17 else None,
                GENRES[m % len(GENRES)],
            )
            for m in range(2, 125)
        ],
        "rating_feed": shuffled(events + events[::7]),
        "score_requests": shuffled(requests + requests[::9]),
        "rating_lines": shuffled(add_row_ids(zip(rating_lines))),
        "movie_lines": shuffled(add_row_ids(zip(movie_lines))),
    }
