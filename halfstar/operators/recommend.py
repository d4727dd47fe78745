"""Recommend each user's top unrated movies from a single global ranking."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import desc_rounded
from halfstar.operators.catalogue import join_movie_metadata
from halfstar.operators.effects import EffectModel
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.ranking import Order, add_row_numbers, top_k_per_group
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, materialize_with_metrics
from halfstar.sources.tables import union_by_name

MIN_LIKED_RATING = 4.0

# Ranking positions per page. A user's rated movies on each page are encoded as one 64-bit mask.
_PAGE_SIZE = 64


def top_k_unrated(
    users: Lookup, movies: DataFrame, order_by: Order, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top k ``movies`` with their ``rank``, excluding those the user has rated in ``ratings``.

    Every user must have at least one rating. Columns from ``users`` and ``movies`` are passed through.

    The first page of the ranking is enough for nearly all users, and needs a single aggregation to one bitmask
    per user. Later pages are masked only for the remaining users. A user's movies are never collected into a list.
    """
    ranking = Lookup.store(
        add_row_numbers(movies, order_by, "place").withColumn(
            "place", F.col("place") - 1
        ),
        "movie_id",
    )
    first_page = F.broadcast(ranking.table.filter(F.col("place") < _PAGE_SIZE))

    pages = (
        ratings.join(first_page, "movie_id", "left")
        .groupBy("user_id")
        .agg(F.lit(0).alias("page"), _page_bitmask())
    )
    overflows = F.bit_count("mask") > _PAGE_SIZE - k
    pages, metrics = materialize_with_metrics(
        users.attach(pages, "inner", probe=users.table), n_full=F.count_if(overflows)
    )
    recommendations = _find_unmasked_positions(pages.filter(~overflows), k).join(
        first_page, "place"
    )
    if metrics["n_full"]:
        overflow_users = Lookup.of(
            pages.filter(overflows).drop("page", "mask"), "user_id"
        )
        recommendations = recommendations.unionByName(
            _top_k_from_all_pages(overflow_users, ranking, ratings, k)
        )
    return recommendations.drop("place")


def _top_k_from_all_pages(
    users: Lookup, ranking: Lookup, ratings: DataFrame, k: int
) -> DataFrame:
    """Return recommendations for users with fewer than k unrated movies on the first page.

    Candidates can only be at the start of the ranking, or on or shortly after a page with a rated movie.
    """
    rated_positions = join_lookups(
        ratings, users.select(), ranking.select("place"), how="inner"
    )
    rated_pages = rated_positions.groupBy(
        "user_id", F.expr(f"place div {_PAGE_SIZE} AS page")
    ).agg(_page_bitmask())
    page_offset = F.explode(F.sequence(F.lit(0), F.lit(-(-k // _PAGE_SIZE))))
    pages = rated_pages.unionByName(
        users.table.selectExpr("user_id", "0L AS page", "0L AS mask")
    )
    pages = pages.withColumn("ahead", page_offset).groupBy(
        "user_id", F.expr("page + ahead AS page")
    )
    candidates = _find_unmasked_positions(
        pages.agg(F.expr("bit_or(if(ahead = 0, mask, 0)) AS mask")), k
    )
    top_positions = top_k_per_group(candidates, ["user_id"], ["place"], k)
    return join_lookups(
        materialize(top_positions), users, ranking.keyed_by("place"), how="inner"
    )


def _page_bitmask() -> Column:
    """Return an aggregate expression that sets one bit for each ``place`` on a page."""
    return F.expr(
        f"coalesce(bit_or(shiftleft(1L, int(place % {_PAGE_SIZE}))), 0L) AS mask"
    )


def _find_unmasked_positions(pages: DataFrame, k: int) -> DataFrame:
    """Return the first k unmasked positions of each page, with their ``rank`` within the page."""
    candidate_bits = f"sequence(0, least(bit_count(mask) + {k}, {_PAGE_SIZE}) - 1)"
    unset_bits = (
        f"slice(filter({candidate_bits}, bit -> bit_get(mask, bit) = 0), 1, {k})"
    )
    return pages.selectExpr(
        "*", f"posexplode({unset_bits}) AS (before, bit)"
    ).selectExpr(
        "* EXCEPT (page, mask, before, bit)",
        "before + 1 AS rank",
        f"bigint(page) * {_PAGE_SIZE} + bit AS place",
    )


def recommend_unrated(
    model: EffectModel, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top k unrated movies by the rating predicted from the movie, user and genres effects.

    The user effect is a constant offset on all of a user's predictions, so all users share the same ranking.
    """
    effects = join_movie_metadata(
        model.tables["movie"].table.selectExpr("movie_id", "value AS b_movie"),
        movies,
        "genres",
    )
    scores = (
        model.tables["genres"]
        .select("value")
        .attach(effects)
        .selectExpr("movie_id", "b_movie + value AS appeal")
    )
    users = model.tables["user"].select("value")
    return top_k_unrated(
        users, scores, [desc_rounded("appeal"), "movie_id"], ratings, k
    ).select(
        "user_id",
        "rank",
        "movie_id",
        (model.mean + F.col("appeal") + F.col("value")).alias("prediction"),
    )


def compute_hit_rates(
    movies: DataFrame,
    rankers: Mapping[str, Order],
    train: DataFrame,
    test: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Compute hits, precision@k and recall@k for each ranker of ``movies``.

    A movie is relevant to a user who liked it in ``test`` and did not rate it in ``train``.
    """
    join_keys = ["user_id", "movie_id"]
    relevant = (
        test.filter(F.col("rating") >= MIN_LIKED_RATING).select(*join_keys).distinct()
    )
    relevant = materialize(
        relevant.join(train.select(*join_keys).distinct(), join_keys, "left_anti")
    )
    eval_users = Lookup.store(relevant.select("user_id").distinct(), "user_id")

    def evaluate_ranker(name: str, order_by: Order) -> DataFrame:
        recommendations = top_k_unrated(eval_users, movies, order_by, train, k).select(
            *join_keys, "rank"
        )
        relevant_ranks = relevant.join(recommendations, join_keys, "left")
        user_hits = relevant_ranks.groupBy("user_id").agg(
            F.count("rank").alias("hits"), F.count("*").alias("n")
        )
        return user_hits.selectExpr(
            f"'{name}' AS ranker",
            "count(*) AS n_users",
            "coalesce(sum(hits), 0) AS hits",
            f"avg(hits) / {k} AS precision_at_{k}",
            f"avg(hits / n) AS recall_at_{k}",
        )

    return union_by_name(
        run_concurrently(
            train.sparkSession,
            *(functools.partial(evaluate_ranker, *item) for item in rankers.items()),
        )
    )
