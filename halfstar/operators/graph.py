"""Algorithms on the bipartite user-movie graph, where each rating is an edge."""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.hashing import uniform
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import run_concurrently
from halfstar.sources.scratch import discard, materialize, materialize_with_metrics


def find_k_core(ratings: DataFrame, min_degree: int = 20) -> DataFrame:
    """Return ``kind``, ``id`` and ``degree`` for the largest subgraph whose degrees are all at least ``min_degree``.

    Low-degree users and movies are pruned alternately until one side is unchanged. Each iteration materializes
    only the remaining ids; the edge list is rewritten whenever it has shrunk by more than half.
    """
    edges, metrics = materialize_with_metrics(
        ratings.select("user_id", "movie_id").distinct(), n=F.count("*")
    )
    n_edges = metrics["n"]
    active: dict[str, Lookup] = {}
    for kind, other_kind in itertools.cycle([("user", "movie"), ("movie", "user")]):
        remaining = (
            active[other_kind].select().attach(edges, "left_semi")
            if other_kind in active
            else edges
        )
        degrees = (
            remaining.groupBy(f"{kind}_id")
            .agg(F.count("*").alias("degree"))
            .filter(F.col("degree") >= min_degree)
        )
        previous, active[kind] = active.get(kind), Lookup.store(
            degrees, f"{kind}_id", n_links=F.sum("degree")
        )
        if previous and previous.n_rows == active[kind].n_rows:
            break
        n_remaining = active[kind].measures["n_links"] or 0
        if 2 * n_remaining < n_edges:
            pruned_edges = materialize(
                active[kind].select().attach(remaining, "left_semi", probe=edges)
            )
            discard(edges)
            edges, n_edges = pruned_edges, n_remaining
    discard(edges)

    users, movies = (
        nodes.table.selectExpr(f"'{kind}' AS kind", f"{kind}_id AS id", "degree")
        for kind, nodes in active.items()
    )
    return users.unionByName(movies)


def find_connected_components(ratings: DataFrame, seed: int = 1) -> DataFrame:
    """Return one row per connected component: ``group_id`` (its lowest movie id) and user, movie and rating counts.

    Uses randomized graph contraction. Each user is first merged into the most rated of their movies. Each node then
    repeatedly merges into its neighbour with the highest random priority. Priorities are weighted by degree, so hubs
    absorb their neighbours immediately, while randomization shrinks even a path by a constant factor per iteration.
    """
    spark = ratings.sparkSession
    movies = Lookup.store(
        ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings")), "movie_id"
    )
    user_to_node = (
        movies.attach(ratings)
        .groupBy("user_id")
        .agg(F.max_by("movie_id", "n_ratings").alias("home"))
    )
    user_to_node = Lookup.store(user_to_node, "user_id")

    nodes = movies.table.selectExpr(
        "movie_id AS node", "movie_id AS group_id", "1L AS n_movies", "n_ratings"
    )
    user_counts = user_to_node.table.groupBy(F.col("home").alias("node")).agg(
        F.count("*").alias("n_users")
    )
    nodes = nodes.unionByName(user_counts, allowMissingColumns=True)
    edges, n_edges = _symmetrize_edges(user_to_node.attach(ratings), "movie_id", "home")
    iteration = 0
    while n_edges:
        iteration += 1
        leaders = _choose_leaders(edges, seed + iteration)
        other_leaders = leaders.select(F.col("leader").alias("other_leader")).keyed_as(
            "other"
        )
        relabeled_nodes = leaders.attach(nodes).withColumn(
            "node", F.coalesce("leader", "node")
        )
        (edges, n_edges), nodes = run_concurrently(
            spark,
            functools.partial(
                _symmetrize_edges,
                join_lookups(edges, leaders, other_leaders),
                "leader",
                "other_leader",
            ),
            functools.partial(materialize, _merge_nodes(relabeled_nodes)),
        )
    return _merge_nodes(nodes).drop("node")


def _symmetrize_edges(pairs: DataFrame, left: str, right: str) -> tuple[DataFrame, int]:
    """Materialize deduplicated edges in both directions, without self-loops, and return them with their count."""
    edges = (
        pairs.filter(f"{left} <> {right}")
        .selectExpr(
            f"least({left}, {right}) AS low", f"greatest({left}, {right}) AS high"
        )
        .distinct()
        .selectExpr("stack(2, low, high, high, low) AS (node, other)")
    )
    edges, metrics = materialize_with_metrics(edges, n=F.count("*"))
    return edges, metrics["n"]


def _choose_leaders(edges: DataFrame, seed: int) -> Lookup:
    """Map each non-isolated node to the highest-priority node among itself and its neighbours."""
    priority = F.log1p(-uniform(seed, "other")) / F.count("*") ** 2
    priorities = Lookup.store(
        edges.groupBy("other").agg(priority.alias("priority")), "other"
    )
    candidates = priorities.attach(edges).unionByName(
        priorities.table.withColumn("node", F.col("other"))
    )
    return Lookup.store(
        candidates.groupBy("node").agg(F.max_by("other", "priority").alias("leader")),
        "node",
    )


def _merge_nodes(nodes: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_users", "n_movies", "n_ratings"))
    return nodes.groupBy("node").agg(F.min("group_id").alias("group_id"), *totals)
