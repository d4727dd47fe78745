"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import materialize_lookup, store
from halfstar.operators.lookup import Lookup
from halfstar.sources.scratch import discard


def find_connected_components(pairs: DataFrame) -> Lookup:
    """Given (``node``, ``other``) edges, map each connected ``node`` to ``root``, the smallest node in its component.

    Each iteration redirects edges to smaller nodes, without adding edges, until every component is a star. Even
    long chains converge in few iterations, and a node's neighbours are only aggregated, never collected into a list.
    """
    edges = pairs.filter("node <> other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = store(edges.distinct())
    while True:
        endpoints = edges.selectExpr("stack(2, high, low) AS node", "low")
        roots = materialize_lookup(
            endpoints.groupBy("node").agg(
                F.min("low").alias("root"), F.count("*").alias("degree")
            ),
            "node",
            n_unsettled=F.count_if(F.expr("root < node AND degree > 1")),
        )
        if not roots.measures["n_unsettled"]:
            discard(edges)
            return roots.select("root")
        large_star = roots.select("root").keyed_as("low").attach(edges)
        large_star = store(large_star.selectExpr("high", "root AS low").distinct())
        parents = materialize_lookup(
            large_star.groupBy("high").agg(F.min("low").alias("root")), "high"
        )
        small_star = store(
            parents.attach(large_star)
            .selectExpr("if(low = root, high, low) AS high", "root AS low")
            .distinct()
        )
        discard(edges, roots.table, large_star, parents.table)
        edges = small_star
