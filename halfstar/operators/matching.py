"""Many-to-many joins that salt only the keys producing too many row pairs for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_WEEK
from halfstar.operators.lookup import Lookup

MAX_PAIRS_PER_CELL = 1_000_000


def build_salt_grid(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_pairs: int = MAX_PAIRS_PER_CELL,
) -> Lookup:
    """Compute salt bucket counts, ``left_pieces`` and ``right_pieces``, for each key with over ``max_pairs`` pairs.

    Each grid cell produces about that many pairs. Left and right buckets are similar in size to minimize replication.
    """
    tagged = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    counts = tagged.groupBy(*keys).agg(
        F.expr("count_if(is_left) AS n_left"), F.expr("count_if(!is_left) AS n_right")
    )
    hot_keys = counts.withColumn(
        "n_cells", F.expr(f"ceil(double(n_left) * n_right / {max_pairs})")
    ).filter("n_cells > 1")
    hot_keys = hot_keys.withColumn(
        "left_pieces", F.expr("least(ceil(sqrt(n_left / n_right * n_cells)), n_cells)")
    )
    return Lookup.store(
        hot_keys.selectExpr(
            *keys, "left_pieces", "ceil(n_cells / left_pieces) AS right_pieces"
        ),
        *keys,
    )


def join_on_salt_grid(left: DataFrame, right: DataFrame, grid: Lookup) -> DataFrame:
    """Inner join on the grid's keys. Each hot key row gets one salt and is replicated across the other side's salts."""
    if not grid.n_rows:
        return left.join(right, list(grid.keys))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.coalesce(f"{side}_pieces", F.lit(1)))
        other_salts = F.expr(
            f"explode(sequence(0, coalesce({other_side}_pieces, 1) - 1))"
        )
        salted = (
            grid.attach(df)
            .withColumn(f"_{side}", salt)
            .withColumn(f"_{other_side}", other_salts)
        )
        return salted.drop("left_pieces", "right_pieces")

    # Set the partition count explicitly: the salt buckets are small in bytes, so AQE would otherwise coalesce them.
    join_keys = [*grid.keys, "_left", "_right"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = add_salt(left, "left", "right")
    right = add_salt(right, "right", "left")
    return (
        left.repartition(n_partitions, *join_keys)
        .join(right.repartition(n_partitions, *join_keys), join_keys)
        .drop("_left", "_right")
    )


def match_requests(
    requests: DataFrame,
    events: DataFrame,
    max_wait: int = SECONDS_PER_WEEK,
    max_pairs: int = MAX_PAIRS_PER_CELL,
) -> tuple[DataFrame, Lookup]:
    """Join each request to the ratings for the same user and movie that follow within ``max_wait`` seconds.

    Timestamps are bucketed into periods of that length, and each request is joined to its own period and the next,
    so a frequently requested pair is never compared across its whole history. Also returns the salt grid that the
    result depends on.
    """
    bucketed_requests = requests.withColumn(
        "period", F.expr(f"explode(array(ts div {max_wait}, ts div {max_wait} + 1))")
    )
    bucketed_events = events.withColumn(
        "period", F.expr(f"ts div {max_wait}")
    ).withColumnRenamed("ts", "rated_ts")
    grid = build_salt_grid(
        bucketed_requests, bucketed_events, ["user_id", "movie_id", "period"], max_pairs
    )
    matches = join_on_salt_grid(bucketed_requests, bucketed_events, grid).withColumn(
        "wait_seconds", F.expr("rated_ts - ts")
    )
    return (
        matches.filter(F.col("wait_seconds").between(0, max_wait)).drop(
            "period", "rated_ts"
        ),
        grid,
    )
