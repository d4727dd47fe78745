import pytest
from pyspark.sql import functions as F

from halfstar.operators.matching import (
    join_on_salt_grid,
    match_requests,
    build_salt_grid,
)
from tests import made_up
from tests.checking import rows_of


@pytest.mark.usefixtures("no_broadcasts")
def test_salt_grid_join_matches_plain_join_and_balances_partitions(spark):
    left = spark.range(600).selectExpr(
        "if(id < 300, 0, nullif(id % 50, 7)) AS key", "id div 2 AS a"
    )
    right = spark.range(400).selectExpr(
        "if(id < 100, 0, nullif(id % 60, 8)) AS key", "id AS b"
    )
    joined = join_on_salt_grid(
        left, right, build_salt_grid(left, right, ["key"], max_pairs=200)
    )
    assert rows_of(joined) == rows_of(left.join(right, "key"))
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(
    ("n_requests", "n_events", "pieces"),
    [(40, 10, (4, 1)), (400, 10, (40, 1)), (80, 80, (8, 8))],
)
def test_only_hot_keys_are_salted_and_salt_count_scales_with_rows(
    frame, n_requests, n_events, pieces
):
    request_rows = [(1, 1, i) for i in range(n_requests)] + [
        (user, 1, 0) for user in range(2, 30)
    ]
    event_rows = [(1, 1, 4.0, 1000 + i, 0) for i in range(n_events)] + [
        (9, 1, 2.0, 5, 0)
    ]
    requests = frame("score_requests", made_up.add_row_ids(request_rows))
    events = frame("rating_feed", made_up.add_row_ids(event_rows))
    matches, grid = match_requests(requests, events, max_pairs=100)
    assert rows_of(grid.table) == [(1, 1, 0, *pieces)]
    matched_pairs = rows_of(matches.select("request_id", "event_id"))
    assert len(matched_pairs) == len(set(matched_pairs)) == n_requests * n_events + 1
