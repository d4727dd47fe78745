from pyspark.sql import functions as F

from halfstar.operators.ranking import (
    add_row_numbers,
    top_counts_with_ties,
    top_k,
    top_k_per_group,
)
from tests.checking import get_physical_plan, rows_of, session_settings


def test_top_counts_keeps_ties_and_top_k_breaks_ties(spark):
    rows = [("a", *row) for row in enumerate([9, 8, 7, 7, 5, 5, 4])]
    counts = spark.createDataFrame(rows, "level string, id int, n int")
    assert rows_of(
        top_counts_with_ties(counts, "level", 5).select("id", "rank")
    ) == list(enumerate([1, 2, 3, 3, 5, 5]))
    assert rows_of(top_k(counts, [F.desc("n"), "id"], 5).select("id", "rank")) == list(
        enumerate([1, 2, 3, 4, 5])
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    assert "Partial" in get_physical_plan(top_k_per_group(df, ["group"], ["id"], 3))


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    ):
        numbered = add_row_numbers(
            spark.range(5000).repartition(3), [F.desc("id")], "place"
        )
        assert rows_of(numbered) == [(value, 5000 - value) for value in range(5000)]
