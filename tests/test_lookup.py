import pytest
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.operators.skew import find_hot_keys
from tests.checking import assert_tables_equal, get_physical_plan, session_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 1000 END")
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def names(spark):
    return spark.range(-1, 900).selectExpr(
        "nullif(id, -1) AS key", "concat('name ', id) AS name"
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_frequent_keys_are_hot(skewed):
    hot_df = skewed.filter(find_hot_keys(skewed, "key").pieces() > 1)
    assert {row.key for row in hot_df.select("key").distinct().collect()} == {7, None}


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join(skewed, names, how):
    joined = Lookup.store(names, "key").attach(skewed, how)
    assert_tables_equal(joined, skewed.join(names, "key", how).select(joined.columns))


@pytest.mark.usefixtures("no_broadcasts")
def test_null_safe_join_matches_null_keys(skewed, names):
    joined = Lookup.store(names, "key", null_is_key=True).attach(skewed)
    assert joined.filter("key IS NULL").groupBy("name").count().collect() == [
        ("name -1", 5000)
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_salting_spreads_hot_keys_across_partitions(spark, skewed, names):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        assert largest_partition_share(skewed.join(names, "key", "left")) > 1 / 3
        assert largest_partition_share(Lookup.store(names, "key").attach(skewed)) < 0.08


def test_broadcast_decision_uses_uncompressed_size(spark, skewed, names):
    long_names = names.withColumn("name", F.repeat(F.lit("x"), 5000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200KB"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            Lookup.store(names, "key").attach(skewed)
        )
        assert "Broadcast" not in get_physical_plan(
            Lookup.store(long_names, "key").attach(skewed)
        )
