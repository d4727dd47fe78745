import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from halfstar.llm.aligned import join_partitionwise
from halfstar.llm.frames import BROADCAST_SETTING, materialize_lookup, store
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.substring_dedup import dedup_substrings
from tests.checking import get_physical_plan, session_settings
from tests.llm import corpus


@pytest.mark.usefixtures("shuffled", "no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_preserves_partitions_row_order_and_raw_bytes(spark, tmp_path, how):
    # A third of the rows share one join key, some keys are null, and every text is invalid UTF-8.
    source_df = spark.range(0, 9000, 1, 3).selectExpr(
        "id",
        "if(id % 3 = 0, 10, nullif(id % 500, 7)) AS key",
        "struct(concat(string(x'ff'), md5(string(id)))) AS doc",
    )
    source_df.write.option("parquet.block.size", 8192).parquet(str(tmp_path / "rows"))
    lookup = materialize_lookup(
        spark.range(0, 500, 10).selectExpr("id AS key", "array(-id) AS finding"), "key"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        df = spark.read.parquet(str(tmp_path / "rows")).filter(
            "id NOT BETWEEN 1000 AND 2500"
        )
        select_exprs = ["spark_partition_id()", "id", "hex(doc.col1)", "key"]
        actual = (
            join_partitionwise(lookup, df, how)
            .selectExpr(*select_exprs, "finding")
            .collect()
        )
        expected = df.selectExpr(
            *select_exprs, "if(key % 10 = 0, array(-key), NULL)"
        ).collect()
    assert (
        actual == [row for row in expected if how == "left" or row[-1]]
        and actual[-1][0] > 10
    )


@pytest.mark.usefixtures("shuffled")
def test_join_accepts_empty_input_and_raises_if_rows_change_between_scans(spark):
    df = store(spark.range(50))
    lookup = materialize_lookup(
        spark.range(9).selectExpr("id AS key", "1 AS finding"), "key"
    )
    assert join_partitionwise(lookup, df.filter("id < 0").toDF("key")).collect() == []
    with pytest.raises(SparkRuntimeException, match="changed between scans"):
        join_partitionwise(
            lookup, df.select(F.unix_micros(F.now()).alias("key"))
        ).collect()


@pytest.mark.usefixtures("shuffled")
def test_falls_back_to_regular_join_when_row_order_is_nondeterministic(spark):
    df = store(spark.range(50).toDF("key"))
    lookup = materialize_lookup(df.selectExpr("key", "-key AS finding"), "key")
    for repartitioned_df in (
        df.repartition(2),
        df.limit(9),
        df.orderBy("key").limit(9),
        df.coalesce(2),
    ):
        assert "Join" in get_physical_plan(join_partitionwise(lookup, repartitioned_df))


@pytest.mark.parametrize(
    "operator", [dedup_lines, drop_near_duplicates, dedup_substrings]
)
def test_operators_return_same_rows_and_order_with_broadcast_disabled(spark, operator):
    rows = corpus.make_edge_case_rows()
    docs = store(corpus.documents(spark, [*rows, (None, rows[-2][1])]))
    with session_settings(spark, {BROADCAST_SETTING: "-1"}):
        partitionwise_df = operator(docs)
    assert not re.search("Exchange|Join", get_physical_plan(partitionwise_df))
    assert corpus.collect_and_check_columns(
        partitionwise_df
    ) == corpus.collect_and_check_columns(operator(docs))
