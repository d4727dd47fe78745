import pytest
from pyspark.sql import functions as F

from halfstar.llm.frames import BROADCAST_SETTING, materialize_lookup, store
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.sieve import join_with_bloom_filter
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.substring_dedup import dedup_substrings
from halfstar.operators.lookup import Lookup
from tests.checking import get_physical_plan, session_settings
from tests.llm import corpus


@pytest.mark.parametrize("how", ["left", "inner"])
def test_bloom_filter_join_shuffles_few_unmatched_rows(spark, monkeypatch, how):
    original_attach, shuffled_dfs = Lookup.attach, []

    def spy_attach(lookup, df, *args):
        if not lookup.is_small:
            shuffled_dfs.append(df)
        return original_attach(lookup, df, *args)

    monkeypatch.setattr(Lookup, "attach", spy_attach)
    df = spark.range(20_000).select(
        "id", F.when(F.col("id") > 0, F.col("id") % 10_000).alias("key")
    )
    with session_settings(spark, {BROADCAST_SETTING: "8k"}):
        lookup = materialize_lookup(
            spark.range(0, 10_000, 10).selectExpr("id AS key", "-id AS finding"), "key"
        )
        joined_df = join_with_bloom_filter(lookup, df, how)
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup.table, "key", how).select(*joined_df.columns).collect()
    )
    assert len(shuffled_dfs) == 1 and 1999 <= shuffled_dfs[0].count() < 2400


@pytest.mark.parametrize(
    "operator", [dedup_lines, drop_near_duplicates, dedup_substrings]
)
def test_bloom_filter_does_not_change_operator_results(spark, operator):
    def collect_sorted(df):
        return sorted(corpus.collect_and_check_columns(df), key=repr)

    rows = corpus.make_edge_case_rows()
    docs = store(
        corpus.documents(spark, [*rows, rows[-1], (None, rows[-2][1])])
    ).repartition(3)
    with session_settings(spark, {BROADCAST_SETTING: "240"}):
        bloom_result_df = operator(docs)
    assert "_bits" in get_physical_plan(bloom_result_df)
    assert collect_sorted(bloom_result_df) == collect_sorted(operator(docs))
