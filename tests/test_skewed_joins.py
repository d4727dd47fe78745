"""Joins against a lookup table too large to broadcast avoid a full shuffle of the input."""

import contextlib
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from halfstar.operators import lookup
from halfstar.operators.effects import ALL_EFFECTS, TIMELESS_EFFECTS, EffectModel
from halfstar.operators.lookup import Lookup
from halfstar.plans.inputs import load_model_rows
from halfstar.sources.scratch import materialize
from tests.checking import assert_tables_equal, session_settings

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


def test_skewed_join_materializes_only_rows_with_rare_keys(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    skewed_df = spark.range(10_000).withColumn(
        "key", F.expr("if(id < 9000, id % 10, nullif(id - 9000, 500))")
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "concat('name ', id) AS name")
    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        joined_df = Lookup.of(lookup_df, "key").attach_skewed(skewed_df)
        assert_tables_equal(
            joined_df,
            skewed_df.join(lookup_df, "key", "left").select(joined_df.columns),
        )
    assert max(row_counts) == 990


@contextlib.contextmanager
def shuffled_to_meet(spark, key):
    """Capture the input rows of each shuffle join on `key` as an Arrow table.

    Lowers the broadcast threshold so that the full user and movie tables cannot be broadcast.
    """
    shuffled_tables = []
    original_attach = Lookup.attach

    def attach_spy(lookup_table, df, *args, **kwargs):
        if lookup_table.keys == (key,) and not lookup_table.is_small:
            shuffled_tables.append(df.toArrow())
        return original_attach(lookup_table, df, *args, **kwargs)

    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), patch.object(
        Lookup, "attach", attach_spy
    ):
        yield shuffled_tables


@pytest.mark.parametrize("effects", [ALL_EFFECTS, TIMELESS_EFFECTS], ids="+".join)
def test_large_effects_match_broadcast_fit_and_user_join_shuffles_only_keys(
    spark, skewed_dir, effects
):
    expected = (
        EffectModel.fit(load_model_rows(spark, skewed_dir), effects)
        .to_table()
        .toArrow()
    )
    with shuffled_to_meet(spark, "user_id") as shuffled_tables:
        assert_tables_equal(
            EffectModel.fit(load_model_rows(spark, skewed_dir), effects).to_table(),
            expected,
        )
    (table,) = shuffled_tables
    assert set(map(str, table.schema.types)) <= {"int64", "date32[day]"}


def test_rare_movie_join_shuffles_only_required_columns(spark, skewed_dir):
    effects = ["movie", "user"]
    with shuffled_to_meet(spark, "movie_id") as shuffled_tables:
        EffectModel.fit(load_model_rows(spark, skewed_dir, effects), effects)
    assert [table.column_names for table in shuffled_tables] == [
        ["movie_id", "user_id", "n", "total"]
    ]
