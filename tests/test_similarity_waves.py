"""Test the eager shuffle cleanup that lets replicated per-user lists be created and freed one batch at a time."""

import time

import pytest
from halfstar.session import eager_shuffle_cleanup
from halfstar.sources.scratch import materialize
from tests.checking import list_shuffle_files


def test_eager_cleanup_removes_shuffle_files_after_materialize(spark):
    initial_files = list_shuffle_files(spark)
    deadline = time.monotonic() + 10
    with eager_shuffle_cleanup(spark):
        materialized_df = materialize(
            spark.range(1000).repartition(3).groupBy("id").count()
        )
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - initial_files
    assert materialized_df.count() == 1000
