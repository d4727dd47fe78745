import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from halfstar.operators.incremental import CurrentRatings, ProcessedFileLog
from halfstar.session import defaults
from halfstar.sources import files, scratch
from halfstar.sources.scratch import discard, materialize, get_checkpoint_folder
from halfstar.sources.tables import write_table
from halfstar.sources.versioned import UpsertTable, VersionedTable
from tests.checking import rows_of


def list_versions(folder):
    return sorted(int(path.name.split("-")[0]) for path in folder.glob("0*"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(5)).inputFiles()
    )


def test_discard_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(5))
    output_df = write_table(spark.range(5), str(tmp_path), "kept")
    paths = [Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, output_df)]
    discard(scratch_df, output_df)
    assert [path.exists() for path in paths] == [False, True]


def test_defaults_respect_and_restore_caller_config(spark):
    with defaults(
        spark,
        {
            "spark.sql.shuffle.partitions": "99",
            "spark.sql.files.maxRecordsPerFile": "5",
        },
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_defaults_apply_until_last_overlapping_context_exits(spark):
    first, second = (
        defaults(spark, {"spark.sql.files.maxRecordsPerFile": "5"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_metrics_fall_back_to_materialized_table_on_observation_timeout(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_OBSERVATION_SECONDS", 0.1)
    monkeypatch.setattr(
        scratch.Observation, "get", property(lambda _: threading.Event().wait())
    )
    assert scratch.materialize_with_metrics(spark.range(5), n=F.count("*"))[1] == {
        "n": 5
    }


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_versioned_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), 1)
    assert rows_of(VersionedTable(spark, str(tmp_path), "id bigint").read()) == [
        (0,),
        (1,),
    ]


def test_run_deletes_own_superseded_versions_and_only_lists_those_of_earlier_runs(
    spark, tmp_path
):
    earlier_paths = ["_commits/0000000000-whole-earlier", "0000000000-whole-earlier"]
    spark.range(1).write.parquet(str(tmp_path / earlier_paths[1]))
    files.write_note(spark, str(tmp_path / earlier_paths[0]))
    for version in range(1, 6):
        VersionedTable(spark, str(tmp_path), "id bigint").replace(
            spark.range(version), version
        )
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert list_versions(tmp_path) == list_versions(tmp_path / "_commits") == [0, 4, 5]
    assert table.read().count() == 5
    assert (
        table.superseded()[:2] == [str(tmp_path / path) for path in earlier_paths]
        and len(table.superseded()) == 4
    )


def test_small_appends_are_compacted_without_rewriting_large_table(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), "id bigint", compact_every=4)

    open_table().append(spark.range(-100_000, 1), 0)
    base_files = set(open_table().read().inputFiles())
    for version in range(1, 10):
        open_table().append(spark.range(version, version + 1), version)
    active_files = set(open_table().read().inputFiles())
    assert (
        base_files < active_files
        and len({Path(path).parent for path in active_files}) < 4
    )
    assert open_table().read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        100_010,
        100_010,
    )


def test_merging_small_feeds_does_not_rewrite_full_table(spark, frame, tmp_path):
    CurrentRatings(spark, str(tmp_path)).merge_log(
        frame("ratings", [(user, user, 1, 3.0, 5) for user in range(500)])
    )
    for run in range(5):
        CurrentRatings(spark, str(tmp_path)).merge_feed(
            frame("rating_feed", [(run, run, 1, 5.0, 3 + run, 0)])
        )
    assert len(list(tmp_path.glob("*-whole-*"))) == 1
    assert rows_of(
        CurrentRatings(spark, str(tmp_path)).read().groupBy("source").count()
    ) == [("feed", 3), ("log", 497)]


def test_reads_only_new_or_modified_files(spark, tmp_path):
    def read_new_ids():
        with ProcessedFileLog(spark, str(tmp_path / "log")).new_rows(
            spark.read.parquet(str(tmp_path / "a feed"))
        ) as new_df:
            return None if new_df is None else rows_of(new_df)

    (tmp_path / "a feed").mkdir()
    for name, ids in [("first", [1]), ("second", [2]), ("first", [3, 4])]:
        pq.write_table(pa.table({"id": ids}), tmp_path / "a feed" / name)
        assert read_new_ids() == list(zip(ids))
    assert read_new_ids() is None


def test_upsert_results_are_consistent_across_compaction(spark, tmp_path):
    schema = "key int, ts int, value string, n bigint"
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        key=["key"],
        precedence=["ts"],
        summed=["n"],
        compact_every=2,
    )
    steps = [
        (
            [(1, 5, "a", 1), (2, 5, "b", 1), (2, 6, "c", 1)],
            [(1, 5, "a", 1), (2, 6, "c", 2)],
        ),
        ([(1, 4, "older", 1)], [(1, 5, "a", 2), (2, 6, "c", 2)]),
        (
            [(2, 7, "d", 1), (3, 1, "e", 1)],
            [(1, 5, "a", 2), (2, 7, "d", 3), (3, 1, "e", 1)],
        ),
    ]
    for version, (updates, expected) in enumerate(steps):
        table.upsert(spark.createDataFrame(updates, schema), version)
        assert rows_of(table.read()) == expected
