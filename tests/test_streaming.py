"""Streaming and incremental jobs produce the same tables regardless of batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.operators.incremental import EffectState
from halfstar.plans import models, updates, updates_sql
from halfstar.plans.inputs_sql import IS_VALID
from halfstar.sources import files
from halfstar.streaming import feed, feed_sql, monitoring, monitoring_sql
from halfstar.streaming.runner import Pace
from halfstar.streaming.tables import current_movie_effects, open_table
from tests import made_up
from tests.checking import assert_tables_equal, rows_of, run_sql

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def backdate_file(path: Path, years: int) -> None:
    """Backdate a file to simulate a backfill copied with its original modification time."""
    os.utime(path, (time.time() - years * 365 * made_up.DAY,) * 2)


class StagedDataSource:
    """A data directory that receives the rating feed and score requests in three parts.

    Each delivery is backdated to one year before the previous one.
    """

    def __init__(self, folder: Path):
        self.folder = folder
        self._tables = made_up.make_edge_case_tables()
        self._n_deliveries = 0
        folder.mkdir()
        for name in ("ratings", "movies"):
            pq.write_table(
                made_up.table(name, self._tables[name]), folder / f"{name}.parquet"
            )

    def deliver(self, *parts: int) -> str:
        for name in ("rating_feed", "score_requests"):
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            for part in parts:
                # Spark ignores names with a leading underscore, so it never reads a partially written file.
                pq.write_table(
                    made_up.table(name, self._tables[name][part::3]),
                    table_dir / "_arriving",
                )
                backdate_file(table_dir / "_arriving", self._n_deliveries)
                (table_dir / "_arriving").rename(table_dir / f"{part}.parquet")
        self._n_deliveries += 1
        return str(self.folder)


@pytest.fixture(scope="module")
def model_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("fitted")
    models.fit_effects(spark, awkward_dir, str(output_dir))
    return str(output_dir / "model")


def inject_second_batch_failure(
    monkeypatch, after_commit: bool, table: str = ""
) -> None:
    """Raise an error just before or after `table` is committed in the second micro-batch.

    Targets the first table committed in that batch by default.
    """
    original_write_note = files.write_note

    def failing_write_note(spark, path, text=""):
        is_target = f"{table}/_commits/0000000001-" in path
        if after_commit or not is_target:
            original_write_note(spark, path, text)
        if is_target:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(files, "write_note", failing_write_note)


@pytest.mark.parametrize(
    ("job", "sql", "after_commit"),
    [
        (feed.stream_enrich_feed, feed_sql.STREAM_ENRICH_FEED, True),
        (feed.stream_weekly_mean, feed_sql.STREAM_WEEKLY_MEAN, False),
        (feed.stream_movie_effects, feed_sql.STREAM_MOVIE_EFFECTS, False),
        (feed.stream_weekly_top_movies, feed_sql.STREAM_WEEKLY_TOP_MOVIES, True),
        (feed.stream_latest_ratings, feed_sql.STREAM_LATEST_RATINGS, True),
        (monitoring.stream_model_error, monitoring_sql.STREAM_MODEL_ERROR, True),
        (
            monitoring.stream_request_outcomes,
            monitoring_sql.STREAM_REQUEST_OUTCOMES,
            False,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_resumes_after_failure(
    spark, tmp_path, monkeypatch, model_dir, job, sql, after_commit
):
    source = StagedDataSource(tmp_path / "data")
    options = {"output_dir": str(tmp_path / "output"), "pace": ONE_FILE_PER_BATCH}
    if job.__module__ == monitoring.__name__:
        options["model_dir"] = model_dir
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_second_batch_failure(patch, after_commit)
        job(spark, source.deliver(0, 1), **options)
    data_dir = source.deliver(2)
    assert_tables_equal(job(spark, data_dir, **options), run_sql(data_dir, sql))


def test_requests_and_events_stay_deduplicated_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, model_dir
):
    data_dir = StagedDataSource(tmp_path / "data").deliver(0, 1)
    output_dir = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_second_batch_failure(patch, after_commit=True, table="seen_requests")
        monitoring.stream_request_outcomes(
            spark, data_dir, output_dir, model_dir, ONE_FILE_PER_BATCH
        )
    outcomes_df = monitoring.stream_request_outcomes(
        spark, data_dir, output_dir, model_dir, ONE_FILE_PER_BATCH
    )
    assert_tables_equal(
        outcomes_df, run_sql(data_dir, monitoring_sql.STREAM_REQUEST_OUTCOMES)
    )
    expected_events = run_sql(
        data_dir,
        f"SELECT DISTINCT * EXCLUDE (received_at) FROM rating_feed WHERE {IS_VALID}",
    )
    expected_requests = run_sql(
        data_dir, "SELECT DISTINCT * FROM score_requests WHERE COLUMNS(*) IS NOT NULL"
    )
    assert_tables_equal(
        open_table(spark, output_dir, "seen_events").read(), expected_events
    )
    assert_tables_equal(
        open_table(spark, output_dir, "seen_requests").read(), expected_requests
    )


def test_batch_without_valid_rows_produces_no_outcomes(spark, tmp_path, model_dir):
    data_dir = made_up.write_folder(
        tmp_path, score_requests=[(1, None, 1, 0)], rating_feed=[(1, 1, 1, 3.7, 0, 0)]
    )
    assert monitoring.stream_request_outcomes(
        spark, data_dir, model_dir=model_dir
    ).isEmpty()


def test_running_stream_output_is_readable_after_each_batch(spark, tmp_path):
    source = StagedDataSource(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            feed.stream_movie_effects,
            spark,
            source.deliver(),
            output_dir,
            Pace(poll_seconds=1),
        )
        try:
            for part in range(2):
                data_dir, deadline = source.deliver(part), time.monotonic() + 120
                while (
                    open_table(spark, output_dir, "movie_totals").next_version <= part
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
                assert_tables_equal(
                    current_movie_effects(spark, output_dir),
                    run_sql(data_dir, feed_sql.STREAM_MOVIE_EFFECTS),
                )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert not future.result().isEmpty()


def test_invalid_events_are_quarantined(spark, awkward_dir, tmp_path):
    feed.stream_enrich_feed(spark, awkward_dir, str(tmp_path / "enriched"))
    updates.merge_rating_feed(spark, awkward_dir, str(tmp_path / "merged"))
    invalid_events = run_sql(
        awkward_dir, f"SELECT DISTINCT * FROM rating_feed WHERE NOT {IS_VALID}"
    )
    assert len(invalid_events) == 11
    assert_tables_equal(
        open_table(spark, str(tmp_path / "enriched"), "rejected_events").read(),
        invalid_events,
    )
    assert_tables_equal(
        updates.rejected_events(spark, str(tmp_path / "merged")).read(), invalid_events
    )


def test_text_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for name in "ab":
        (landing_dir / name).write_text("1::2::3::4\nnot a rating\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_second_batch_failure(patch, after_commit=True)
        feed.stream_ingest_ratings(
            spark, str(landing_dir), output_dir, ONE_FILE_PER_BATCH
        )
    (landing_dir / "c").write_text("1::2::3::4")
    backdate_file(landing_dir / "c", years=1)
    assert (
        rows_of(feed.stream_ingest_ratings(spark, str(landing_dir), output_dir))
        == [(1, 2, 3.0, 4, date(1970, 1, 4))] * 3
    )
    assert (
        rows_of(open_table(spark, output_dir, "rejected_lines").read())
        == [("not a rating",)] * 2
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (updates.merge_rating_feed, updates_sql.MERGE_RATING_FEED),
        (updates.refresh_effects, updates_sql.REFRESH_EFFECTS),
    ],
    ids=["merge", "refresh"],
)
def test_incremental_updates_match_full_recompute(spark, tmp_path, job, sql):
    source = StagedDataSource(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    job(spark, source.deliver(2), output_dir)
    data_dir = source.deliver(0, 1)
    assert_tables_equal(job(spark, data_dir, output_dir), run_sql(data_dir, sql))


def test_applying_a_batch_is_idempotent(spark, frame, tmp_path):
    state = EffectState(spark, str(tmp_path))
    state.start(frame("ratings", [(1, 1, 1, 2.0, 0), (2, 1, 1, 3.0, 0)]))
    for _ in range(2):
        state.apply(
            frame(
                "rating_feed",
                [(7, 1, 1, 4.0, 0, 0), (7, 1, 1, 4.0, 0, 0), (8, 1, 1, 99.0, 0, 0)],
            )
        )
    model = state.model()
    assert (model.n_ratings, model.mu) == (3, 3.0)
