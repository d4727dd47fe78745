"""Persistent state that is updated incrementally with new ratings, without reprocessing the log."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import is_valid
from halfstar.operators.effects import DEFAULT_LAM, MOVIE_USER, EffectModel
from halfstar.sources.scratch import materialize_with_metrics
from halfstar.sources.versioned import UpsertTable, VersionedTable


class CurrentRatings:
    """The latest rating per user and movie. Ties are broken in favour of the feed, then the highest id."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark,
            folder,
            "user_id bigint, movie_id bigint, rating double, ts bigint, from_feed boolean, row_id bigint",
            key=["user_id", "movie_id"],
            precedence=["ts", "from_feed", "row_id"],
        )

    @property
    def is_started(self) -> bool:
        """Whether any version of the table has been written."""
        return self._table.next_version > 0

    def merge_log(self, ratings: DataFrame) -> None:
        """Upsert valid rows of the rating log."""
        self._merge(
            ratings.selectExpr("*", "false AS from_feed", "rating_id AS row_id")
        )

    def merge_feed(self, events: DataFrame) -> None:
        """Upsert valid feed events. Events older than the stored rating are ignored."""
        self._merge(events.selectExpr("*", "true AS from_feed", "event_id AS row_id"))

    def _merge(self, updates: DataFrame) -> None:
        self._table.upsert(updates, self._table.next_version)

    def read(self) -> DataFrame:
        """Read the current ratings, with ``source`` set to ``log`` or ``feed``."""
        return self._table.read().selectExpr(
            "user_id",
            "movie_id",
            "rating",
            "ts",
            "if(from_feed, 'feed', 'log') AS source",
        )


class ProcessedFileLog:
    """Tracks processed input files by path, size and modification time, so a replaced file counts as new."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "file_path string, file_size bigint, file_modification_time timestamp"
        self._table = VersionedTable(spark, folder, schema)

    @contextlib.contextmanager
    def new_rows(self, source: DataFrame) -> Iterator[DataFrame | None]:
        """Yield the rows of unprocessed files, or None. Mark the files as processed if the ``with`` block succeeds."""
        processed_files = self._table.read()
        source_files = source.select(
            *(f"_metadata.{name}" for name in processed_files.columns)
        ).distinct()
        new_files, metrics = materialize_with_metrics(
            source_files.subtract(processed_files), paths=F.collect_list("file_path")
        )
        yield (
            source.filter(F.col("_metadata.file_path").isin(*metrics["paths"]))
            if metrics["paths"]
            else None
        )
        if metrics["paths"]:
            self._table.append(new_files, self._table.next_version)


class EffectState:
    """The state needed to update movie and user effects exactly as new ratings arrive.

    A new rating changes the mean, and therefore every movie and user effect. Per-user totals can't
    capture that, so the state holds the count and mean of each (user, movie) pair in the log, plus
    the events applied since. Those events are also used to deduplicate later batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._pairs = VersionedTable(
            spark,
            f"{folder}/pairs",
            "user_id bigint, movie_id bigint, rating double, times bigint",
        )
        self._events = VersionedTable(
            spark,
            f"{folder}/events",
            "event_id bigint, user_id bigint, movie_id bigint, rating double",
        )

    @property
    def is_started(self) -> bool:
        """Whether the state has been initialized from the log."""
        return self._pairs.next_version > 0

    def start(self, ratings: DataFrame) -> None:
        """Initialize the state from the valid rows of the log."""
        pairs = ratings.groupBy("user_id", "movie_id").agg(
            F.avg("rating").alias("rating"), F.count("*").alias("times")
        )
        self._pairs.replace(pairs, version=0)

    def apply(self, batch: DataFrame) -> None:
        """Append a feed batch's valid events, skipping any that were already applied.

        Ids mostly increase over time, so filtering on the batch's id range lets the scan skip most stored events.
        """
        events = batch.filter(is_valid()).select(
            "event_id", "user_id", "movie_id", "rating"
        )
        min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
        if min_id is None:
            return
        applied_ids = (
            self._events.read()
            .select("event_id")
            .filter(F.col("event_id").between(min_id, max_id))
        )
        new_events = events.distinct().join(applied_ids, "event_id", "left_anti")
        self._events.append(new_events, self._events.next_version)

    def model(self, lam: float = DEFAULT_LAM, with_events: bool = True) -> EffectModel:
        """Fit movie and user effects from the state. The result matches a full refit."""
        ratings = self._pairs.read()
        if with_events:
            ratings = ratings.unionByName(
                self._events.read().selectExpr(
                    "user_id", "movie_id", "rating", "1L AS times"
                )
            )
        return EffectModel.fit(ratings, MOVIE_USER, lam, weight="times")


def effect_shifts(old_model: EffectModel, new_model: EffectModel) -> DataFrame:
    """Return ``effect``, ``id``, ``n``, ``value`` and ``shift`` (new minus old) per movie and user in the new model."""
    movies, users = (
        new_model.tables[effect]
        .table.join(
            old_model.tables[effect].select(F.col("value").alias("old")).table,
            f"{effect}_id",
            "left",
        )
        .selectExpr(
            f"'{effect}' AS effect",
            f"{effect}_id AS id",
            "n",
            "value",
            "value - old AS shift",
        )
        for effect in MOVIE_USER
    )
    return movies.unionByName(users)
