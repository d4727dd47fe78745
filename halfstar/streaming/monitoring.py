"""Streaming jobs that monitor a saved model's error on live traffic.

Both jobs use the model in ``model_dir``. If none is given, the first run fits and saves a model on the
historical ratings, and later runs load it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_WEEK
from halfstar.operators.catalogue import catalogue_lookup, with_week
from halfstar.operators.comparison import TARGET_RMSE
from halfstar.operators.effects import EffectModel
from halfstar.operators.lookup import Lookup
from halfstar.operators.matching import match_requests
from halfstar.operators.registry import load_serving_model
from halfstar.plans.models import fit_effects
from halfstar.sources.scratch import discard, materialize, resolve_output_folder
from halfstar.sources.tables import read_input, union_by_name, stream_input
from halfstar.streaming.feed import stream_valid_events
from halfstar.streaming.runner import Pace, run_batches, deduplicate_stream
from halfstar.streaming.tables import open_table

__all__ = ["stream_model_error", "stream_request_outcomes"]


def _make_predictor(
    spark: SparkSession, data_dir: str, folder: str, model_dir: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that scores rows with a user, movie and timestamp. Unseen levels have zero effect."""
    if not model_dir and not EffectModel.is_saved(spark, f"{folder}/model"):
        fit_effects(spark, data_dir, folder)
    model = load_serving_model(spark, model_dir or f"{folder}/model")
    genre_lookup = catalogue_lookup(read_input(spark, data_dir, "movies"), "genres")
    return lambda df: model.predict(
        with_week(genre_lookup.attach(df, packed=True)),
        unseen_as_zero=True,
        packed=True,
    )


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``weekly_errors``: the model's bias and RMSE per week of the feed, and whether it meets the target."""
    folder = resolve_output_folder(spark, output_dir, "stream_model_error")
    predict = _make_predictor(spark, data_dir, folder, model_dir)
    table = open_table(spark, folder, "weekly_errors")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        # Treat each event as a partial aggregate with n = 1, so it merges directly with the stored weekly metrics.
        event_metrics = predict(events).selectExpr(
            "week",
            "1L AS n",
            "bigint(n_user IS NULL OR n_movie IS NULL) AS n_cold",
            "rating - prediction AS bias",
            "abs(rating - prediction) AS rmse",
        )
        weekly_metrics = (
            event_metrics.unionByName(table.read().drop("meets_target"))
            .groupBy("week")
            .agg(
                F.expr("sum(n) AS n"),
                F.expr("sum(n_cold) AS n_cold"),
                F.expr("sum(n * bias) / sum(n) AS bias"),
                F.expr("sqrt(sum(n * rmse * rmse) / sum(n)) AS rmse"),
            )
        )
        table.replace(
            weekly_metrics.withColumn("meets_target", F.col("rmse") < TARGET_RMSE),
            batch_id,
        )

    run_batches(stream_valid_events(spark, data_dir, pace), process_batch, folder, pace)
    return table.read()


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join served predictions to the ratings that follow within a week, however late either arrives.

    Appends to ``request_outcomes``. Each request and event is stored once, in ``seen_requests`` and ``seen_events``,
    and each batch is joined to those tables. Only rows with a hot (user, movie) join key are replicated.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_request_outcomes")
    predict = _make_predictor(spark, data_dir, folder, model_dir)
    table = open_table(spark, folder, "request_outcomes")
    seen_requests, seen_events = (
        open_table(spark, folder, name) for name in ("seen_requests", "seen_events")
    )

    def load_prior_candidates(
        requests: DataFrame, events: DataFrame
    ) -> list[DataFrame]:
        """Return the requests and events from earlier batches that could match the current batch."""
        time_ranges = requests.unionByName(events, allowMissingColumns=True).groupBy(
            "user_id", "movie_id"
        )
        time_ranges = time_ranges.agg(
            F.min("ts").alias("earliest"), F.max("ts").alias("latest")
        )
        key_lookup = Lookup.store(
            time_ranges,
            "user_id",
            "movie_id",
            earliest=F.min("earliest"),
            latest=F.max("latest"),
        )
        in_time_range = F.col("ts").between(
            F.lit(key_lookup.measures["earliest"]) - SECONDS_PER_WEEK,
            F.lit(key_lookup.measures["latest"]) + SECONDS_PER_WEEK,
        )
        candidates = [
            materialize(
                key_lookup.attach(seen_table.read().filter(in_time_range), "left_semi")
            )
            for seen_table in (seen_requests, seen_events)
        ]
        discard(key_lookup.table)
        return candidates

    def append_outcomes(requests: DataFrame, events: DataFrame, batch_id: int) -> None:
        join_inputs, prior_candidates = [(requests, events)], []
        if seen_requests.next_version or seen_events.next_version:
            prior_requests, prior_events = prior_candidates = load_prior_candidates(
                requests, events
            )
            join_inputs = [
                (requests, events.unionByName(prior_events)),
                (prior_requests, events),
            ]
        new_matches = [match_requests(*pair) for pair in join_inputs]
        # Materialize the matches, or hot key detection for each large model table would recompute the join.
        matched_df = materialize(union_by_name(matches for matches, _ in new_matches))
        outcomes = predict(matched_df).selectExpr(
            "request_id",
            "event_id",
            "wait_seconds",
            "prediction",
            "rating",
            "rating - prediction AS error",
        )
        table.append(outcomes, batch_id)
        discard(matched_df, *prior_candidates, *(grid.table for _, grid in new_matches))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = batch_df.drop("event_id", "rating").filter("request_id IS NOT NULL")
        events = batch_df.drop("request_id").filter("event_id IS NOT NULL")
        # Commit outcomes first, so a replayed batch never joins against its own rows in the seen tables.
        if batch_id >= table.next_version:
            append_outcomes(requests, events, batch_id)
        seen_requests.append(requests.sortWithinPartitions("ts"), batch_id)
        seen_events.append(events.sortWithinPartitions("ts"), batch_id)

    request_stream = deduplicate_stream(
        stream_input(spark, data_dir, "score_requests", pace.files_per_batch).dropna(),
        "request_id",
    )
    run_batches(
        request_stream.unionByName(
            stream_valid_events(spark, data_dir, pace), allowMissingColumns=True
        ),
        process_batch,
        folder,
        pace,
    )
    return table.read()
