"""Tables maintained by the streaming jobs. Open one with a job's ``output_dir`` to read it at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import mean_rating, regularized_effect
from halfstar.operators.effects import DEFAULT_LAM
from halfstar.sources.tables import SCHEMAS
from halfstar.sources.versioned import UpsertTable, VersionedTable

_SCHEMAS = {
    "typed_ratings": "user_id bigint, movie_id bigint, rating double, ts bigint, week date",
    "rejected_lines": "line string",
    "enriched_events": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, "
        "title string, genres string, week date"
    ),
    "rejected_events": SCHEMAS["rating_feed"],
    "weekly_means": "week date, n bigint, mean_rating double",
    "movie_totals": "movie_id bigint, n bigint, total double",
    "weekly_charts": "week date, movie_id bigint, title string, n bigint, rank int",
    "latest_ratings": "user_id bigint, movie_id bigint, event_id bigint, rating double, ts bigint, n_events bigint",
    "weekly_errors": "week date, n bigint, n_cold bigint, bias double, rmse double, meets_target boolean",
    "seen_requests": SCHEMAS["score_requests"],
    "seen_events": "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "request_outcomes": (
        "request_id bigint, event_id bigint, wait_seconds bigint, prediction double, rating double, error double"
    ),
}

# Tables with one row per key. A movie's count only increases, so the row with the highest count is the latest.
_UPSERT_CONFIGS = {
    "movie_totals": {"key": ["movie_id"], "precedence": ["n"]},
    "latest_ratings": {
        "key": ["user_id", "movie_id"],
        "precedence": ["ts", "event_id"],
        "summed": ["n_events"],
    },
}


def open_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """Open one of a job's tables as of its last committed batch."""
    if name in _UPSERT_CONFIGS:
        return UpsertTable(
            spark, f"{folder}/{name}", _SCHEMAS[name], **_UPSERT_CONFIGS[name]
        )
    return VersionedTable(spark, f"{folder}/{name}", _SCHEMAS[name])


def current_movie_effects(
    spark: SparkSession, folder: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute each movie's regularized effect from the stored ``movie_totals``.

    Every event shifts the global mean and therefore all effects, so they are computed at read time.
    """
    totals = open_table(spark, folder, "movie_totals").read()
    global_mean = totals.agg(F.expr("sum(total) / sum(n)")).first()[0]
    return totals.select(
        "movie_id",
        "n",
        mean_rating().alias("mean_rating"),
        regularized_effect(global_mean, lam).alias("effect"),
    )
