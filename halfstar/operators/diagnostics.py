"""Model error analysis and uncertainty estimates for error metrics."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import midnight_seconds
from halfstar.functions.genres import single_genres
from halfstar.functions.hashing import uniform
from halfstar.functions.metrics import TIE_DECIMALS, squared_error
from halfstar.functions.scale import RATING_LEVELS
from halfstar.operators.catalogue import join_movie_metadata
from halfstar.operators.effects import DEFAULT_LAM, MOVIE_USER, EffectModel
from halfstar.operators.family import ModelFamily, make_variant
from halfstar.operators.lookup import Lookup
from halfstar.operators.profiles import aggregate_by_bin
from halfstar.operators.ranking import top_k
from halfstar.operators.trend import Smoother


def errors_by_support(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute test RMSE with and without regularization, binned by the movie's or user's training row count."""
    unregularized = make_variant(MOVIE_USER, 0)
    regularized = make_variant(MOVIE_USER, lam)
    family = ModelFamily(train, [unregularized, regularized])
    return (
        family.attach(test)
        .selectExpr(
            f"{family.residual(unregularized)} AS plain",
            f"{family.residual(regularized)} AS shrunk",
            "stack(2, 'movie', n_movie, 'user', n_user) AS (dimension, n_train)",
        )
        .groupBy(
            "dimension", F.expr("shiftleft(1L, length(bin(n_train)) - 1) AS support")
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sqrt(avg(plain * plain)) AS rmse_plain"),
            F.expr("sqrt(avg(shrunk * shrunk)) AS rmse_shrunk"),
        )
    )


def worst_misses(predictions: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """Return the k predictions with the largest absolute ``error``, with the movie's title and training row count."""
    errors = predictions.selectExpr(
        "rating_id",
        "user_id",
        "movie_id",
        "rating",
        "prediction",
        "rating - prediction AS error",
        "n_movie AS n_train",
    )
    worst = top_k(
        errors.withColumn("size", F.round(F.abs("error"), TIE_DECIMALS)),
        [F.desc("size"), "rating_id"],
        k,
    )
    return (
        join_movie_metadata(worst, movies, "title")
        .select(
            "rank",
            "rating_id",
            "user_id",
            "movie_id",
            "title",
            "rating",
            "prediction",
            "error",
            "n_train",
        )
        .orderBy("rank")
    )


def errors_by_genre(predictions: DataFrame) -> DataFrame:
    """Compute ``n``, ``bias`` (the mean of rating minus prediction) and ``rmse`` for each individual genre."""
    return (
        predictions.groupBy("genres")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("rating") - F.col("prediction")).alias("total"),
            F.sum(squared_error()).alias("squares"),
        )
        .withColumn("genre", F.explode(single_genres()))
        .groupBy("genre")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(total) / sum(n) AS bias"),
            F.expr("sqrt(sum(squares) / sum(n)) AS rmse"),
        )
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Compute the mean prediction, mean rating and out-of-range prediction count per half-star prediction bin."""
    bins = aggregate_by_bin(
        predictions,
        "prediction",
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(
            ~F.col("prediction").between(RATING_LEVELS[0], RATING_LEVELS[-1])
        ).alias("n_off_scale"),
    )
    return bins.fillna(0, ["n_off_scale"])


def effect_gains(
    predictions: DataFrame, mu: float | None, effects: Sequence[str]
) -> DataFrame:
    """Compute the mean reduction in squared error from each added effect and whether it exceeds two standard errors."""
    residual = F.col("rating") - F.lit(mu)
    gain_stats = []
    for effect in effects:
        value = F.col(f"b_{effect}")
        gain = value * (2 * residual - value)
        std_error = F.try_divide(F.stddev_samp(gain), F.sqrt(F.count("*")))
        gain_stats.append(F.struct(F.lit(effect), F.count("*"), F.avg(gain), std_error))
        residual -= value
    return (
        predictions.agg(F.array(*gain_stats).alias("tests"))
        .select(F.inline("tests").alias("effect", "n", "mean_gain", "se"))
        .withColumn("helps", F.expr("mean_gain > 2 * se"))
    )


def bootstrap_rmse(
    predictions: DataFrame, resamples: int = 200, seed: int = 1
) -> DataFrame:
    """Return one row with the exact ``rmse`` and a 95% confidence interval from a user-level cluster bootstrap.

    Uses the Poisson bootstrap: each user gets an independent Poisson(1) weight in each resample, so tasks
    need no coordination. Resample 0 is the original sample, with a weight of 1 for every user.
    """
    poisson_cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(k) for k in range(12)
    )
    when_clauses = " ".join(
        f"WHEN draw < {threshold!r}D THEN {k}"
        for k, threshold in enumerate(poisson_cdf)
    )
    user_errors = predictions.groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum(squared_error()).alias("squares")
    )
    resample_errors = (
        user_errors.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
        )
        .withColumn("draw", uniform(seed, "user_id", "resample"))
        .withColumn(
            "times", F.expr(f"CASE WHEN resample = 0 THEN 1 {when_clauses} ELSE 12 END")
        )
        .groupBy("resample")
        .agg(
            F.expr("sum(times * n) AS n"),
            F.expr("sum(times) AS n_users"),
            F.expr("sqrt(try_divide(sum(times * squares), sum(times * n))) AS rmse"),
        )
    )
    return resample_errors.selectExpr(
        "coalesce(min_by(n, resample), 0) AS n",
        "coalesce(min_by(n_users, resample), 0) AS n_users",
        "min_by(rmse, resample) AS rmse",
        "percentile(if(resample > 0, rmse, NULL), 0.025) AS low",
        "percentile(if(resample > 0, rmse, NULL), 0.975) AS high",
    )


def predict_with_time_trend(
    train: DataFrame, df: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Predict ratings from movie and user effects plus a smoothed trend of the weekly mean residuals."""
    model = EffectModel.fit(train, MOVIE_USER, lam)
    smoother = Smoother.of(
        model.residuals(train).groupBy("week").agg(F.avg("residual").alias("left")),
        "left",
    )
    trend_df = (
        df.select("week")
        .distinct()
        .withColumn("b_time", smoother.at(midnight_seconds("week"))["trend"])
    )
    return (
        Lookup.store(trend_df, "week")
        .attach(model.predict(df), probe=df)
        .withColumn("prediction", F.expr("prediction + b_time"))
        .withColumn("n_unseen", F.expr("n_unseen + int(b_time IS NULL)"))
    )
