"""Local quadratic regression (LOESS) with tricube weights (Cleveland, 1979) over a weekly series.

Spark aggregates the ratings to one value per week. The series has about 52 rows per year regardless
of input size, so it is small enough to serialize in the closure of the UDF that evaluates the smoother.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import midnight_seconds

SPAN = 0.75
GRID_POINTS = 80
Z_95 = 1.959964
MIN_WEEKS_FOR_BAND = 8

_FIT_TYPE = pa.struct(
    [
        ("trend", pa.float64()),
        ("variance_factor", pa.float64()),
        ("own_weight", pa.float64()),
    ]
)


@dataclass(frozen=True)
class Smoother:
    """LOESS smoother for a weekly series with ascending timestamps ``x`` (epoch seconds) and values ``y``."""

    x: np.ndarray
    y: np.ndarray
    span: float = SPAN

    @classmethod
    def of(cls, weekly_df: DataFrame, value_col: str, span: float = SPAN) -> Smoother:
        """Build a smoother from a DataFrame with one row per ``week``, weighting all weeks equally."""
        series = (
            weekly_df.select(midnight_seconds("week").alias("x"), value_col)
            .toArrow()
            .sort_by("x")
        )
        return cls(series["x"].to_numpy(), series[value_col].to_numpy(), span)

    def weights(self, timestamp: float) -> np.ndarray | None:
        """Return each week's weight in the fit at ``timestamp``, or None if the window has fewer than three weeks."""
        n_neighbors = math.floor(self.span * len(self.x))
        distance = np.abs(self.x - timestamp)
        bandwidth = (
            np.partition(distance, n_neighbors - 1)[n_neighbors - 1]
            if n_neighbors
            else 0.0
        )
        in_window = distance < bandwidth
        if in_window.sum() < 3:
            return None
        u = (self.x[in_window] - timestamp) / bandwidth
        sqrt_tricube = (1 - np.abs(u) ** 3) ** 1.5
        weights = np.zeros(len(self.x))
        weights[in_window] = (
            np.linalg.pinv(np.vander(u, 3, increasing=True) * sqrt_tricube[:, None])[0]
            * sqrt_tricube
        )
        return weights

    def at(self, timestamp_col: Column | str) -> Column:
        """Evaluate the smoother, returning a struct of the trend, sum of squared weights and leverage."""

        def fit_point(timestamp: float) -> tuple[float, float, float] | None:
            weights = self.weights(timestamp)
            return (
                None
                if weights is None
                else (
                    weights @ self.y,
                    weights @ weights,
                    weights[self.x == timestamp].sum(),
                )
            )

        @F.arrow_udf(
            "struct<trend: double, variance_factor: double, own_weight: double>"
        )
        def evaluate(timestamps: pa.Array) -> pa.Array:
            return pa.array(
                [fit_point(timestamp) for timestamp in timestamps.to_pylist()],
                _FIT_TYPE,
            )

        return evaluate(timestamp_col)

    def grid(self, spark: SparkSession, n_points: int = GRID_POINTS) -> DataFrame:
        """Return ``point``, ``grid_ts`` and the fit on an evenly spaced grid from the first week to the last."""
        start_ts, end_ts = (self.x[0], self.x[-1]) if len(self.x) else (0, 0)
        grid_df = spark.range(
            n_points if end_ts > start_ts else 0, numPartitions=1
        ).select(
            F.expr("int(id + 1) AS point"),
            (
                float(start_ts)
                + float(end_ts - start_ts) * F.col("id") / (n_points - 1)
            ).alias("grid_ts"),
        )
        return grid_df.withColumn("fit", self.at("grid_ts")).select(
            "point", "grid_ts", "fit.*"
        )

    def noise_variance(self, spark: SparkSession) -> float | None:
        """Estimate the noise variance as the residual sum of squares divided by the residual degrees of freedom.

        Returns None if there are too few weeks or the ratio is undefined.
        """
        if len(self.x) < MIN_WEEKS_FOR_BAND:
            return None
        fitted_df = spark.createDataFrame(pa.table({"x": self.x, "y": self.y})).select(
            "y", self.at("x").alias("fit")
        )
        variance_sql = "try_divide(sum(pow(y - fit.trend, 2)), sum(1 - 2 * fit.own_weight + fit.variance_factor))"
        return fitted_df.selectExpr(
            f"if(count(fit.trend) = count(*), {variance_sql}, NULL)"
        ).first()[0]


def compute_trend_curve(
    weekly_df: DataFrame, value_col: str = "mean_rating"
) -> DataFrame:
    """Return the smoothed series at evenly spaced points."""
    return (
        Smoother.of(weekly_df, value_col)
        .grid(weekly_df.sparkSession)
        .select("point", "grid_ts", "trend")
    )


def compute_trend_band(
    weekly_df: DataFrame, value_col: str = "mean_rating"
) -> DataFrame:
    """Return the ``compute_trend_curve`` trend with its standard error and a pointwise 95% confidence band."""
    smoother = Smoother.of(weekly_df, value_col)
    se = F.sqrt(
        F.col("variance_factor")
        * F.lit(smoother.noise_variance(weekly_df.sparkSession))
    )
    low = F.col("trend") - Z_95 * se
    high = F.col("trend") + Z_95 * se
    return smoother.grid(weekly_df.sparkSession).select(
        "point", "trend", se.alias("se"), low.alias("low"), high.alias("high")
    )
