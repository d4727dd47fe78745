"""The additive rating model: a global mean plus one regularized effect per movie, user, week and genre combination.

Effects are fitted sequentially, once each, on the residuals of the earlier effects::

    effect(level) = sum(rating - mu - earlier effects) / (row count of the level + lam)
"""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse, regularized_effect
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.scratch import discard, materialize
from halfstar.sources.tables import read_table, union_by_name, write_table

# The column that holds each effect's level, in the default fitting order.
LEVEL_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "week": "week",
    "genres": "genres",
}
ALL_EFFECTS = tuple(LEVEL_COLUMNS)
MOVIE_USER = ("movie", "user")
TIMELESS_EFFECTS = ("movie", "user", "genres")
DEFAULT_LAM = 5.0
# Successive fits into the same model folder alternate between these subfolders.
_SLOTS = ("blue", "green")


def model_name(effects: Sequence[str]) -> str:
    """Build a model name from its effects in fitting order, such as ``movie+week``, or ``none`` if it has none."""
    return "+".join(effects) or "none"


def has_null_level(effect: str) -> bool:
    """Return whether null is a valid level. This holds only for genres; a null user, movie or week never matches."""
    return effect == "genres"


@dataclass(frozen=True)
class EffectModel:
    """A fitted model. ``tables`` maps each effect, in fitting order, to its (level, ``n``, ``value``) table."""

    mu: float | None
    lam: float | None
    n_ratings: int
    tables: dict[str, Lookup]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        effects: Sequence[str] = ALL_EFFECTS,
        lam: float | None = DEFAULT_LAM,
        mu: float | None = None,
        weight: str = "1L",
        folder: str | None = None,
    ) -> EffectModel:
        """Fit on valid ratings that have a column for each effect's level, using one aggregation per effect.

        ``mu`` defaults to the mean rating. ``weight`` names a column with the number of ratings each row
        represents. A null ``lam``, from a tuning run that selected no value, produces null effects.

        If ``folder`` is set, the model is saved during fitting, so each table is written only once. Tables go to
        the inactive blue/green slot, so the existing model stays loadable until the new one is complete.
        """
        # From here on, each row represents n ratings, and total is their residual sum after the effects fitted so far.
        keys = dict.fromkeys(LEVEL_COLUMNS[effect] for effect in effects)
        df = df.selectExpr(*keys, f"{weight} AS n", f"{weight} * rating AS total")
        sums = F.sum("n").alias("n"), F.sum("total").alias("total")
        slot = _get_inactive_slot(df.sparkSession, folder) if folder else None
        if not effects:
            n_ratings, mean = df.selectExpr(
                "coalesce(sum(n), 0)", "sum(total) / sum(n)"
            ).first()
            mu = mean if mu is None else mu

        tables, temp_dfs, base_df = {}, [], df
        for position, effect in enumerate(effects, 1):
            key = LEVEL_COLUMNS[effect]
            grouped = df.groupBy(key).agg(*sums)
            write = materialize
            if folder:
                # The scalar subquery reuses the aggregation's shuffle, so the mean needs no extra scan.
                mean = (
                    grouped.selectExpr("sum(total) / sum(n)").scalar()
                    if mu is None
                    else mu
                )
                grouped = grouped.withColumn("value", regularized_effect(mean, lam))
                write = functools.partial(
                    write_table, folder=f"{folder}/{slot}", name=effect
                )
            metrics = {"n": F.sum("n"), "total": F.sum("total")}
            lookup = Lookup.store(
                grouped, key, null_is_key=has_null_level(effect), write=write, **metrics
            )
            n_ratings = lookup.measures["n"] or 0
            if mu is None and n_ratings:
                mu = lookup.measures["total"] / n_ratings
            tables[effect] = lookup.select(
                "n", regularized_effect(mu, lam).alias("value")
            )

            remaining = effects[position:]
            if not remaining:
                break
            fitted = tables[effect].select(F.expr("value AS _fitted"))
            only_low_cardinality = set(remaining) <= {"week", "genres"}
            if only_low_cardinality and not fitted.is_small:
                # For a large effect table, adjust the remaining levels' aggregates so the join shuffles only keys.
                partial_sums = materialize(
                    df.groupBy(*remaining).agg(*sums)
                ), _effect_adjustments(fitted, base_df, remaining)
                df = union_by_name(partial_sums)
                temp_dfs += partial_sums
            else:
                temp_dfs.append(fitted.attach_skewed(df))
                df = (
                    temp_dfs[-1]
                    .withColumn("total", F.expr("total - n * _fitted"))
                    .drop("_fitted")
                )
            # Pre-aggregate by (week, genres), since the remaining effects need only those sums.
            if only_low_cardinality and len(remaining) > 1:
                base_df = df = materialize(df.groupBy("week", "genres").agg(*sums))
                temp_dfs.append(df)
        discard(*temp_dfs)
        model = cls(mu, lam, n_ratings, tables)
        if folder:
            model._write_manifest(df.sparkSession, folder, slot=slot)
        return model

    @property
    def mean(self) -> Column:
        """``mu`` as a column; null if the model was fitted on no ratings."""
        return F.lit(self.mu).cast("double")

    def attach(self, df: DataFrame, packed: bool = False) -> DataFrame:
        """Add each effect as ``b_<effect>`` and its support as ``n_<effect>``; null for unseen levels.

        ``packed`` reduces shuffle size for large effect tables, but a later grouping by user can't reuse that shuffle.
        """
        lookups = (
            table.select(F.expr(f"n AS n_{effect}"), F.expr(f"value AS b_{effect}"))
            for effect, table in self.tables.items()
        )
        return join_lookups(df, *lookups, packed=packed)

    def predict(
        self, df: DataFrame, unseen_as_zero: bool = False, packed: bool = False
    ) -> DataFrame:
        """Add the ``attach`` columns, the unclipped ``prediction`` and ``n_unseen``, the number of unseen levels.

        An unseen level makes the prediction null, unless ``unseen_as_zero`` is set to treat its effect as zero.
        """
        terms = (
            F.expr(f"coalesce(b_{effect}, 0D)" if unseen_as_zero else f"b_{effect}")
            for effect in self.tables
        )
        n_unseen = " + ".join(
            ["0", *(f"int(n_{effect} IS NULL)" for effect in self.tables)]
        )
        return self.attach(df, packed).withColumns(
            {"prediction": sum(terms, self.mean), "n_unseen": F.expr(n_unseen)}
        )

    def residuals(self, df: DataFrame) -> DataFrame:
        """Add the ``predict`` columns and ``residual``, the rating minus the prediction."""
        return self.predict(df).withColumn("residual", F.expr("rating - prediction"))

    def to_table(self) -> DataFrame:
        """Return the model, including the global mean, as rows of ``effect``, ``level``, ``n`` and ``value``."""
        dfs = [
            lookup.table.selectExpr(
                f"'{effect}' AS effect",
                f"string({lookup.keys[0]}) AS level",
                "n",
                "value",
            )
            for effect, lookup in self.tables.items()
        ]
        mean_df = dfs[0].select(
            F.lit("mean"),
            F.lit(None).cast("string"),
            F.expr("coalesce(sum(n), 0)"),
            self.mean,
        )
        return union_by_name([*dfs, mean_df.toDF(*dfs[0].columns)])

    def save(self, folder: str) -> None:
        """Write one table per effect and then ``model.json``, so that a partially written model can't be loaded."""
        spark = next(iter(self.tables.values())).table.sparkSession
        files.write_note(spark, f"{folder}/model.json")
        writes = (
            functools.partial(write_table, lookup.table, folder, name)
            for name, lookup in self.tables.items()
        )
        run_concurrently(spark, *writes)
        self._write_manifest(spark, folder)

    def _write_manifest(
        self, spark: SparkSession, folder: str, **extra_fields: str
    ) -> None:
        sizes = {
            name: {"n_rows": lookup.n_rows, "n_bytes": lookup.n_bytes}
            for name, lookup in self.tables.items()
        }
        manifest = {
            "mu": self.mu,
            "lam": self.lam,
            "n_ratings": self.n_ratings,
            "effects": sizes,
            **extra_fields,
        }
        files.write_note(spark, f"{folder}/model.json", json.dumps(manifest, indent=2))

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a fully saved model."""
        return bool(files.read_text_file(spark, f"{folder}/model.json"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EffectModel:
        """Load a model written by ``save``."""
        manifest = files.read_manifest(spark, f"{folder}/model.json")
        sizes = manifest["effects"]
        table_folder = f"{folder}/{manifest['slot']}" if "slot" in manifest else folder

        def read_effect(effect: str) -> Lookup:
            table = read_table(spark, table_folder, effect)
            keys = (LEVEL_COLUMNS[effect],)
            return Lookup(
                table, keys, null_is_key=has_null_level(effect), **sizes[effect]
            ).select("n", "value")

        reads = [functools.partial(read_effect, effect) for effect in sizes]
        tables = dict(zip(sizes, run_concurrently(spark, *reads))) if reads else {}
        return cls(manifest["mu"], manifest["lam"], manifest["n_ratings"], tables)


def _effect_adjustments(
    fitted: Lookup, df: DataFrame, level_cols: Sequence[str]
) -> DataFrame:
    """Compute the adjustments that subtract a fitted effect from the ``total`` of each week and genres group.

    Genres are dictionary-encoded when the mapping is small, so the shuffle carries integer ids instead of strings.
    """

    def sum_adjustments(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        joined = fitted.attach(
            input_df.select(*fitted.keys, *keys, "n"), probe=df, packed=True
        )
        return joined.groupBy(*keys).agg(
            F.expr("0L AS n"), F.expr("-sum(n * _fitted) AS total")
        )

    if "genres" not in level_cols:
        return materialize(sum_adjustments(df, level_cols))
    genre_ids = (
        df.select("genres")
        .distinct()
        .withColumn("_genres", F.monotonically_increasing_id())
    )
    genre_lookup = Lookup.store(genre_ids, "genres", null_is_key=True)
    if genre_lookup.is_small:
        adjustments = sum_adjustments(
            genre_lookup.attach(df),
            [col.replace("genres", "_genres") for col in level_cols],
        )
        adjustments = materialize(
            genre_lookup.keyed_by("_genres").attach(adjustments).drop("_genres")
        )
    else:
        adjustments = materialize(sum_adjustments(df, level_cols))
    discard(genre_lookup.table)
    return adjustments


def _get_inactive_slot(spark: SparkSession, folder: str) -> str:
    active_slot = json.loads(
        files.read_text_file(spark, f"{folder}/model.json") or "{}"
    ).get("slot")
    return next(slot for slot in _SLOTS if slot != active_slot)


def summarize_errors(predictions: DataFrame) -> DataFrame:
    """Aggregate the output of ``predict`` into one row with ``n``, ``n_unscored`` and ``rmse``."""
    return predictions.agg(
        F.count("*").alias("n"),
        F.expr("count_if(n_unseen > 0) AS n_unscored"),
        rmse().alias("rmse"),
    )


@dataclass(frozen=True)
class Baseline:
    """Regularized movie and user effects with their training ``ratings``. Downstream models train on the residuals."""

    model: EffectModel
    ratings: DataFrame
    stored_cells: Lookup | None = None

    @functools.cached_property
    def cells(self) -> Lookup:
        """The mean ``residual`` and rating count (``times``) per user-movie pair, materialized once."""
        return self.stored_cells or aggregate_residuals(self.model, self.ratings)

    def attach(self, df: DataFrame, packed: bool = False) -> DataFrame:
        """Add the ``baseline`` prediction, treating the effect of an unseen user or movie as zero."""
        return self.model.predict(
            df, unseen_as_zero=True, packed=packed
        ).withColumnRenamed("prediction", "baseline")


def fit_baseline(
    ratings: DataFrame, lam: float = DEFAULT_LAM, materialize_residuals: bool = True
) -> Baseline:
    """Fit the baseline on valid ratings. Factor models compute their own residuals and can skip materializing them."""
    model = EffectModel.fit(ratings, MOVIE_USER, lam)
    return Baseline(
        model,
        ratings,
        aggregate_residuals(model, ratings) if materialize_residuals else None,
    )


def aggregate_residuals(model: EffectModel, ratings: DataFrame) -> Lookup:
    """Compute the mean ``residual`` and rating count (``times``) per user-movie pair. Unseen levels contribute zero."""
    pairs = model.predict(ratings, unseen_as_zero=True).groupBy("user_id", "movie_id")
    residuals = pairs.agg(
        F.expr("avg(rating - prediction) AS residual"), F.expr("count(*) AS times")
    )
    return Lookup.store(residuals, "user_id", "movie_id")
