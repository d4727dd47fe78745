"""Holdout splits in which every held-out user and movie also appears in the training data."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_LEVELS, level_counts
from halfstar.operators.effects import EffectModel
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.sampling import StratifiedSampler
from halfstar.operators.skew import repartition_small_input
from halfstar.session import defaults
from halfstar.sources import files
from halfstar.sources.scratch import discard, materialize, materialize_with_metrics
from halfstar.sources.tables import table_path, write_table

VALIDATION_SHARE = Fraction(1, 10)
TEST_SHARE = Fraction(1, 5)
SIDES = ("train", "test", "dropped", "validation")

_PARTITION_COLUMNS = ("part", "side")
# One open writer per side avoids a sort in each task. Spark falls back to sorting once it reaches this limit.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(SIDES) + 1)
}
_materialize_packed = functools.partial(materialize, packed=True)


@dataclass(frozen=True)
class Split:
    """All valid ratings, with a ``side`` column assigning each to one of the subsets in ``SIDES``."""

    rows: DataFrame

    def of(self, *sides: str) -> DataFrame:
        """Return the rows in the given subsets."""
        return self.rows.filter(F.col("side").isin(*sides))

    @property
    def train(self) -> DataFrame:
        """The training set, used to fit models during development."""
        return self.of("train").drop("side")

    @property
    def test(self) -> DataFrame:
        """The test set, used for model comparison and tuning."""
        return self.of("test").drop("side")

    @property
    def dev(self) -> DataFrame:
        """All non-validation rows, used to train the final model."""
        return self.of("train", "test", "dropped").drop("side")

    @property
    def validation(self) -> DataFrame:
        """The validation set, used once to evaluate the final model."""
        return self.of("validation").drop("side")

    @functools.cached_property
    def histograms(self) -> tuple[list[int], list[int]]:
        """The train and test counts for each rating level, computed in one scan."""
        return (
            self.of("train", "test")
            .agg(level_counts("side = 'train'"), level_counts("side = 'test'"))
            .first()
        )

    @property
    def mean_model(self) -> EffectModel:
        """The baseline model, built from only the training set's mean and row count."""
        counts, _ = self.histograms
        rating_sum = sum(n * level for n, level in zip(counts, RATING_LEVELS))
        return EffectModel(
            rating_sum / sum(counts) if rating_sum else None, None, sum(counts), {}
        )

    @classmethod
    def store(cls, df: DataFrame, folder: str | None = None) -> Split:
        """Write the split once, to the ``sides`` table in ``folder`` or to a scratch table if no folder is given.

        The ``part=dev`` and ``part=validation`` partitions and their nested ``side=...`` partitions can be
        read as standalone tables. Reading one subset never scans another.
        """
        df = df.withColumn("part", F.expr("if(side = 'validation', side, 'dev')"))
        if not folder:
            with defaults(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                return cls(_materialize_packed(df, _PARTITION_COLUMNS).drop("part"))
        stored_df = write_table(df, folder, "sides", _PARTITION_COLUMNS)
        # An empty partitioned table has no data files to infer the schema from.
        files.write_note(
            df.sparkSession,
            f"{table_path(folder, 'sides')}/_columns",
            stored_df.schema.toDDL(),
        )
        return cls(stored_df.drop("part"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Split:
        """Load a split written to ``folder`` by ``store``."""
        path = table_path(folder, "sides")
        schema_ddl = files.read_text_file(spark, f"{path}/_columns")
        if not schema_ddl:
            raise FileNotFoundError(f"No complete split is saved in {folder}.")
        return cls(spark.read.schema(schema_ddl).parquet(path).drop("part"))


def split_validation(
    ratings: DataFrame, seed: int = 1, fraction: Fraction = VALIDATION_SHARE
) -> DataFrame:
    """Add ``stratum``, ``side`` (dev or validation) and ``returned`` to valid ratings.

    Samples ``fraction`` of each stratum for validation. Sampled rows with a cold-start user or movie
    cannot be scored, so they are reassigned to dev and flagged as ``returned``.
    """
    sampler = StratifiedSampler("outer", fraction, seed)
    return _hold_out_validation(*_add_sampling_hashes(ratings, sampler), sampler)[0]


def split_development(
    ratings: DataFrame,
    seed: int = 1,
    validation_share: Fraction = VALIDATION_SHARE,
    test_share: Fraction = TEST_SHARE,
    folder: str | None = None,
) -> Split:
    """Hold out validation as in ``split_validation``, sample the test set from dev and store the split.

    Test rows with a cold-start user or movie are labeled ``dropped`` instead of being reassigned to train.
    """
    outer_sampler = StratifiedSampler("outer", validation_share, seed)
    inner_sampler = StratifiedSampler("inner", test_share, seed)
    hashed_df, counts = _add_sampling_hashes(ratings, outer_sampler, inner_sampler)
    df, dev_counts = _hold_out_validation(hashed_df, counts, outer_sampler)
    in_dev = F.col("side") == "dev"
    sample = inner_sampler.draw(df.filter(in_dev), dev_counts)
    df = df.withColumn("drawn", in_dev & sample.drawn)
    cold_start_lookups = _find_fully_sampled_keys(df.filter(in_dev))
    if all(lookup.is_small for lookup in cold_start_lookups):
        df = join_lookups(df, *cold_start_lookups)
    else:
        # Only sampled rows need the cold-start check, so avoid shuffling the rest.
        sampled_df = join_lookups(
            df.filter("drawn").drop(inner_sampler.ticket),
            *cold_start_lookups,
            packed=True,
        )
        df = df.filter("NOT drawn").unionByName(sampled_df, allowMissingColumns=True)
    side = (
        F.when(~in_dev, "validation")
        .when(~F.col("drawn"), "train")
        .when(_is_covered(), "test")
        .otherwise("dropped")
    )
    split = Split.store(df.select(*ratings.columns, side.alias("side")), folder)
    discard(hashed_df)
    return split


def _add_sampling_hashes(
    ratings: DataFrame, *samplers: StratifiedSampler
) -> tuple[DataFrame, list[int]]:
    """Materialize sampling hashes for reuse in later scans, counting rating levels in the same pass."""
    df = repartition_small_input(ratings, "rating_id")
    for sampler in samplers:
        df = sampler.with_tickets(df)
    df, metrics = materialize_with_metrics(
        df, _materialize_packed, counts=level_counts()
    )
    return df, metrics["counts"]


def _hold_out_validation(
    df: DataFrame, counts: Sequence[int], sampler: StratifiedSampler
) -> tuple[DataFrame, list[int]]:
    """Return the ``split_validation`` result and dev counts per rating level. Only sampled rows are materialized."""
    sample = sampler.draw(df, counts)
    df = df.withColumns({"stratum": sample.stratum, "drawn": sample.drawn}).drop(
        sampler.ticket
    )
    columns = df.drop("drawn").columns
    sampled_df = join_lookups(
        df.filter("drawn"), *_find_fully_sampled_keys(df), packed=True
    ).select(
        *columns,
        F.when(_is_covered(), "validation").otherwise("dev").alias("side"),
        (~_is_covered()).alias("returned"),
    )
    sampled_df, metrics = materialize_with_metrics(
        sampled_df, _materialize_packed, held=level_counts(where="NOT returned")
    )
    unsampled_df = df.filter("NOT drawn").selectExpr(
        *columns, "'dev' AS side", "false AS returned"
    )
    return unsampled_df.unionByName(sampled_df), [
        n - n_held_out for n, n_held_out in zip(counts, metrics["held"])
    ]


def _find_fully_sampled_keys(df: DataFrame) -> list[Lookup]:
    """Find the movies and users whose rows were all sampled, in one scan. These are a small minority of the keys."""
    keys_df = df.selectExpr("stack(2, 0, movie_id, 1, user_id) AS (kind, id)", "drawn")
    cold_start_df = (
        keys_df.groupBy("kind", "id")
        .agg(F.bool_and("drawn").alias("is_lost"))
        .filter("is_lost")
    )
    cold_start_df, metrics = materialize_with_metrics(
        cold_start_df, counts=F.expr("array(count_if(kind = 0), count_if(kind = 1))")
    )
    # Size each lookup separately so movies can still be broadcast when the user lookup is too large.
    tables = {
        key: cold_start_df.filter(F.col("kind") == kind).selectExpr(
            f"id AS {key}", f"is_lost AS lost_{key}"
        )
        for kind, key in enumerate(["movie_id", "user_id"])
    }
    return [
        Lookup.bounded(table, key, max_rows=n)
        for (key, table), n in zip(tables.items(), metrics["counts"])
    ]


def _is_covered() -> Column:
    """Check whether a row's user and movie both appear in the unsampled rows.

    Requires a prior join with the lookups from ``_find_fully_sampled_keys``.
    """
    return F.expr("lost_movie_id IS NULL AND lost_user_id IS NULL")


def compute_split_balance(split: Split) -> DataFrame:
    """Return each subset's size, distinct user and movie counts, and rating mean and standard deviation.

    ``max_level_gap`` is the largest absolute difference between its rating proportions and the overall ones.
    """
    side_stats = split.rows.groupBy("side").agg(
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("sd"),
        level_counts().alias("counts"),
    )
    level_gaps = (
        F.expr(f"abs(counts[{i}] / n - sum(counts[{i}]) OVER () / sum(n) OVER ())")
        for i in range(len(RATING_LEVELS))
    )
    return side_stats.select(
        "side",
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
        "n_users",
        "n_movies",
        "mean_rating",
        "sd",
        F.greatest(*level_gaps).alias("max_level_gap"),
    )
