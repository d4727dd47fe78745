"""Rankings of top-rated and most-rated movies. ``movie_stats`` is the output of ``profiles.compute_movie_moments``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import single_genres
from halfstar.functions.metrics import desc_rounded, mean_rating, regularized_effect
from halfstar.operators.catalogue import join_movie_metadata
from halfstar.operators.effects import DEFAULT_LAM
from halfstar.operators.ranking import top_counts_with_ties, top_k, top_k_per_group
from halfstar.sources.scratch import materialize, materialize_with_metrics

CHARTED_LEVELS = (2.5, 4.5)


def top_movies_per_rating_level(
    ratings: DataFrame,
    movies: DataFrame,
    levels: Sequence[float] = CHARTED_LEVELS,
    k: int = 5,
) -> DataFrame:
    """Return the k movies that received each rating level most often, including ties."""
    filtered_df = ratings.filter(F.col("rating").isin(*levels))
    counts = materialize(
        filtered_df.groupBy(F.col("rating").alias("level"), "movie_id").agg(
            F.count("*").alias("n")
        )
    )
    ranked_df = join_movie_metadata(
        top_counts_with_ties(counts, "level", k), movies, "title"
    )
    return ranked_df.select("level", "movie_id", "title", "n", "rank").orderBy(
        "level", "rank", "movie_id"
    )


def top_movies_by_mean(
    movie_stats: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top k movies by unregularized mean rating, regardless of rating count."""
    means = join_movie_metadata(movie_stats, movies, "title").withColumn(
        "rating", mean_rating()
    )
    return top_k(means, [F.desc("rating"), "movie_id"], k).select(
        "rank", "movie_id", "title", "rating", "n"
    )


def _regularized_scores(movie_stats: DataFrame, lam: float) -> DataFrame:
    """Return each movie's ``n``, ``mean_rating`` and ``score`` (the global mean plus the regularized effect)."""
    movie_stats, metrics = materialize_with_metrics(
        movie_stats, mu=F.expr("sum(total) / sum(n)")
    )
    score = regularized_effect(metrics["mu"], lam) + F.lit(metrics["mu"])
    return movie_stats.select(
        "movie_id", "n", score.alias("score"), mean_rating().alias("mean_rating")
    )


def top_movies_by_score(
    movie_stats: DataFrame, movies: DataFrame, k: int = 10, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Return the top k movies by regularized score, with their rank by unregularized mean as ``plain_rank``."""
    scores = _regularized_scores(movie_stats, lam)
    order = [desc_rounded("score"), "movie_id"]
    means = top_k(scores, order, k).agg(F.collect_set("mean_rating")).first()[0]
    higher_counts = scores.agg(
        F.array(*(F.count_if(F.col("mean_rating") > mean) for mean in means))
    ).first()[0]
    ranks = F.map_from_arrays(
        F.lit(means).cast("array<double>"), F.lit(higher_counts).cast("array<bigint>")
    )
    return top_k(join_movie_metadata(scores, movies, "title"), order, k).select(
        "rank",
        "movie_id",
        "title",
        "n",
        "score",
        "mean_rating",
        (ranks[F.col("mean_rating")] + 1).alias("plain_rank"),
    )


def best_per_genre(
    movie_stats: DataFrame, movies: DataFrame, k: int = 10, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Return the top k movies by regularized score within each individual genre."""
    enriched_df = join_movie_metadata(
        _regularized_scores(movie_stats, lam), movies, "title", "genres"
    )
    exploded_df = enriched_df.withColumn("genre", F.explode(single_genres()))
    ranked_df = top_k_per_group(
        exploded_df, ["genre"], [desc_rounded("score"), "movie_id"], k
    )
    return ranked_df.select("genre", "rank", "movie_id", "title", "n", "score")
