"""Rule-based URL filtering with a character n-gram classifier as fallback, using only built-in Spark functions.

One Markov model is trained on allowed URLs and one on blocked URLs. Each interpolates across context
lengths with Witten-Bell smoothing, so rarely seen contexts get less weight. A URL's score is its
mean per-character log-likelihood ratio between the two models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import nest_input_columns, digest, materialize_lookup, store
from halfstar.operators.lookup import Lookup
from halfstar.sources.scratch import discard

ALLOW, BLOCK = "allow", "block"

_VERDICTS = (ALLOW, BLOCK)
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"
# Unseen characters fall back to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 256
_CALIBRATION_FOLDS = 5
# Log ratios are summed as integer multiples of this unit, so the result is independent of summation order.
_UNIT = 1e-9


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


class HoldoutMetrics(NamedTuple):
    """Per-class recall and Brier score on held-out examples."""

    n_urls: int
    allow_recall: float
    block_recall: float
    brier_score: float


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` and its ``verdict`` (null if none matches).

    Host and path are empty if the URL is null or lacks ``://``. Ties between rules go to the first one listed.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_df = pages.withColumns(
        {"host": _extract_host(url), "path": F.regexp_extract(url, _URL_PATTERN, 2)}
    )
    rule_names = [F.lit(None).cast("string")]
    verdicts = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_names.append(F.when(is_match, rule.host + rule.path))
        verdicts.append(F.when(is_match, rule.verdict))
    return parsed_df.withColumns(
        {"rule": F.coalesce(*rule_names), "verdict": F.coalesce(*verdicts)}
    )


@dataclass(frozen=True)
class UrlModel:
    """The allow and block n-gram models, with a linear calibration from score to log-odds of being allowed.

    For each verdict and observed n-gram (``run``) of up to ``order`` characters, ``weights`` holds the
    discounted conditional probability of its last character (``share``) and its backoff weight when used
    as a context (``escape``). An optional key before ``run`` identifies the cross-validation fold.
    """

    weights: Lookup
    order: int
    threshold: float = 0.0
    slope: float = 1.0
    held_out: HoldoutMetrics | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 5, fold_by_host: bool = False
    ) -> UrlModel:
        """Fit the model on all distinct pairs of ``url`` and ``verdict``.

        N-grams are counted once, in five folds. For calibration, each fold is scored with out-of-fold counts;
        ``fold_by_host`` keeps a host's URLs in one fold to measure performance on unseen hosts. The threshold is
        the midpoint of the two classes' mean held-out scores, and the slope assumes two normal distributions with
        equal priors. If a class appears in only one fold, or the scores don't separate the classes, the
        uncalibrated log ratio is used. If either class has no examples, every probability is 0.5.
        """
        labelled = examples.filter(F.col("verdict").isin(*_VERDICTS)).withColumn(
            "url", F.coalesce("url", F.lit(""))
        )
        fold = F.pmod(
            F.xxhash64(_extract_host("url") if fold_by_host else "url"),
            F.lit(_CALIBRATION_FOLDS),
        ).cast("int")
        n_folds = {
            verdict: F.size(
                F.collect_set(F.when(F.col("verdict") == verdict, F.col("fold")))
            )
            for verdict in _VERDICTS
        }
        labelled = materialize_lookup(
            labelled.select("url", "verdict").distinct().withColumn("fold", fold),
            **n_folds,
        )
        counts_df = store(_count_ngrams(labelled, order))
        totals_df = counts_df.withColumns(
            {
                "is_used": F.lit(True),
                **{verdict: _sum_over_folds(verdict) for verdict in _VERDICTS},
            }
        )
        model = cls(materialize_lookup(_ngram_weights(totals_df), "run"), order)
        min_folds = min(map(labelled.measures.get, _VERDICTS))
        if min_folds > 1:
            cv_model = cls(
                materialize_lookup(
                    _ngram_weights(_out_of_fold_counts(counts_df), "fold"),
                    "fold",
                    "run",
                ),
                order,
            )
            scores_df = cv_model._mean_ratios(labelled).table
            model = model._calibrated(scores_df)
            discard(cv_model.weights.table, scores_df)
        discard(labelled.table, counts_df)
        return model if min_folds else replace(model, slope=0.0)

    def score(self, pages: DataFrame) -> DataFrame:
        """Add each ``url``'s per-character ``log_ratio`` and ``allow_probability``. Null URLs are treated as empty."""
        urls = materialize_lookup(
            pages.select(F.coalesce("url", F.lit("")).alias("url")).distinct()
        )
        scores = self._mean_ratios(urls)
        discard(urls.table)
        scored_df = scores.attach(
            nest_input_columns(
                pages, ["log_ratio", "allow_probability"], digest=digest("url")
            )
        )
        return scored_df.select(
            "doc.*", "log_ratio", self._probability().alias("allow_probability")
        )

    def _probability(self) -> Column:
        return (1 + F.tanh(self.slope * (F.col("log_ratio") - self.threshold) / 2)) / 2

    def _calibrated(self, scores_df: DataFrame) -> UrlModel:
        class_stats = (
            scores_df.groupBy("verdict")
            .agg(F.avg("log_ratio"), F.var_pop("log_ratio"))
            .collect()
        )
        model, ((_, allow_mean, allow_variance), (_, block_mean, block_variance)) = (
            self,
            sorted(class_stats),
        )
        if allow_mean > block_mean:
            variance = max((allow_variance + block_variance) / 2, _UNIT)
            model = replace(
                self,
                threshold=(allow_mean + block_mean) / 2,
                slope=(allow_mean - block_mean) / variance,
            )
        is_allowed = F.col("verdict") == ALLOW
        probability = model._probability()
        is_correct = ((probability >= 0.5) == is_allowed).cast("int")
        error = probability - is_allowed.cast("int")
        recalls = (
            F.avg(F.when(F.col("verdict") == verdict, is_correct))
            for verdict in _VERDICTS
        )
        return replace(
            model,
            held_out=HoldoutMetrics(
                *scores_df.agg(F.count("*"), *recalls, F.avg(error**2)).first()
            ),
        )

    def _mean_ratios(self, urls: Lookup) -> Lookup:
        """Return distinct rows with ``url`` replaced by its ``digest`` and mean ``log_ratio``."""
        fold_keys = self.weights.keys[:-1]
        other_cols = urls.table.drop("url").columns
        ngrams_df = _repartition_if_small(urls).select(
            *other_cols,
            digest("url").alias("digest"),
            _char_ngrams("url", self.order).alias("gram"),
        )
        ngrams_df = ngrams_df.withColumn("salt", F.xxhash64("digest")).withColumn(
            "gram", F.explode("gram")
        )
        distinct_df = store(ngrams_df.select(*fold_keys, "gram").distinct())
        ratios = materialize_lookup(self._log_ratios(distinct_df), *fold_keys, "gram")
        mean = F.sum("units") * _UNIT / F.count("*")
        scores = materialize_lookup(
            ratios.attach(ngrams_df)
            .groupBy("digest", *other_cols)
            .agg(mean.alias("log_ratio")),
            "digest",
        )
        discard(distinct_df, ratios.table)
        return scores

    def _log_ratios(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute the log-likelihood ratio of each ``gram``'s last character, in fixed-point ``units``."""
        fold_keys = self.weights.keys[:-1]
        probs = self.weights.select(*(f"{verdict}_share" for verdict in _VERDICTS))
        backoffs = self.weights.select(*(f"{verdict}_escape" for verdict in _VERDICTS))
        backoffs = backoffs.derive(
            backoffs.table.withColumnRenamed("run", "context")
        ).keyed_by(*fold_keys, "context")
        suffixes_df = _ngram_suffixes(ngrams_df, self.order).withColumn(
            "salt", F.xxhash64("gram")
        )
        joined_df = backoffs.attach(probs.attach(suffixes_df), probe=suffixes_df)

        def interpolate_probability(verdict: str) -> Column:
            interpolated = F.lit(1 / _ALPHABET_SIZE)
            for length in range(1, self.order + 1):
                prob, backoff = (
                    F.max(F.when(F.col("length") == length, F.col(f"{verdict}_{part}")))
                    for part in ("share", "escape")
                )
                interpolated = (
                    F.coalesce(prob, F.lit(0.0))
                    + F.coalesce(backoff, F.lit(1.0)) * interpolated
                )
            return interpolated

        units = F.round(
            F.log(interpolate_probability(ALLOW) / interpolate_probability(BLOCK))
            / _UNIT
        ).cast("bigint")
        return joined_df.groupBy(*fold_keys, "gram").agg(units.alias("units"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 5,
    min_probability: float = 0.5,
) -> DataFrame:
    """Assign a ``verdict`` to every row by combining ``apply_rules`` and ``UrlModel.score``.

    The model is trained on URLs that match a rule. Any other URL is allowed if its probability is at least
    ``min_probability``. Duplicate URLs get identical results and count once in training.
    """
    model = UrlModel.fit(apply_rules(pages.select("url"), rules), order)
    predicted = F.when(F.col("allow_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    scored_df = model.score(pages)
    discard(model.weights.table)
    return apply_rules(scored_df, rules).withColumn(
        "verdict", F.coalesce("verdict", predicted)
    )


def _extract_host(url: Column | str) -> Column:
    return F.translate(F.regexp_extract(url, _URL_PATTERN, 1), _UPPER, _UPPER.lower())


def _char_ngrams(url: str, order: int) -> Column:
    """Return the lowercased URL's character n-grams of length ``order``, padded with start and end markers."""
    padded = F.concat(F.lit(_START * (order - 1)), F.lower(url), F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)


def _ngram_suffixes(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``length``, with that suffix (``run``) and its ``context``."""
    exploded_df = ngrams_df.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order)))
    )
    return exploded_df.withColumn("run", F.right("gram", "length")).withColumn(
        "context", F.expr("left(run, length - 1)")
    )


def _repartition_if_small(urls: Lookup) -> DataFrame:
    """Repartition a small table across all cores, since URLs are expensive to process relative to their size."""
    parallelism = urls.table.sparkSession.sparkContext.defaultParallelism
    return urls.table.repartition(parallelism) if urls.is_small else urls.table


def _count_ngrams(examples: Lookup, order: int) -> DataFrame:
    """Return each n-gram (``run``) and its ``context``, with an array of per-fold counts for each verdict.

    Only the highest-order n-grams are counted from the URLs; lower orders are aggregated from those counts.
    """
    folds = range(_CALIBRATION_FOLDS)
    conditions = {
        f"{verdict}_{fold}": f"verdict = '{verdict}' AND fold = {fold}"
        for verdict in _VERDICTS
        for fold in folds
    }
    ngrams_df = _repartition_if_small(examples).withColumn(
        "gram", F.explode(_char_ngrams("url", order))
    )
    counts = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    fold_counts = (
        F.array(
            *(F.sum(name) for name in conditions if name.startswith(verdict))
        ).alias(verdict)
        for verdict in _VERDICTS
    )
    return (
        _ngram_suffixes(ngrams_df.groupBy("gram").agg(*counts), order)
        .groupBy("context", "run")
        .agg(*fold_counts)
    )


def _sum_over_folds(verdict: str) -> Column:
    return sum(F.col(verdict)[fold] for fold in range(_CALIBRATION_FOLDS))


def _out_of_fold_counts(counts_df: DataFrame) -> DataFrame:
    """For each ``fold``, sum the other folds' counts and set ``is_used`` if the n-gram occurs in the fold itself."""
    folds_df = counts_df.withColumn(
        "fold", F.explode(F.lit(list(range(_CALIBRATION_FOLDS))))
    )
    in_fold = {verdict: F.col(verdict)[F.col("fold")] for verdict in _VERDICTS}
    return folds_df.withColumns(
        {
            "is_used": sum(in_fold.values()) > 0,
            **{
                verdict: _sum_over_folds(verdict) - in_fold[verdict]
                for verdict in in_fold
            },
        }
    )


def _ngram_weights(counts_df: DataFrame, *by: str) -> DataFrame:
    """Compute discounted probabilities for n-grams flagged ``is_used``, and backoff weights for their contexts."""
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy(*by, "context")
    ngram_fields = [F.col("run")]
    context_fields = [F.col("context").alias("run")]
    for verdict in _VERDICTS:
        n_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        total = F.sum(verdict).over(context_window) + n_distinct
        prob_col = f"{verdict}_share"
        backoff_col = f"{verdict}_escape"
        counts_df = counts_df.withColumns(
            {
                prob_col: F.try_divide(verdict, total),
                backoff_col: F.try_divide(n_distinct, total),
            }
        )
        ngram_fields += [F.col(prob_col), F.lit(None).cast("double").alias(backoff_col)]
        context_fields += [
            F.lit(None).cast("double").alias(prob_col),
            F.col(backoff_col),
        ]
    weights_df = counts_df.filter("is_used").select(
        *by, F.inline(F.array(F.struct(*ngram_fields), F.struct(*context_fields)))
    )
    return weights_df.groupBy(*by, "run").agg(
        *(F.max(name).alias(name) for name in weights_df.drop(*by, "run").columns)
    )
