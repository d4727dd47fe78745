"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import materialize_lookup, store
from halfstar.llm.phrase_counts import count_phrases
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.ranking import add_row_numbers
from halfstar.sources.scratch import discard

# Scores are Dice coefficients in parts per million.
_SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    per_lang: int = 2000,
) -> DataFrame:
    """Return the top collocations per language by running ``count_phrases`` and then ``rank_collocations``.

    Only ``lang`` and ``text`` are read. Null and empty texts are ignored, and a language with no frequent
    phrases produces no rows.
    """
    counts = count_phrases(docs, min_count, max_words)
    ranked = rank_collocations(counts, nested_percent, per_lang)
    discard(counts)
    return ranked


def rank_collocations(
    counts: DataFrame, nested_percent: int = 80, per_lang: int = 2000
) -> DataFrame:
    """Rank multi-word phrases by Dice coefficient and return the top ``per_lang`` for each language.

    Output columns are ``lang``, ``rank``, ``phrase``, ``a`` (phrase count), ``l`` and ``r`` (counts of its left and
    right parts), ``n`` (total words in the language) and ``score``. Each two-way split scores ``2a / (l + r)`` in
    integer parts per million, and the phrase takes its lowest-scoring split, the leftmost on ties.
    A phrase is dropped if a longer one accounts for at least ``nested_percent`` percent of its occurrences.
    Ranking ties are broken by ``a`` descending, then by the phrase's byte order.
    """
    count_lookup = Lookup.of(counts, "lang", "phrase")
    splits = counts.selectExpr(
        "lang", "phrase", "n AS a", "split(phrase, ' ') AS words"
    ).filter("size(words) > 1")
    splits = splits.withColumn(
        "k", F.expr("explode(sequence(1, size(words) - 1))")
    ).selectExpr(
        "lang",
        "a",
        "k",
        "xxhash64(phrase) AS salt",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - size(words)) AS tail",
    )
    part_lookups = (
        count_lookup.derive(counts.toDF("lang", part_column, count_column)).keyed_by(
            "lang", part_column
        )
        for part_column, count_column in (("head", "l"), ("tail", "r"))
    )
    splits = store(join_lookups(splits, *part_lookups, how="inner").drop("salt"))
    widened = splits.withColumns(
        {f"wide_{name}": F.col(name).cast("decimal(20, 0)") for name in "alr"}
    )

    score = F.expr(f"({2 * _SCORE_SCALE} * wide_a) div (wide_l + wide_r) AS score")
    phrases = widened.groupBy("lang", F.concat_ws(" ", "head", "tail").alias("phrase"))
    min_scores = phrases.agg(
        F.min(F.struct(score, "k", "a", "l", "r")).alias("cut")
    ).select("lang", "phrase", "cut.*")
    # Heads and tails suffice: if any longer phrase meets the threshold, so does one that is a single word longer.
    parts = widened.selectExpr(
        "lang", "wide_a", "stack(2, head, wide_l, tail, wide_r) AS (phrase, n)"
    )
    nested = (
        parts.filter(100 * F.col("wide_a") >= nested_percent * F.col("n"))
        .select("lang", "phrase")
        .distinct()
    )

    scored = store(min_scores.join(nested, ["lang", "phrase"], "left_anti"))
    numbered = add_row_numbers(
        scored, ["lang", F.desc("score"), F.desc("a"), "phrase"], "number"
    )
    discard(splits, scored)
    lang_offsets = numbered.groupBy("lang").agg(F.min("number").alias("first"))
    langs = materialize_lookup(
        lang_offsets.join(counts.filter("phrase = ''").drop("phrase"), "lang"), "lang"
    )
    ranked = (
        langs.attach(numbered)
        .withColumn("rank", F.expr("number - first + 1"))
        .filter(F.col("rank") <= per_lang)
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
