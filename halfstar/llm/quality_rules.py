"""Text quality rules built on native Spark functions: per-document metrics and per-host boilerplate removal.

Words are delimited by ASCII whitespace and lines by line feeds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import (
    nest_input_columns,
    digest,
    expand_struct,
    let,
    materialize_lookup,
    row_key,
    store,
)
from halfstar.llm.sieve import join_with_bloom_filter
from halfstar.operators.lookup import Lookup
from halfstar.sources.scratch import discard

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_SHORT_SENTENCE = r"^\s*(\S{1,20}\s+)?\S{1,20}[.!?]\s*\z"
_WINDOW_WORDS = 3
_POSITION_MASK = 2**31 - 1

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_OUTPUT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "n_frequent_lines",
    "kept_share",
    "kept_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of them are in repeated trigrams. A line is frequent if it appears in more than ``max_line_docs`` of its
    host's documents, regardless of host size. A document is boilerplate-heavy if less than ``min_kept_share`` of
    its characters remain once frequent lines are removed.

    A sentence of one or two words, such as "And.", recurs by chance on a large host, so such a line must also appear
    in more than ``max_brief_share`` of the host's documents. Two further exemptions are opt-in: lines with fewer than
    ``min_line_letters`` letters, and lines in at most ``max_line_share`` of their host's documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 5
    max_line_share: float = 0.0
    min_kept_share: float = 0.5
    min_line_letters: int = 1
    max_brief_share: float = 0.02

    def __post_init__(self) -> None:
        if self.max_line_share < 0:
            raise ValueError("max_line_share must not be negative.")


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``text_metrics``, ``base_failed``, ``kept``, ``n_frequent_lines``, ``kept_share`` and ``kept_text``.

    A document is kept unless it fails the base checks, as null and empty texts do, or is boilerplate-heavy.
    Lines are compared by their lowercased letters, ignoring digits, punctuation and whitespace; a line without
    letters is never frequent. Null hosts are treated as one host. Identical texts on a host count as one
    document, so exact duplicates and repeated rows don't inflate line frequencies.

    Near duplicates are not all rejected either. A frequent line that appears mostly in documents that would be
    boilerplate-heavy is treated as shared article content. It is retained in whichever of them has the most
    such content, with ties broken by least repetition, then lowest ``doc_id``. This leaves one copy of the
    article intact.

    Frequent lines are counted and located by hash only. Each text is then joined to just its own line positions,
    so the cost per text doesn't grow with the number of frequent lines on its host.
    """
    keys = {
        "host": F.xxhash64(host_col),
        "digest": digest("text"),
        "doc_key": row_key()["doc_key"],
    }
    keyed = nest_input_columns(docs, _OUTPUT_COLUMNS, **keys)
    text = F.coalesce("doc.text", F.lit(""))
    signatures = keyed.select(
        *keys,
        F.length(text).alias("n_chars"),
        expand_struct(_line_signatures(text, rules.min_line_letters)),
    )
    distinct_docs = store(
        signatures.groupBy(*signatures.drop("doc_key").columns).agg(
            F.min("doc_key").alias("doc_key")
        )
    )
    frequent_lines = _find_frequent_lines(distinct_docs, rules)
    occurrences = store(_locate_frequent_lines(frequent_lines, distinct_docs))
    removals = _select_lines_to_remove(occurrences, rules)
    discard(distinct_docs, frequent_lines.table, occurrences)

    cleaned = join_with_bloom_filter(removals, keyed).select(
        "doc", expand_struct(_remove_lines(text, F.col("positions")))
    )
    with_metrics = cleaned.select("*", expand_struct(text_metrics(text)))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("kept_share") >= rules.min_kept_share)
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    ).select("doc.*", *_OUTPUT_COLUMNS)


def count_words(text: Column | str) -> Column:
    """Count the words in a text, matching ``n_words`` in ``text_metrics``."""
    return F.regexp_count(text, F.lit(_WORD))


def text_metrics(text: Column) -> Column:
    """Return a struct of metrics for a non-null text.

    The fields count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by trigrams that occur more than once.
    """
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def compute_metrics(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                count.cast("bigint").alias(name)
                for name, count in zip(METRIC_COLUMNS, counts)
            )
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), compute_metrics)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Elements must sort by that key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i - 1))) | (
                key(value) == key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are first sorted as integers, with the hash in the high bits and the position in the low bits.
    Only those with matching hashes are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    packed_keys = F.transform(
        start_words,
        lambda _, i: F.xxhash64(*get_ngram(i)).bitwiseAND(~_POSITION_MASK).bitwiseOR(i),
    )
    candidates = _find_duplicates(
        packed_keys, lambda packed_key: packed_key.bitwiseAND(~_POSITION_MASK)
    )
    starts = _find_duplicates(
        F.transform(candidates, unpack_ngram), lambda candidate: candidate["words"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(covered_positions))


def _line_signatures(text: Column, min_letters: int) -> Column:
    """Return a struct of line lengths (including the line feed) and line hashes, whose low bit flags a short sentence."""

    def hash_line(line: Column, letters: Column) -> Column:
        line_hash = F.xxhash64(letters).bitwiseAND(~1) + line.rlike(
            _SHORT_SENTENCE
        ).cast("int")
        return F.when(F.length(letters) >= max(min_letters, 1), line_hash)

    def build_signatures(lines: Column) -> Column:
        hashes = F.zip_with(
            lines,
            F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\n]+", "")), "\n"),
            hash_line,
        )
        return F.struct(
            F.transform(lines, lambda line: F.length(line) + 1).alias("sizes"),
            hashes.alias("lines"),
        )

    return let(F.split(text, "\n"), build_signatures)


def _find_frequent_lines(distinct_docs: DataFrame, rules: QualityRules) -> Lookup:
    """Return one row per ``host`` and frequent ``line``. All counts use map-side partial aggregation."""
    doc_lines = distinct_docs.select(
        "host", F.explode(F.array_distinct("lines")).alias("line")
    ).filter("line IS NOT NULL")
    line_counts = (
        doc_lines.groupBy("host", "line")
        .agg(F.count("*").alias("n_docs"))
        .filter(F.col("n_docs") > rules.max_line_docs)
    )
    host_counts = (
        distinct_docs.groupBy("host")
        .agg(F.count("*").alias("host_docs"))
        .filter(F.col("host_docs") > rules.max_line_docs)
    )
    host_counts = materialize_lookup(host_counts, "host")
    max_share = F.greatest(
        F.when(F.col("line").bitwiseAND(1) == 1, rules.max_brief_share),
        F.lit(rules.max_line_share),
    )
    frequent_lines = host_counts.attach(
        line_counts, "inner", probe=distinct_docs
    ).filter(F.col("n_docs") > max_share * F.col("host_docs"))
    frequent_lines = materialize_lookup(
        frequent_lines.select("host", "line"), "host", "line"
    )
    discard(host_counts.table)
    return frequent_lines


def _locate_frequent_lines(
    frequent_lines: Lookup, distinct_docs: DataFrame
) -> DataFrame:
    """Return the ``positions`` of each frequent line in each document, with two per-document totals.

    ``cover`` is the total length of the document's frequent lines; ``content`` is the same total without repeats.
    """
    doc_cols = ("host", "digest", "doc_key", "n_chars")
    lines = distinct_docs.select(
        *doc_cols,
        F.posexplode(F.arrays_zip("lines", "sizes")).alias("position", "mark"),
    )
    lines = lines.selectExpr(
        *doc_cols, "position", "mark.lines AS line", "mark.sizes AS size"
    ).filter("line IS NOT NULL")
    grouped = (
        join_with_bloom_filter(frequent_lines, lines, "inner")
        .repartition("host", "digest")
        .groupBy(*doc_cols, "line")
    )
    size_aggs = {"cover": F.sum("size"), "content": F.max("size")}
    occurrences = grouped.agg(
        F.collect_list("position").alias("positions"),
        *(agg.alias(name) for name, agg in size_aggs.items()),
    )
    return occurrences.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("host", "digest"))
            for name in size_aggs
        }
    )


def _select_lines_to_remove(occurrences: DataFrame, rules: QualityRules) -> Lookup:
    """Return the line ``positions`` to remove from each document, omitting documents with no removals."""
    is_boilerplate_heavy = (
        F.greatest(F.expr("n_chars - cover"), F.lit(0)) / F.col("n_chars")
        < rules.min_kept_share
    )
    canonical_digest = F.min(
        F.when(
            is_boilerplate_heavy,
            F.struct(-F.col("content"), "cover", "doc_key", "digest"),
        )
    )["digest"]
    is_article_line = 2 * F.count_if(is_boilerplate_heavy) > F.count("*")
    canonical_docs = (
        occurrences.groupBy("host", "line")
        .agg(F.when(is_article_line, canonical_digest).alias("keeper"))
        .dropna()
    )
    canonical_docs = materialize_lookup(canonical_docs, "host", "line")
    removals_by_doc = (
        canonical_docs.attach(occurrences)
        .filter("digest IS DISTINCT FROM keeper")
        .groupBy("host", "digest")
    )
    removals = materialize_lookup(
        removals_by_doc.agg(F.flatten(F.collect_list("positions")).alias("positions")),
        "host",
        "digest",
    )
    discard(canonical_docs.table)
    return removals


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` (none if null) and return a struct of removal metrics and the remaining text."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(F.transform(kept_positions, lambda i: lines[i]), "\n")

    def build_result(kept_text: Column) -> Column:
        return F.struct(
            F.coalesce(F.array_size(positions), F.lit(0))
            .cast("bigint")
            .alias("n_frequent_lines"),
            F.coalesce(
                F.try_divide(F.length(kept_text), F.length(text)), F.lit(1.0)
            ).alias("kept_share"),
            kept_text.alias("kept_text"),
        )

    return let(
        F.when(positions.isNull(), text).otherwise(
            let(F.split(text, "\n"), join_remaining_lines)
        ),
        build_result,
    )
