"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the last
return ``DOCUMENT_COLUMNS``; any other input column is ignored and dropped. Texts are processed in full
regardless of length, and empty input gives empty output. Each result is written as Parquet to shared
storage, so losing an executor never recomputes an earlier stage.

A stage drops any document that it shortens to fewer than ``MIN_WORDS`` words. The two line-frequency stages
leave at least one near-duplicate copy of an article intact, and the next two stages remove the other copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.frames import TEXT_SETTINGS, store
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.quality_rules import QualityRules, count_words, evaluate_quality
from halfstar.llm.queries import PASSAGE_BYTES, tokenize_and_pack
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.substring_dedup import dedup_substrings
from halfstar.session import defaults
from halfstar.sources.scratch import discard
from halfstar.sources.tables import read_table, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_WORDS = QualityRules.min_words
MIN_KEPT_SHARE = QualityRules.min_kept_share


def _apply_text_edits(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``kept_text``, dropping edited documents with fewer than ``MIN_WORDS`` words."""
    should_keep = (F.col("kept_text") == F.coalesce("text", F.lit(""))) | (
        count_words("kept_text") >= MIN_WORDS
    )
    updates = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("bigint"),
    }
    return docs.filter(should_keep).withColumns(updates).select(*DOCUMENT_COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop null, short, repetitive and heavily stripped documents."""
    return _apply_text_edits(evaluate_quality(docs).filter("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in at least five documents, keeping the last document's copy.

    Documents that consist mostly of such lines keep them too. Null text becomes an empty string.
    """
    return _apply_text_edits(dedup_lines(docs, min_kept_share=MIN_KEPT_SHARE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4).select(
        *DOCUMENT_COLUMNS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each ``PASSAGE_BYTES``-byte substring. Null text becomes an empty string."""
    return _apply_text_edits(
        dedup_substrings(docs, min_bytes=PASSAGE_BYTES, keep_first=True)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token ids and position in a 2,048-token sequence."""
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    If ``output_dir`` is set, each stage's result is saved there under the stage name. Otherwise only the
    final result is kept, and only for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    with defaults(spark, TEXT_SETTINGS):
        for name, stage in STAGES:
            previous_df, result_df = docs, stage(spark, docs, sf_dir)
            docs = (
                write_table(result_df, output_dir, name)
                if output_dir
                else store(result_df)
            )
            discard(previous_df)
    return docs
