"""Jobs that apply one operator to a full table in a data directory and report per-row results.

Reports contain digests instead of texts and token ids, so that runs can be compared cheaply. To get the
texts themselves, call the operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.bpe import BytePairCodec
from halfstar.llm.chunking import Chunker, fingerprint_to_hex
from halfstar.llm.classifier import fit_network
from halfstar.llm.collocations import mine_collocations
from halfstar.llm.frames import digest, materialize_lookup, store, utf8
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.packing import pack_documents
from halfstar.llm.quality_rules import METRIC_COLUMNS, evaluate_quality
from halfstar.llm.sharding import assign_shards, assign_slots
from halfstar.llm.simhash import find_near_duplicate_groups
from halfstar.llm.substring_dedup import (
    DuplicateSpec,
    remove_span_bytes,
    mark_duplicate_spans,
    remove_span_chars,
    total_length,
)
from halfstar.llm.toxicity import ToxicityModel
from halfstar.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from halfstar.llm.vector_codes import fit_codebooks
from halfstar.llm.vocabulary import JsonTokenizer, tokenizer_file
from halfstar.sources.tables import read_table

__all__ = [
    "shard_manifest",
    "line_dedup_report",
    "byte_pair_report",
    "quality_rule_report",
    "packing_manifest",
    "quality_scores",
    "url_verdicts",
    "simhash_groups",
    "repeated_passage_report",
    "top_collocations",
    "toxicity_scores",
    "vector_code_report",
]

# Bytes a shard stores per record in addition to the text.
RECORD_OVERHEAD_BYTES = 8
END_OF_DOCUMENT_ID = 1
# Fifty words of prose take about 300 bytes, and still reach this threshold at an average of three letters each.
PASSAGE_BYTES = 200
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *more)


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and a slot, balancing shards by byte size and colocating identical texts.

    Increasing the shard count repacks every shard, so ``grown_shard`` is always null.
    """
    text_bytes = utf8("text")
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        digest("text").alias("digest"),
    )
    sharded = assign_shards(
        store(records), F.col("size"), F.col("digest"), n_shards=n_shards
    )
    return assign_slots(sharded.drop("digest")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def build_revision_report(docs: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and report its containment in the ``edited`` version and in the ``next`` document."""
    return (
        Chunker()
        .compare(docs, "edited", "next")
        .select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
            F.sha2(utf8("edited"), 256).alias("edited_sha256"),
            *(
                fingerprint_to_hex(name).alias(name)
                for name in ("fingerprint", "edited_fingerprint")
            ),
            "near_edited",
            "near_next",
        )
    )


def line_dedup_report(
    spark: SparkSession, data_dir: str, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Deduplicate long lines shared by many documents, keeping them only in the last one, and count dropped lines."""
    deduped = dedup_lines(_read_texts(spark, data_dir), min_chars, min_docs)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def byte_pair_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE and report digests of the token ids and the decoded text."""
    codec = BytePairCodec.load(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return codec.round_trip(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag texts that are short, repetitive or mostly their source's boilerplate."""
    evaluated = evaluate_quality(_read_texts(spark, data_dir, "source"))
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_frequent_lines",
        "kept_share",
    )


def packing_manifest(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Tokenize all documents and pack their chunks into training sequences with little padding."""
    return tokenize_and_pack(
        _read_texts(spark, data_dir), tokenizer_dir, capacity
    ).drop("ids")


def tokenize_and_pack(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Tokenize with the word-level vocabulary and return the packed chunks with their token ``ids`` and checksums."""
    tokenizer = JsonTokenizer.load(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID, capacity).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 8000
) -> DataFrame:
    """Score each text with a neural network trained on ``labels.quality``. A third of the ids are held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = _read_texts(spark, data_dir)
    model = fit_network(
        docs,
        read_table(spark, data_dir, "labels").filter(~held_out),
        "quality",
        max_examples,
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by a matching URL rule, falling back to similarity to rule-labeled URLs."""
    classified = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_probability"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_report(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = 400,
    cut_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Measure how much of each text is covered by long repeated passages, and deduplicate it.

    The metrics cover every occurrence, including the first, of repeated passages of at least ``min_bytes``.
    ``deduped_text`` is the text to train on. It keeps first occurrences and removes later occurrences of passages
    of at least ``cut_bytes``, which total ``n_deduped`` bytes.
    """
    specs = {
        "all_copies": DuplicateSpec(min_bytes, keep_first=False),
        "later_copies": DuplicateSpec(cut_bytes, keep_first=True),
    }
    text, all_copies, later_copies = map(F.col, ["text", *specs])
    return mark_duplicate_spans(_read_texts(spark, data_dir), specs).select(
        "doc_id",
        F.length(utf8(text)).cast("bigint").alias("n_bytes"),
        total_length(all_copies).alias("n_removed"),
        F.size(all_copies).cast("bigint").alias("n_spans"),
        F.sha2(remove_span_bytes(text, all_copies), 256).alias("kept_sha256"),
        total_length(later_copies).alias("n_deduped"),
        remove_span_chars(text, later_copies).alias("deduped_text"),
    )


def top_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 30, per_lang: int = 2000
) -> DataFrame:
    """Return the frequent two- to four-word phrases with the highest association scores in each language."""
    return mine_collocations(
        _read_texts(spark, data_dir, "lang"), min_count, per_lang=per_lang
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Score each text by its toxic clauses, with a model trained on ``labels.toxic``. A fifth of the ids are held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = _read_texts(spark, data_dir)
    model = ToxicityModel.fit(
        docs,
        read_table(spark, data_dir, "labels").filter(~held_out),
        "toxic",
        max_examples,
    )
    return model.score(docs.withColumn("held_out", held_out)).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(toxic_clauses) AS n_clauses",
    )


def vector_code_report(
    spark: SparkSession, data_dir: str, n_parts: int = 4, rounds: int = 4
) -> DataFrame:
    """Quantize each valid vector in ``embeddings`` to one byte per subvector, and report error per row and label."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors, n_parts, rounds=rounds)
    encoded = store(codebooks.encode(vectors).drop("embedding"))
    label_errors = materialize_lookup(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error")),
        "label",
        null_is_key=True,
    )
    report = label_errors.attach(encoded).selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "label_error"
    )
    return report.withColumn("codebooks_sha256", F.lit(codebooks.sha256()))
