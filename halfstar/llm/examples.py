"""Sampling of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    seed: int = 1,
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning ``doc_id``, ``label`` and the full ``text``.

    Null ids and labels other than 0 and 1 are ignored, and a document with both labels yields one example per label.
    Rows are deduplicated. If an id has several texts, the first in byte order is used.
    """
    valid_labels = labels.filter(
        F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).distinct()
    sampled_labels = valid_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label"
    ).limit(max_examples)
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
