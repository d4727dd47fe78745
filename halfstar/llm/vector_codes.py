"""Product quantization (Jégou et al. 2011): compress vectors to one byte per subvector using exact integer math.

Codebooks are trained with Lloyd's algorithm while minimizing data movement. Subvectors are stored in a table
bucketed by position, centroid index and salt, so each bucket computes partial sums for its clusters without
a shuffle. After a centroid update, only the subvectors whose assignment changed are shuffled to their new bucket.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.vectors import from_matrix, to_matrix
from halfstar.llm.frames import with_struct_fields
from halfstar.sources import files
from halfstar.sources.scratch import get_checkpoint_folder

_CLUSTER_KEY = ("position", "entry", "salt")
_COMPONENTS_PER_BUCKET = 2**25
# Spark's default bucket limit.
_MAX_BUCKETS = 100_000
_SUBVECTORS_PER_BATCH = 512


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks for vectors with ``n_dims`` dimensions.

    ``entries`` holds the centroids in units of ``1 / scale``, indexed by (subvector position, centroid, component).
    """

    entries: np.ndarray
    n_dims: int
    scale: int

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add each ``embedding``'s ``code`` (the nearest centroid index per subvector) and squared ``error``.

        Ties go to the lowest centroid index. Rows are dropped if the vector is null, has the wrong length, or
        contains a null or non-finite component.
        """

        @F.arrow_udf("code binary, error bigint")
        def encode(embeddings: pa.Array) -> pa.Array:
            nearest = [
                self._nearest(pos, subvectors)
                for pos, subvectors in enumerate(self._parts(embeddings))
            ]
            indexes, errors = np.stack(nearest, axis=-1)
            codes = pa.array(map(bytes, indexes.astype(np.uint8)), pa.binary())
            return pa.StructArray.from_arrays(
                [codes, pa.array(errors.sum(axis=1))], ["code", "error"]
            )

        return with_struct_fields(
            _filter_valid_vectors(vectors, self.n_dims), encode("embedding")
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a code. A null code returns null."""

        @F.arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            encoded = codes.dictionary_encode()
            n_parts = len(self.entries)
            indexes = np.frombuffer(
                b"".join(encoded.dictionary.to_pylist()), np.uint8
            ).reshape(-1, n_parts)
            vectors = np.hstack(
                [centroids[idx] for centroids, idx in zip(self.entries, indexes.T)]
            )
            return from_matrix(vectors[:, : self.n_dims] / self.scale).take(
                encoded.indices
            )

        return decode(code)

    def sha256(self) -> str:
        """Return the SHA-256 digest of all centroid components, serialized in order as comma-separated integers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a single JSON file."""
        files.write_note(
            spark, path, json.dumps(vars(self) | {"entries": self.entries.tolist()})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by ``save``."""
        saved = files.read_manifest(spark, path)
        return cls(**saved | {"entries": np.array(saved["entries"], np.int64)})

    def _parts(self, embeddings: pa.Array) -> np.ndarray:
        """Split embeddings into scaled integer subvectors, indexed by (subvector position, vector, component)."""
        n_parts, _, width = self.entries.shape
        scaled = np.floor(
            to_matrix(embeddings, self.n_dims).astype(np.float64) * self.scale
        ).astype(np.int32)
        padded = np.pad(scaled, [(0, 0), (0, n_parts * width - self.n_dims)])
        return padded.reshape(len(scaled), n_parts, width).swapaxes(0, 1)

    def _nearest(
        self, position: int, subvectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and squared distance.

        Floating-point arithmetic is faster, so it is used whenever the result is exact.
        """
        centroids = self.entries[position]
        max_abs = int(max(np.abs(subvectors).max(initial=0), np.abs(centroids).max()))
        dtype = np.float64 if 3 * centroids.shape[1] * max_abs**2 < 2**53 else np.int64
        weights = -2 * centroids.T.astype(dtype)
        squared_norms = (centroids**2).sum(axis=1).astype(dtype)
        indexes = np.empty(len(subvectors), np.int64)
        for start in range(0, len(subvectors), _SUBVECTORS_PER_BATCH):
            batch = slice(start, start + _SUBVECTORS_PER_BATCH)
            distances = subvectors[batch].astype(dtype) @ weights
            indexes[batch] = np.add(distances, squared_norms, out=distances).argmin(
                axis=1
            )
        return indexes, ((subvectors - centroids[indexes]) ** 2).sum(axis=1)


def fit_codebooks(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit one codebook per subvector position on all rows, initialized from the rows with the lowest ``vec_id``.

    Each component x of ``embedding`` is converted to ``floor(scale * x)``. Each iteration assigns every subvector
    to its nearest centroid, then updates each non-empty cluster's centroid to the floor of its mean.

    Only vectors of the most common length are used; null or empty vectors and those with a null or non-finite
    component are skipped. Vectors are zero-padded to a multiple of ``n_parts``. Rows are not deduplicated, null ids
    sort last, and ties on id are broken by vector. Fewer than ``n_entries`` rows yield fewer centroids. Use a lower
    ``scale`` if a squared distance could overflow int64 (components above about 185,000 with the default scale
    and 64 dimensions).
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "There must be at least one part, and an entry's index must fit a byte."
        )
    n_vectors, n_dims, max_abs = _compute_vector_stats(vectors)
    if 2 * (scale * max_abs + 1) * math.sqrt(n_dims) >= math.sqrt(2**63):
        raise ValueError(
            f"A component of {max_abs} needs a lower scale for exact distances."
        )
    valid_df = _filter_valid_vectors(vectors.select("vec_id", "embedding"), n_dims)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()["embedding"]
    )
    codebooks = Codebooks(
        np.zeros((n_parts, 0, math.ceil(n_dims / n_parts)), np.int64), n_dims, scale
    )
    codebooks = replace(codebooks, entries=codebooks._parts(seeds).astype(np.int64))
    if not n_vectors or not rounds:
        return codebooks

    n_buckets = max(
        n_vectors * n_dims // _COMPONENTS_PER_BUCKET,
        valid_df.sparkSession.sparkContext.defaultParallelism,
    )
    assignments = ClusterAssignments.settle(
        valid_df, codebooks, min(n_buckets, _MAX_BUCKETS)
    )
    try:
        for rounds_left in reversed(range(rounds)):
            previous, codebooks = codebooks, assignments.means(codebooks)
            if not rounds_left or np.array_equal(codebooks.entries, previous.entries):
                return codebooks
            assignments = assignments.migrate(codebooks)
    finally:
        assignments.discard()


class ClusterAssignments:
    """Subvector-to-centroid assignments, stored as a bucketed table in the checkpoint folder.

    Each row holds a subvector (``part``) with its ``position``, centroid index (``entry``) and ``salt``. There are
    as many salt values as buckets, so even a cluster containing every subvector is spread across the buckets.
    """

    def __init__(self, df: DataFrame, n_buckets: int):
        self._spark = df.sparkSession
        self._n_buckets = n_buckets
        self._folder = files.OwnedFolder(
            self._spark, get_checkpoint_folder(self._spark), "halfstar-members"
        )
        self._folder.remove_at_exit()
        self._name = self._folder.name.replace("-", "_")
        path = files.qualify_path(self._spark, self._folder.path)
        df.write.bucketBy(n_buckets, *_CLUSTER_KEY).saveAsTable(
            self._name, "parquet", path=path
        )
        self.table = self._spark.table(self._name)

    @classmethod
    def settle(
        cls, vectors: DataFrame, codebooks: Codebooks, n_buckets: int
    ) -> ClusterAssignments:
        """Split valid vectors into subvectors, assign each to its nearest centroid and write the bucketed table."""

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pos, subvectors in enumerate(codebooks._parts(batch["embedding"])):
                    keys = (
                        np.full(len(subvectors), pos),
                        codebooks._nearest(pos, subvectors)[0],
                        batch["salt"],
                    )
                    yield pa.record_batch(
                        [*keys, from_matrix(subvectors)], [*_CLUSTER_KEY, "part"]
                    )

        salted_df = vectors.select(
            "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).alias("salt")
        )
        df = salted_df.mapInArrow(
            assign_clusters,
            "position bigint, entry bigint, salt bigint, part array<int>",
        )
        return cls(df.repartition(n_buckets, *_CLUSTER_KEY), n_buckets)

    def totals(self, width: int) -> DataFrame:
        """Return each cluster's count and component sums. Only per-bucket partial aggregates are shuffled."""
        aggs = {
            "n": F.count("*"),
            **{f"sum_{i}": F.sum(F.col("part")[i]) for i in range(width)},
        }
        partial_sums = self.table.groupBy(*_CLUSTER_KEY).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return partial_sums.groupBy("position", "entry").agg(
            *(F.sum(name).alias(name) for name in aggs)
        )

    def means(self, codebooks: Codebooks) -> Codebooks:
        """Return codebooks with each non-empty cluster's centroid updated to the floor of its mean."""
        positions, indexes, counts, *sums = map(
            np.asarray, self.totals(codebooks.entries.shape[2]).toArrow().columns
        )
        centroids = codebooks.entries.copy()
        centroids[positions, indexes] = (np.stack(sums) // counts).T
        return replace(codebooks, entries=centroids)

    def migrate(self, codebooks: Codebooks) -> ClusterAssignments:
        """Reassign all subvectors into a new table and drop this one. Unchanged assignments stay in their bucket."""

        @F.arrow_udf("bigint")
        def find_nearest_centroids(
            positions: pa.Array, subvectors: pa.Array
        ) -> pa.Array:
            positions = positions.to_numpy()
            subvectors = to_matrix(subvectors, codebooks.entries.shape[2])
            indexes = np.empty_like(positions)
            for pos in range(len(codebooks.entries)):
                indexes[positions == pos], _ = codebooks._nearest(
                    pos, subvectors[positions == pos]
                )
            return pa.array(indexes)

        nearest_df = self.table.withColumn(
            "nearest", find_nearest_centroids("position", "part")
        ).persist()
        try:
            changed_df = (
                nearest_df.filter("nearest <> entry")
                .withColumn("entry", F.col("nearest"))
                .drop("nearest")
            )
            unchanged_df = nearest_df.filter("nearest = entry").drop("nearest")
            updated = ClusterAssignments(
                unchanged_df.unionByName(
                    changed_df.repartition(self._n_buckets, *_CLUSTER_KEY)
                ),
                self._n_buckets,
            )
        finally:
            nearest_df.unpersist()
        self.discard()
        return updated

    def discard(self) -> None:
        """Drop the table and delete its files."""
        self._spark.sql(f"DROP TABLE {self._name}")
        self._folder.remove()


def _is_finite() -> Column:
    return F.forall("embedding", lambda component: F.abs(component) < math.inf) & (
        F.size("embedding") > 0
    )


def _filter_valid_vectors(vectors: DataFrame, n_dims: int) -> DataFrame:
    return vectors.filter(_is_finite() & (F.size("embedding") == n_dims))


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return (count, length, max absolute component) for the most common vector length. Ties go to the longest."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    by_length = vectors.filter(_is_finite()).groupBy(
        F.size("embedding").alias("n_dims")
    )
    stats = by_length.agg(
        F.count("*").alias("n"), F.max(max_abs).alias("largest")
    ).select("n", "n_dims", "largest")
    return stats.orderBy(F.desc("n"), F.desc("n_dims")).first() or (0, 1, 0.0)
