"""Array columns of equal length, seen as NumPy matrices inside Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.hashing import uniform


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One matrix row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One vector per matrix row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def random_vector(seed: int, key: str, width: int) -> Column:
    """A vector with entries in [-0.5, 0.5) that depends only on the seed and the key."""
    return F.array(*(uniform(seed, key, F.lit(index)) - 0.5 for index in range(width)))


def dot(left: str, right: str, width: int, skipped: int = 0) -> Column:
    """The dot product without the first ``skipped`` terms, written out so that it stays in generated code."""
    return F.expr(
        " + ".join(
            f"double({left}[{index}]) * {right}[{index}]"
            for index in range(skipped, width)
        )
    )


def weighted_sum(vector: str, weight: str, width: int) -> Column:
    """Aggregate: the sum of the vectors, each scaled by its row's weight."""
    return F.expr(
        f"array({', '.join(f'sum({weight} * {vector}[{index}])' for index in range(width))})"
    )


def multiply_by_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    """Each row's vector multiplied from the right by one small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors, len(matrix)) @ matrix)

    return multiply(vector)
