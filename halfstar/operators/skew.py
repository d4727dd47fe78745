"""Data skew mitigation through hot key detection, salting and repartitioning."""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any key outside the top 100 holds under 1% of the rows; AQE skew join handling covers those.
_MAX_TRACKED_KEYS = 100
_SALT_BUCKETS_PER_PARTITION = 8
_RUN_LENGTH = 4096
_ROW_ID_COLUMNS = ("rating_id", "event_id", "request_id")


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts, indexed by key hash, for keys that would overload a shuffle partition."""

    keys: tuple[str, ...]
    pieces_by_hash: dict[int, int]
    # Number of rows scanned.
    n_rows: int

    def pieces(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        cases = " ".join(
            f"WHEN {key_hash}L THEN {n}" for key_hash, n in self.pieces_by_hash.items()
        )
        return F.expr(
            f"CASE xxhash64({', '.join(self.keys)}) {cases} ELSE 1 END"
            if cases
            else "1"
        )

    def piece_of(self, rows: DataFrame) -> Column:
        """Return each row's salt bucket.

        Hashes the key and row ID so the salt is deterministic across task retries. Falls back to all
        int, bigint and date columns if there is no row ID.
        """
        id_cols = [name for name in rows.columns if name in _ROW_ID_COLUMNS]
        fallback_cols = [
            name for name, dtype in rows.dtypes if dtype in ("bigint", "int", "date")
        ]
        return F.pmod(F.hash(*self.keys, *(id_cols or fallback_cols)), self.pieces())


@functools.lru_cache(maxsize=16)
def find_hot_keys(rows: DataFrame, *keys: str) -> HotKeys:
    """Detect hot keys in one scan with a fixed-size frequency sketch. Results are cached for iterative jobs."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, top_keys = rows.selectExpr(
        "count(*)", f"approx_top_k(xxhash64({', '.join(keys)}), {_MAX_TRACKED_KEYS})"
    ).first()
    key_loads = {
        entry["item"]: entry["count"] * n_partitions / n_rows
        for entry in top_keys or ()
    }
    bucket_counts = {
        key: math.ceil(load * _SALT_BUCKETS_PER_PARTITION)
        for key, load in key_loads.items()
        if load > 0.25
    }
    return HotKeys(keys, bucket_counts, n_rows)


def repartition_small_input(rows: DataFrame, id_col: str) -> DataFrame:
    """Repartition an input with few partitions to use all cores. Larger inputs are returned unchanged.

    Runs of consecutive IDs stay in the same partition to preserve data locality.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism, F.expr(f"{id_col} div {_RUN_LENGTH}"))
