"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from halfstar.operators.packed_join import can_pack, join_packed
from halfstar.operators.skew import find_hot_keys
from halfstar.sources.scratch import (
    Writer,
    discard,
    materialize,
    materialize_with_metrics,
    register_dependencies,
)

# Approximate ratio of in-memory size to the compressed file size that Spark compares with its broadcast threshold.
_IN_MEMORY_FACTOR = 6
_MAX_HASH_TABLE_BYTES = 32 * 2**20
_PACKED_ROWS_PER_TASK = 4_000_000
# A query plan may broadcast the most frequent keys of this many tables, which share one broadcast limit.
_HEADS_PER_PLAN = 3


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and a known uncompressed size.

    It is broadcast if it fits in ``broadcast_bytes``, which defaults to a limit derived from
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled and the large side's hot keys are salted.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    null_is_key: bool = False
    measures: dict[str, Any] = field(default_factory=dict)
    broadcast_bytes: int | None = None
    # The DataFrame materialized by ``store``; ``table`` may be a view of it.
    stored: DataFrame | None = None

    @classmethod
    def store(
        cls,
        table: DataFrame,
        *keys: str,
        null_is_key: bool = False,
        write: Writer = materialize,
        **measures: Column,
    ) -> Lookup:
        """Materialize a table and measure its size. Additional named aggregates are available in ``measures``."""
        stored, metrics = materialize_with_metrics(
            table, write, n_rows=F.count("*"), n_bytes=total_bytes(table), **measures
        )
        return cls(
            stored,
            keys,
            metrics["n_rows"],
            metrics["n_bytes"],
            null_is_key,
            metrics,
            stored=stored,
        )

    @classmethod
    def of(cls, table: DataFrame, *keys: str, null_is_key: bool = False) -> Lookup:
        """Create a lookup by measuring an already materialized table."""
        n_rows, n_bytes = table.agg(F.count("*"), total_bytes(table)).first()
        return cls(table, keys, n_rows, n_bytes, null_is_key)

    @classmethod
    def bounded(cls, table: DataFrame, *keys: str, max_rows: int) -> Lookup:
        """Create a single-use lookup from a numeric table, materialized only if ``max_rows`` is too large to broadcast."""
        lazy_lookup = cls(
            table, keys, max_rows, 8 * (len(table.columns) + 1) * max_rows
        )
        return lazy_lookup if lazy_lookup.is_small else cls.store(table, *keys)

    def derive(self, table: DataFrame, added_bytes_per_row: int = 0) -> Lookup:
        """Create a lookup that reuses this one's size estimate. The new table must not have more keys."""
        return replace(
            self, table=table, n_bytes=self.n_bytes + added_bytes_per_row * self.n_rows
        )

    def select(self, *values: Column | str) -> Lookup:
        """Project the table to its key columns and the given value columns."""
        return self.derive(self.table.select(*self.keys, *values))

    def keyed_as(self, key: str) -> Lookup:
        """Return this lookup with its single key column renamed."""
        return replace(
            self, table=self.table.withColumnRenamed(*self.keys, key), keys=(key,)
        )

    def keyed_by(self, *keys: str) -> Lookup:
        """Return this lookup with different join keys, which must also be unique."""
        return replace(self, keys=keys)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= self._broadcast_limit

    @property
    def _broadcast_limit(self) -> int:
        if self.broadcast_bytes is not None:
            return self.broadcast_bytes
        return _IN_MEMORY_FACTOR * parse_bytes(
            self.table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        )

    def attach(
        self,
        df: DataFrame,
        how: str = "left",
        probe: DataFrame | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Join the lookup table to ``df``. ``probe`` is a cheaper substitute for ``df`` in hot key detection.

        ``packed`` suits narrow rows: it greatly reduces shuffle size but prevents column pruning.
        """
        if self.is_small:
            return self._join(df, F.broadcast(self.table), self.keys, how)
        hot_keys = find_hot_keys(df if probe is None else probe, *self.keys)
        if packed and not self.null_is_key and can_pack(df, self.table, self.keys, how):
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            n_blocks = max(
                self.n_bytes / _MAX_HASH_TABLE_BYTES,
                hot_keys.n_rows / _PACKED_ROWS_PER_TASK,
                parallelism,
            )
            return join_packed(df, self.table, hot_keys, how, math.ceil(n_blocks))
        # A shuffled hash join avoids sorting the large side, but unlike a sort-merge join it can't spill to disk.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        strategy = (
            "shuffle_hash"
            if self.n_bytes <= n_partitions * _MAX_HASH_TABLE_BYTES
            else "merge"
        )
        if not hot_keys.pieces_by_hash:
            return self._join(df, self.table.hint(strategy), self.keys, how)
        salted = df.withColumn("_piece", hot_keys.piece_of(df))
        replicated = self.table.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), hot_keys.pieces() - 1))
        )
        return self._join(
            salted, replicated.hint(strategy), (*self.keys, "_piece"), how
        ).drop("_piece")

    def attach_once(self, df: DataFrame) -> DataFrame:
        """Join like ``attach``, but materialize the result for reuse if the join needs a shuffle."""
        joined = self.attach(df)
        return joined if self.is_small else materialize(joined)

    def attach_skewed(self, df: DataFrame) -> DataFrame:
        """Join like ``attach_once``, for materialized input dominated by a few keys, such as ratings by movie.

        The most frequent keys of a large table are broadcast. Only the remaining rows are shuffled and materialized.
        """
        if self.is_small or self._broadcast_limit <= 0:
            return self.attach_once(df)
        frequent = self._most_used(df, self._broadcast_limit // _HEADS_PER_PLAN)
        long_tail = materialize(
            self.attach(frequent.select().attach(df, "left_anti"), packed=True)
        )
        return register_dependencies(
            frequent.attach(df, "inner").unionByName(long_tail),
            frequent.table,
            long_tail,
        )

    def _most_used(self, df: DataFrame, max_bytes: int) -> Lookup:
        """Return a lookup of the most frequent keys in ``df`` that fit in ``max_bytes``.

        The collected histogram is small, because N rows have fewer than sqrt(2 N) distinct key frequencies.
        """
        key_counts = df.groupBy(*self.keys).agg(F.count("*").alias("_uses"))
        matched = materialize(
            self._join(key_counts, self.table.hint("merge"), self.keys, "inner")
        )
        histogram = (
            matched.groupBy("_uses")
            .agg(F.count("*"), total_bytes(self.table))
            .collect()
        )
        n_rows = n_bytes = cutoff = 0
        for frequency, bin_rows, bin_bytes in sorted(histogram, reverse=True):
            if n_bytes + bin_bytes > max_bytes:
                cutoff = frequency
                break
            n_rows = n_rows + bin_rows
            n_bytes = n_bytes + bin_bytes
        frequent = register_dependencies(
            matched.filter(F.col("_uses") > cutoff).drop("_uses"), matched
        )
        return replace(self, table=frequent, n_rows=n_rows, n_bytes=n_bytes)

    def _join(
        self, df: DataFrame, table: DataFrame, keys: tuple[str, ...], how: str
    ) -> DataFrame:
        aliases = {key: f"_lookup_{key}" for key in keys}
        equality_op = "<=>" if self.null_is_key else "="
        condition = F.expr(
            " AND ".join(
                f"{key} {equality_op} {alias}" for key, alias in aliases.items()
            )
        )
        return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
            *aliases.values()
        )


def join_lookups(
    df: DataFrame, *lookups: Lookup, how: str = "left", packed: bool = False
) -> DataFrame:
    """Join several lookups in order, detecting hot keys on the original input when it has the key columns."""
    joined = df
    for lookup in lookups:
        joined = lookup.attach(
            joined, how, df if set(lookup.keys) <= set(df.columns) else None, packed
        )
    return joined


def total_bytes(table: DataFrame, where: str = "true") -> Column:
    """Return an aggregate estimating the matching rows' in-memory size: 8 bytes per field plus variable-length data."""
    sizes = [
        f"{8 * (len(table.columns) + 1)}L",
        *(_variable_size_sql(col.name, col.dataType) for col in table.schema),
    ]
    return F.expr(
        f"coalesce(sum(if({where}, {' + '.join(filter(None, sizes))}, 0)), 0)"
    )


def _variable_size_sql(value: str, kind: DataType) -> str | None:
    """Return SQL for the byte size of a value's variable-length data, or None for a fixed-width type."""
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_sizes = (
            _variable_size_sql(f"{value}.{subfield.name}", subfield.dataType)
            for subfield in kind
        )
        return " + ".join([str(8 * (len(kind) + 1)), *filter(None, field_sizes)])
    if isinstance(kind, MapType):
        return f"coalesce(8 * octet_length(to_json({value})), 0)"
    if not isinstance(kind, ArrayType):
        return None
    if element_size := _variable_size_sql("element", kind.elementType):
        return f"coalesce(aggregate({value}, 16L, (total, element) -> total + 8 + {element_size}), 0)"
    return f"16 + {4 if isinstance(kind.elementType, FloatType | IntegerType) else 8} * greatest(size({value}), 0)"


def parse_bytes(setting: str) -> int:
    """Parse a size setting such as ``-1``, ``10485760b`` or ``10MB`` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
