"""Compute test errors for many additive model variants with a single shuffle of the ratings.

Ratings stay partitioned into user blocks, so user effects are fitted and applied in place and never materialized.
In each pass, a block receives the movie, week and genre effects fitted so far and returns partial sums for the next
ones. Variants with a common prefix of terms share the effects fitted for that prefix.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.cell_blocks import BLOCK_CELLS, Block, CellBlocks
from halfstar.operators.family import Variant
from halfstar.operators.lookup import Lookup
from halfstar.session import eager_shuffle_cleanup
from halfstar.sources.scratch import discard, materialize

# SQL expression for the integer level ID of each effect whose levels span blocks.
_LEVEL_EXPRESSIONS = {
    "movie": "movie_id",
    "week": "unix_date(week)",
    "genres": "_genres",
}


def compute_variant_errors(
    train: DataFrame,
    test: DataFrame,
    variants: Mapping[str, Variant],
    block_rows: int = BLOCK_CELLS,
) -> DataFrame:
    """Return ``model`` and test ``rmse`` per variant; the RMSE is null if a test row needs a level unseen in train.

    Both inputs must be materialized valid ratings with ``week`` and ``genres`` columns. A variant may include each
    effect at most once.
    """
    ratings = train.withColumn("fits", F.lit(True)).unionByName(
        test.withColumn("fits", F.lit(False))
    )
    n_rows, mu = ratings.selectExpr(
        "count(*)", "avg(rating) FILTER (WHERE fits)"
    ).first()
    genre_ids = (
        ratings.select("genres")
        .distinct()
        .withColumn("_genres", F.monotonically_increasing_id())
    )
    genre_lookup = Lookup.store(genre_ids, "genres", null_is_key=True)
    level_exprs = (f"{expr} AS {effect}" for effect, expr in _LEVEL_EXPRESSIONS.items())
    ratings = genre_lookup.attach(ratings).selectExpr(
        "user_id", *level_exprs, "rating", "fits"
    )
    blocks = CellBlocks.of(
        ratings,
        n_rows,
        "user_id",
        list(_LEVEL_EXPRESSIONS),
        ["rating", "fits"],
        block_rows,
    )

    prefixes = dict.fromkeys(
        terms[:length]
        for terms in variants.values()
        for length in range(1, len(terms) + 1)
    )
    kernel = _VariantKernel(mu or 0.0, tuple(sorted(prefixes, key=len)), 0)
    vectors = blocks.no_vectors()
    with eager_shuffle_cleanup(train.sparkSession):
        for depth in range(1, max(map(len, variants.values())) + 1):
            sums = blocks.round_trip(
                vectors, kernel.width, kernel.user_sums, kernel.level_sums
            )
            previous_vectors, vectors = vectors, materialize(
                kernel.extended(vectors, sums)
            )
            kernel = _VariantKernel(kernel.mu, kernel.starts, depth)
            discard(previous_vectors)
        score_block = functools.partial(kernel.errors, list(variants.values()))
        schema = "n bigint, squares array<double>, unseen array<boolean>"
        block_errors = blocks.meet_with_sums(
            vectors, kernel.width, kernel.user_sums, score_block, schema
        )
        rmse_entries = (
            f"'{name}', if({mu is None} OR bool_or(unseen[{i}]), NULL, sqrt(try_divide(sum(squares[{i}]), sum(n))))"
            for i, name in enumerate(variants)
        )
        totals = block_errors.agg(F.expr(f"map({', '.join(rmse_entries)}) AS errors"))
        result = materialize(totals.select(F.explode("errors").alias("model", "rmse")))
    blocks.release()
    discard(vectors, genre_lookup.table)
    return result


@dataclass(frozen=True)
class _VariantKernel:
    """Computations on a single user block, after the first ``depth`` effects of every variant have been fitted.

    Each entry in ``starts`` is a prefix of a variant's terms and identifies that prefix's last effect. A level's
    vector holds its training row count followed by its fitted effects, zero-padded to the common ``width``.
    """

    mu: float
    starts: tuple[Variant, ...]
    depth: int

    @property
    def width(self) -> int:
        return 1 + max(
            len(self._ending_with(effect, self.depth)) for effect in _LEVEL_EXPRESSIONS
        )

    def user_sums(self, block: Block, vectors: np.ndarray) -> np.ndarray:
        """Return each user's training row count, then a residual sum for each fitted or next user effect."""
        is_train = block.values["fits"]
        prefixes = self._ending_with("user", self.depth + 1)
        sums = [
            block.per_id([self._left(prefix[:-1], block, vectors) * is_train])
            for prefix in prefixes
        ]
        return np.column_stack([block.per_id([is_train]), *sums])

    def level_sums(
        self, block: Block, vectors: np.ndarray, user_totals: np.ndarray
    ) -> np.ndarray:
        """Return each level's training row count (first pass only), then a residual sum for each next effect."""
        is_train = block.values["fits"]
        sums = np.zeros(
            (
                len(vectors),
                1 + max(len(self._next(effect)) for effect in _LEVEL_EXPRESSIONS),
            )
        )
        for effect, indices in zip(_LEVEL_EXPRESSIONS, block.places):
            if not self.depth:
                sums[:, 0] += np.bincount(indices, is_train, len(sums))
            for slot, prefix in enumerate(self._next(effect), 1):
                sums[:, slot] += np.bincount(
                    indices,
                    self._left(prefix[:-1], block, vectors, user_totals) * is_train,
                    len(sums),
                )
        return sums

    def extended(self, vectors: DataFrame, sums: DataFrame) -> DataFrame:
        """Append the next effects to the level vectors, using ``level_sums`` aggregated over all blocks."""
        count_expr = "vector[0]" if self.depth else "sums[0]"
        cases = []
        width = _VariantKernel(self.mu, self.starts, self.depth + 1).width
        for side, effect in enumerate(_LEVEL_EXPRESSIONS):
            entries = [
                count_expr,
                *(
                    f"vector[{slot + 1}]"
                    for slot in range(len(self._ending_with(effect, self.depth)))
                ),
            ]
            for slot, prefix in enumerate(self._next(effect), 1):
                entries.append(
                    f"sums[{slot}] / (greatest({count_expr}, 1D) + {prefix[-1].lam!r}D)"
                )
            cases.append(
                f"WHEN {side} THEN array({', '.join(entries + ['0D'] * (width - len(entries)))})"
            )
        joined = sums.join(vectors, ["side", "id"]) if self.depth else sums
        return joined.selectExpr(
            "side", "id", f"CASE side {' '.join(cases)} END AS vector"
        )

    def errors(
        self,
        variants: Sequence[Variant],
        block: Block,
        vectors: np.ndarray,
        user_totals: np.ndarray,
    ) -> pa.Table:
        """Return one row with the test row count and each variant's sum of squared errors and unseen-level flag."""
        is_test = ~block.values["fits"]
        all_seen = {
            effect: vectors[indices[is_test], 0].all()
            for effect, indices in zip(_LEVEL_EXPRESSIONS, block.places)
        }
        all_seen["user"] = user_totals[block.owners[is_test], 0].all()
        sse = [
            float(np.sum(self._left(terms, block, vectors, user_totals, is_test) ** 2))
            for terms in variants
        ]
        has_unseen = [
            not all(all_seen[term.effect] for term in terms) for terms in variants
        ]
        return pa.table(
            {"n": [int(is_test.sum())], "squares": [sse], "unseen": [has_unseen]}
        )

    def _left(
        self,
        terms: Variant,
        block: Block,
        vectors: np.ndarray,
        user_totals: np.ndarray | None = None,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return the residuals after subtracting the global mean and the given effects from the ratings."""
        residuals = block.values["rating"][rows] - self.mu
        for length, (effect, lam) in enumerate(terms, 1):
            slot = 1 + self._ending_with(effect, length).index(terms[:length])
            if effect == "user":
                residuals -= (
                    user_totals[:, slot] / (np.maximum(user_totals[:, 0], 1) + lam)
                )[block.owners[rows]]
            else:
                residuals -= vectors[:, slot].copy()[
                    block.places[list(_LEVEL_EXPRESSIONS).index(effect)][rows]
                ]
        return residuals

    def _ending_with(self, effect: str, max_length: int) -> list[Variant]:
        return [
            prefix
            for prefix in self.starts
            if prefix[-1].effect == effect and len(prefix) <= max_length
        ]

    def _next(self, effect: str) -> list[Variant]:
        return [
            prefix
            for prefix in self._ending_with(effect, self.depth + 1)
            if len(prefix) > self.depth
        ]
