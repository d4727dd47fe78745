"""Fit additive models with different structures jointly, using one scan per effect of the longest variant.

Each scan sums the variants' current residuals for every level of every effect. Variants with a common
prefix of terms share those sums, so all 24 orderings of four effects take four scans.
Use ``sweep`` to compare many penalties for one structure, and ``compute_variant_errors`` if only errors are needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.effects import LEVEL_COLUMNS, has_null_level
from halfstar.operators.lookup import Lookup, join_lookups, total_bytes
from halfstar.sources.scratch import materialize_with_metrics


class Term(NamedTuple):
    """An effect and its regularization penalty."""

    effect: str
    lam: float


Variant = tuple[Term, ...]


def make_variant(effects: Sequence[str], lam: float) -> Variant:
    """Build a variant that fits the given effects in order with a shared penalty."""
    return tuple(Term(effect, float(lam)) for effect in effects)


class ModelFamily:
    """A set of model variants, fitted on valid ratings that have a level column for each effect."""

    def __init__(self, ratings: DataFrame, variants: Iterable[Variant]):
        variants = list(variants)
        self.mu: float | None = ratings.agg(F.avg("rating")).first()[0]
        self._tables: dict[str, Lookup] = {}
        # Maps each effect to the term prefixes that precede it. Its table has one sum column per prefix.
        self._fitted_after: dict[str, list[Variant]] = {}
        for depth in range(max(map(len, variants))):
            steps = dict.fromkeys(
                (terms[depth].effect, terms[:depth])
                for terms in variants
                if len(terms) > depth
            )
            for effect, prefix in steps:
                self._fitted_after.setdefault(effect, []).append(prefix)
            self._sum_residuals(
                ratings, list(dict.fromkeys(effect for effect, _ in steps))
            )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the columns that ``residual`` needs, including ``n_<effect>``, the training row count per level."""
        return join_lookups(df, *self._tables.values())

    def residual(self, variant: Variant) -> str:
        """Return SQL for the rating minus the variant's prediction, which is null if a level is unseen."""
        effect_exprs = (
            f"try_divide(sum_{effect}_{self._fitted_after[effect].index(variant[:depth])}, n_{effect} + {lam!r}D)"
            for depth, (effect, lam) in enumerate(variant)
        )
        return " - ".join(
            [
                "rating",
                "double(NULL)" if self.mu is None else f"{self.mu!r}D",
                *effect_exprs,
            ]
        )

    def _sum_residuals(self, ratings: DataFrame, effects: Sequence[str]) -> None:
        """Rebuild the given effects' tables in a single aggregation, replicating each row once per effect."""
        sum_exprs = []
        for prefix_idx in range(
            max(len(self._fitted_after[effect]) for effect in effects)
        ):
            cases = " ".join(
                f"WHEN {part} THEN {self.residual(self._fitted_after[effect][prefix_idx])}"
                for part, effect in enumerate(effects)
                if prefix_idx < len(self._fitted_after[effect])
            )
            sum_exprs.append(F.expr(f"sum(CASE part {cases} END) AS sum_{prefix_idx}"))
        keys = [LEVEL_COLUMNS[effect] for effect in effects]
        level_stats = (
            self.attach(ratings)
            .withColumn("part", F.explode(F.lit(list(range(len(effects))))))
            .groupBy(
                "part",
                *(
                    F.expr(f"if(part = {part}, {key}, NULL) AS {key}")
                    for part, key in enumerate(keys)
                ),
            )
            .agg(F.count("*").alias("n"), *sum_exprs)
        )
        sizes = {
            effect: F.array(
                F.expr(f"count_if(part = {part})"),
                total_bytes(level_stats, where=f"part = {part}"),
            )
            for part, effect in enumerate(effects)
        }
        level_stats, sizes = materialize_with_metrics(level_stats, **sizes)
        for part, (effect, key) in enumerate(zip(effects, keys)):
            sum_cols = (
                f"sum_{i} AS sum_{effect}_{i}"
                for i in range(len(self._fitted_after[effect]))
            )
            table = level_stats.filter(f"part = {part}").selectExpr(
                key, f"n AS n_{effect}", *sum_cols
            )
            self._tables[effect] = Lookup(
                table, (key,), *sizes[effect], null_is_key=has_null_level(effect)
            )
