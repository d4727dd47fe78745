"""Seeded stratified sampling with exact sample sizes.

Each row gets a sampling hash (the ticket column) from the leading digits of the MD5 of its ``rating_id``,
and the lowest hashes in each stratum are selected. With at most four strata, sorting them would limit
parallelism to four tasks. Instead, the cutoff hash is found from histograms and applied as a filter.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.functions.hashing import md5_number, salted_md5
from halfstar.functions.scale import RATING_LEVELS, level_counts


class SampleSelection(NamedTuple):
    """A row's stratum and sample membership, as expressions over ``rating``, ``rating_id`` and the sampling hash."""

    stratum: Column
    drawn: Column


class _CutoffSearch(NamedTuple):
    """A stratum's target sample size and the inclusive hash range to search for its cutoff."""

    quota: int
    low: int
    high: int


def quartile_breaks(counts: Sequence[int]) -> list[float]:
    """Return the distinct interpolated quartiles above the minimum, given the row count at each rating level."""
    cumulative_counts = list(itertools.accumulate(counts))
    if not cumulative_counts[-1]:
        return []

    def quantile(p: float) -> float:
        position = p * (cumulative_counts[-1] - 1)
        lower = RATING_LEVELS[
            bisect.bisect_right(cumulative_counts, math.floor(position))
        ]
        upper = RATING_LEVELS[
            bisect.bisect_right(cumulative_counts, math.ceil(position))
        ]
        return lower + (upper - lower) * (position % 1)

    return sorted({quantile(p) for p in (0.25, 0.5, 0.75)} - {quantile(0)})


@dataclass(frozen=True)
class StratifiedSampler:
    """Samples a fraction ``share`` of the rows. Samplers with different names or seeds are independent.

    ``digits`` and ``buckets`` affect only the number of scans, never which rows are selected.
    """

    name: str
    share: Fraction
    seed: int = 1
    digits: int = 8
    buckets: int = 2**16

    @property
    def ticket(self) -> str:
        """The name of the sampling hash column."""
        return f"_{self.name}_ticket"

    @property
    def _salt(self) -> str:
        return f"{self.name}:{self.seed}:"

    def with_tickets(self, df: DataFrame) -> DataFrame:
        """Add the sampling hash column."""
        return df.withColumn(
            self.ticket, md5_number(self._salt, "rating_id", self.digits)
        )

    def draw(self, df: DataFrame, counts: Sequence[int]) -> SampleSelection:
        """Select ``ceil(share * n)`` of the n rows in each quartile interval of the ratings.

        ``df`` must include the sampling hash column, and ``counts`` is its row count at each rating level.
        """
        if not 0 < self.share <= 1:
            raise ValueError(
                f"The share to draw must be above 0 and at most 1, not {self.share}."
            )
        breaks = quartile_breaks(counts)
        stratum_sql = " + ".join(
            ["0", *(f"int(rating > {value}D)" for value in breaks)]
        )
        stratum_sizes = Counter()
        for level, n in zip(RATING_LEVELS, counts):
            stratum_sizes[bisect.bisect_left(breaks, level)] += n

        hashes = df.selectExpr(
            f"{stratum_sql} AS stratum", f"{self.ticket} AS ticket", "rating_id"
        )
        searches = {
            stratum: self._first_guess(n) for stratum, n in stratum_sizes.items() if n
        }
        filters = {}
        while searches:
            for bucket in self._deciding_buckets(hashes, searches):
                quota = searches.pop(bucket.stratum).quota
                if bucket.through == quota:
                    filters[bucket.stratum] = f"{self.ticket} <= {bucket.high}"
                elif bucket.low < bucket.high:
                    searches[bucket.stratum] = _CutoffSearch(
                        quota, bucket.low, bucket.high
                    )
                else:
                    excluded_ids = ", ".join(
                        map(
                            str,
                            self._tie_losers(hashes, bucket, bucket.through - quota),
                        )
                    )
                    filters[bucket.stratum] = (
                        f"{self.ticket} <= {bucket.high} AND rating_id NOT IN ({excluded_ids})"
                    )
        return SampleSelection(
            F.expr(stratum_sql),
            F.expr(_case_by_stratum(stratum_sql, filters) if filters else "false"),
        )

    def _first_guess(self, n: int) -> _CutoffSearch:
        """Estimate the initial search range for a stratum of n rows.

        Hashes are uniform, so the cutoff is almost certainly within six standard deviations of its expected value.
        """
        quota = math.ceil(n * Fraction(str(self.share)))
        margin = 3 / math.sqrt(n)
        low, high = (
            int((quota / n + offset) * 16**self.digits) for offset in (-margin, margin)
        )
        return _CutoffSearch(quota, max(low, 0), high)

    def _deciding_buckets(
        self, hashes: DataFrame, searches: dict[int, _CutoffSearch]
    ) -> list[Row]:
        """Return the histogram bucket in which each unresolved stratum reaches its quota.

        Hashes outside the search range go to underflow and overflow buckets, so a bad estimate only costs a scan.
        """
        bucket_exprs = {
            stratum: f"CASE WHEN ticket < {low} THEN -1 WHEN ticket > {high} THEN {self.buckets} "
            f"ELSE (ticket - {low}) div {(high - low) // self.buckets + 1} END"
            for stratum, (_, low, high) in searches.items()
        }
        quota_sql = _case_by_stratum(
            "stratum",
            {stratum: f"{search.quota}L" for stratum, search in searches.items()},
        )
        return (
            hashes.filter(F.col("stratum").isin(*searches))
            .groupBy(
                "stratum",
                F.expr(f"{_case_by_stratum('stratum', bucket_exprs)} AS bucket"),
            )
            .agg(
                F.expr("count(*) AS n"),
                F.expr("min(ticket) AS low"),
                F.expr("max(ticket) AS high"),
            )
            .withColumn(
                "through",
                F.sum("n").over(Window.partitionBy("stratum").orderBy("bucket")),
            )
            .filter(f"{quota_sql} BETWEEN through - n + 1 AND through")
            .collect()
        )

    def _tie_losers(self, hashes: DataFrame, bucket: Row, n_excess: int) -> list[int]:
        """Return the IDs to exclude among the few rows tied at the cutoff, breaking ties by the full hash."""
        tied = hashes.filter(f"stratum = {bucket.stratum} AND ticket = {bucket.high}")
        excluded = tied.orderBy(
            salted_md5(self._salt, "rating_id").desc(), F.desc("rating_id")
        ).take(n_excess)
        return [row.rating_id for row in excluded]


def _case_by_stratum(stratum_sql: str, values: dict[int, str]) -> str:
    cases = " ".join(
        f"WHEN {stratum} THEN {value}" for stratum, value in sorted(values.items())
    )
    return f"CASE {stratum_sql} {cases} END"


def stratified_holdout(ratings: DataFrame, sampler: StratifiedSampler) -> DataFrame:
    """Add ``stratum`` and ``held_out`` to valid ratings, without shuffling them."""
    hashed = sampler.with_tickets(ratings)
    selection = sampler.draw(hashed, ratings.agg(level_counts()).first()[0])
    return hashed.withColumns(
        {"stratum": selection.stratum, "held_out": selection.drawn}
    ).drop(sampler.ticket)
