"""Point-in-time queries: running totals and additive model scores as of any timestamp."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.operators.effects import DEFAULT_LAM
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.matching import (
    MAX_PAIRS_PER_CELL,
    join_on_salt_grid,
    build_salt_grid,
)
from halfstar.operators.parcels import (
    PACKED_BATCH_SCHEMA,
    pack_batches,
    pack,
    unpack_batches,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    register_dependencies,
)

SLICE_ROWS = 2_000_000
# A user is heavy if (ratings * query times) exceeds this multiple of their sum, or the per-task pair limit.
HEAVY_USER_THRESHOLD = 100

_MIN_TIMESTAMP = -(2**63)
_USER_MOVIE_KEY = ("user_id", "movie_id")
_SAMPLES_PER_SLICE = 100
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@contextlib.contextmanager
def totals_before(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], *values: str
) -> Iterator[DataFrame]:
    """Yield the probes with ``values`` summed over the events that share their key and precede their ``time``.

    The result is only valid inside the ``with`` block. Keys and times must be non-null integers. Both inputs are
    range-partitioned into the same time slices, which spreads a hot key across tasks and keeps probes with the same
    timestamp together. Each slice sums its own events and receives the totals from earlier slices for the keys it
    queries. The events are scanned three times.
    """
    probes, metrics = materialize_with_metrics(
        probes, n=F.count("*"), first=F.min("time"), last=F.max("time")
    )
    min_time, max_time = (
        _MIN_TIMESTAMP if metrics[bound] is None else metrics[bound]
        for bound in ("first", "last")
    )
    # Events before the first probe can share a timestamp, and events at or after the last probe affect no total.
    time = (
        F.greatest("time", F.lit(max(min_time - 1, _MIN_TIMESTAMP)))
        .cast("bigint")
        .alias("time")
    )
    sum_schema = events.agg(*(F.sum(name).alias(name) for name in values)).schema
    value_cols = (
        F.coalesce(field.name, F.lit(0)).cast(field.dataType).alias(field.name)
        for field in sum_schema
    )
    deltas = events.where(F.col("time") < max_time).select(
        *(F.col(key).cast("bigint") for key in keys), time, *value_cols
    )

    n_rows = metrics["n"] + deltas.count()
    n_slices = max(
        math.ceil(n_rows / SLICE_ROWS),
        probes.sparkSession.sparkContext.defaultParallelism,
    )
    fraction = min(n_slices * _SAMPLES_PER_SLICE / max(n_rows, 1), 1.0)
    times = np.sort(
        probes.select("time")
        .union(deltas.select("time"))
        .sample(fraction, 0)
        .toArrow()["time"]
        .to_numpy()
    )
    bounds = (
        times[np.arange(1, n_slices) * len(times) // n_slices] if len(times) else times
    )
    slices = _TimeSlices(
        bounds,
        list(keys),
        list(values),
        to_arrow_schema(probes.schema),
        to_arrow_schema(deltas.schema),
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_slices, "block")

    packed_probes = pack_batches(
        probes.withColumn("block", F.hash(*probes.columns)), slices.pack_probes
    )
    packed_deltas = pack_batches(
        deltas.withColumn("block", F.hash(*keys, "time")), slices.pack_steps
    )
    sliced = partition_by_block(
        packed_probes.withColumn("is_step", F.lit(False)).union(
            packed_deltas.withColumn("is_step", F.lit(True))
        )
    )
    subtotals = partition_by_block(
        sliced.groupBy("block").applyInArrow(
            lambda batches: slices.turnovers(batches), PACKED_BATCH_SCHEMA
        )
    )
    prior_totals = partition_by_block(
        subtotals.groupBy("block").applyInArrow(
            lambda batches: slices.openings(batches), PACKED_BATCH_SCHEMA
        )
    )
    cogrouped = sliced.groupBy("block").cogroup(prior_totals.groupBy("block"))
    yield cogrouped.applyInArrow(
        lambda batches, prior: slices.answers(batches, prior),
        StructType([*probes.schema, *sum_schema]),
    )
    discard(probes)


@dataclass(frozen=True)
class _TimeSlices:
    """Executor-side logic for ``totals_before``. A timestamp repeated in the ``cuts`` boundaries spans several slices."""

    cuts: np.ndarray
    keys: list[str]
    values: list[str]
    probes: pa.Schema
    steps: pa.Schema

    def pack_probes(self, probes: pa.Table) -> pa.Table:
        """Pack probes by slice. The hash in ``block`` selects from the first half of their timestamp's slices."""
        probes = probes.take(
            np.lexsort([probes[name].to_numpy() for name in (*self.keys, "time")])
        )
        first, last = self._reach(probes)
        return pack(
            _with_columns(
                probes,
                block=first + probes["block"].to_numpy() % ((last - first) // 2 + 1),
            )
        )

    def pack_steps(self, events: pa.Table) -> pa.Table:
        """Sum events by key and time, and pack them into the second half of their timestamp's slices, after the probes."""
        deltas = _summed(events, [*self.keys, "time", "block"], self.values)
        deltas = deltas.sort_by([(name, "ascending") for name in (*self.keys, "time")])
        first, last = self._reach(deltas)
        return pack(
            _with_columns(
                deltas,
                block=last - deltas["block"].to_numpy() % ((last - first) // 2 + 1),
            )
        )

    def turnovers(self, batches: pa.Table) -> pa.Table:
        """Compute one slice's subtotal per key, packed by key hash.

        ``asks`` flags the keys that the slice queries, and ``time`` holds the slice index.
        """
        probes, deltas = self._opened(
            batches,
            pa.schema(self.probes.field(name) for name in self.keys or ["time"]),
        )
        probe_codes, delta_codes, n_keys = _factorize_keys(probes, deltas, self.keys)
        columns = {}
        key_hashes = np.zeros(n_keys, np.uint64)
        for key in self.keys:
            ids = columns[key] = np.empty(n_keys, np.int64)
            ids[probe_codes], ids[delta_codes] = (
                probes[key].to_numpy(),
                deltas[key].to_numpy(),
            )
            key_hashes = (key_hashes + ids.view(np.uint64)) * _HASH_MULTIPLIER
        for name in self.values:
            amounts = deltas[name].to_numpy()
            columns[name] = np.zeros(n_keys, amounts.dtype)
            np.add.at(columns[name], delta_codes, amounts)
        columns["time"] = np.full(n_keys, batches["block"][0].as_py(), np.int64)
        columns["asks"] = np.bincount(probe_codes, minlength=n_keys) > 0
        columns["block"] = (
            (key_hashes >> np.uint64(32)) % (len(self.cuts) + 1)
        ).astype(np.int32)
        return pack(
            pa.table(columns).sort_by(
                [(name, "ascending") for name in self.keys or ["time"]]
            )
        )

    def openings(self, batches: pa.Table) -> pa.Table:
        """Given all subtotals for a set of keys, compute their totals at the start of each slice that queries them."""
        subtotals = unpack_batches(
            batches["parcel"], self.steps.append(pa.field("asks", pa.bool_()))
        )
        probes = subtotals.filter(subtotals["asks"]).select([*self.keys, "time"])
        return pack(
            _with_prior_totals(
                probes, subtotals, self.keys, self.values
            ).rename_columns({"time": "block"})
        )

    def answers(self, batches: pa.Table, prior_batches: pa.Table) -> pa.Table:
        """Return one slice's probes with their running totals."""
        probes, deltas = self._opened(batches, self.probes)
        prior_totals = unpack_batches(
            prior_batches["parcel"], self.steps.remove(len(self.keys))
        )
        prior_totals = _with_columns(
            prior_totals, time=np.full(len(prior_totals), _MIN_TIMESTAMP)
        )
        deltas = pa.concat_tables([deltas, prior_totals], promote_options="default")
        return _with_prior_totals(probes, deltas, self.keys, self.values)

    def _reach(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        times = table["time"].to_numpy()
        return np.searchsorted(self.cuts, times, "left"), np.searchsorted(
            self.cuts, times, "right"
        )

    def _opened(
        self, batches: pa.Table, probe_schema: pa.Schema
    ) -> tuple[pa.Table, pa.Table]:
        payloads = batches["parcel"]
        is_delta = batches["is_step"].to_numpy()
        return unpack_batches(payloads.filter(~is_delta), probe_schema), unpack_batches(
            payloads.filter(is_delta), self.steps
        )


def _with_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _summed(table: pa.Table, keys: Sequence[str], values: Sequence[str]) -> pa.Table:
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in values]
    )
    return sums.rename_columns({f"{name}_sum": name for name in values})


def _factorize_keys(
    probes: pa.Table, deltas: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Encode both tables' keys as dense zero-based codes, and return them with the number of distinct keys."""
    codes = np.zeros(len(probes) + len(deltas), np.int64)
    n_keys = 1
    for position, key in enumerate(keys):
        encoded = pa.array(
            np.concatenate([probes[key].to_numpy(), deltas[key].to_numpy()])
        ).dictionary_encode()
        if position:
            encoded = pa.array(
                codes * len(encoded.dictionary) + encoded.indices.to_numpy()
            ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        n_keys = len(encoded.dictionary)
    return codes[: len(probes)], codes[len(probes) :], n_keys


def _with_prior_totals(
    probes: pa.Table, deltas: pa.Table, keys: Sequence[str], values: Sequence[str]
) -> pa.Table:
    """Return the probes with ``values`` summed over the strictly earlier deltas of the same key."""
    probe_codes, delta_codes, n_keys = _factorize_keys(probes, deltas, keys)
    times, ranks = np.unique(deltas["time"].to_numpy(), return_inverse=True)
    sort_keys = delta_codes * (len(times) + 1) + ranks
    order = np.argsort(sort_keys)
    starts = np.append(0, np.cumsum(np.bincount(delta_codes, minlength=n_keys)))[
        probe_codes
    ]
    ends = np.searchsorted(
        sort_keys[order],
        probe_codes * (len(times) + 1)
        + np.searchsorted(times, probes["time"].to_numpy()),
    )
    prefix_sums = {
        name: np.append(0, np.cumsum(deltas[name].to_numpy()[order])) for name in values
    }
    return _with_columns(
        probes,
        **{name: sums[ends] - sums[starts] for name, sums in prefix_sums.items()},
    )


def scores_as_of(
    requests: DataFrame, ratings: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Score each request using the mean, movie effect and user effect of the ratings ``known`` before its ``ts``.

    All three are derived from running totals, so no model is fitted per request. A null timestamp has no history,
    and a null id matches no ratings. The ratings are scanned several times, so they should be materialized.
    """
    spark = ratings.sparkSession
    penalty = f"{float(lam)!r}D"
    events = ratings.selectExpr(
        *_USER_MOVIE_KEY, "known AS time", "1L AS n", "rating AS total"
    )
    queries = materialize(
        requests.selectExpr(
            "request_id", *_USER_MOVIE_KEY, f"coalesce(ts, {_MIN_TIMESTAMP}) AS time"
        ).distinct()
    )

    def build_as_of_lookup(keys: Sequence[str], *columns: str) -> Lookup:
        with totals_before(
            queries.select(*keys, "time").dropna().distinct(),
            events,
            keys,
            "n",
            "total",
        ) as totals:
            return Lookup.store(
                totals.selectExpr(*keys, "time", *columns), *keys, "time"
            )

    lookups = run_concurrently(
        spark,
        lambda: _user_sums_as_of(
            queries.select("user_id", "time").dropna().distinct(), events, penalty
        ),
        lambda: build_as_of_lookup(
            ["movie_id"], "n AS n_movie", "total AS movie_total"
        ),
        lambda: build_as_of_lookup([], "n AS n_known", "try_divide(total, n) AS mu"),
    )
    effects = (
        join_lookups(queries, *lookups)
        .fillna(0, ["n_movie", "n_user"])
        .selectExpr(
            *("request_id", "n_known", "n_movie", "n_user", "mu"),
            f"if(n_movie > 0, (movie_total - n_movie * mu) / (n_movie + {penalty}), 0D) AS b_movie",
            f"if(n_user > 0, (excess - mu * pull) / (n_user + {penalty}), 0D) AS b_user",
        )
    )
    return effects.withColumn("prediction", F.expr("mu + b_movie + b_user"))


def _user_sums_as_of(query_times: DataFrame, events: DataFrame, penalty: str) -> Lookup:
    """Compute each user's rating count ``n_user`` and the sums ``excess`` and ``pull`` as of each query time.

    The user's residual sum after movie effects is ``excess - mu * pull``. A movie's effect is
    ``(total - n * mu) / (n + lam)``, so both sums can be computed without the global mean.
    """
    query_times = materialize(query_times)
    probes = movie_lookup_times(query_times, events)
    resolved = probes.where("times IS NOT NULL")
    unresolved = probes.where("times IS NULL").drop("times")
    repeated_pairs = Lookup.store(
        unresolved.select(*_USER_MOVIE_KEY).distinct(), *_USER_MOVIE_KEY
    )
    repeat_ratings = repeated_pairs.attach(
        events.withColumnRenamed("n", "times"), "left_semi"
    )
    with (
        totals_before(unresolved, repeat_ratings, _USER_MOVIE_KEY, "times") as counted,
        totals_before(
            resolved.unionByName(counted), events, ["movie_id"], "n", "total"
        ) as movie_totals,
    ):
        # Assign the lookups before and after a change to the timestamp of that change.
        adjustments = movie_totals.groupBy(
            "user_id",
            F.expr("time - int(is_followed AND sign > 0) AS time"),
            "is_followed",
        ).agg(
            F.expr(f"-sum(sign * times * (total / (n + {penalty}))) AS excess"),
            F.expr(f"-sum(sign * times * (n / (n + {penalty}))) AS pull"),
        )
        adjustments = materialize(adjustments)
    user_deltas = events.selectExpr(
        "user_id", "time", "n AS n_user", "total AS excess", "n AS pull"
    )
    deltas = user_deltas.unionByName(
        adjustments.where("is_followed"), allowMissingColumns=True
    )
    value_cols = ("n_user", "excess", "pull")
    with totals_before(query_times, deltas, ["user_id"], *value_cols) as totals:
        grouped = totals.unionByName(
            adjustments.where("NOT is_followed"), allowMissingColumns=True
        ).groupBy("user_id", "time")
        user_sums = Lookup.store(
            grouped.agg(*(F.sum(name).alias(name) for name in value_cols)),
            "user_id",
            "time",
        )
    discard(query_times, probes, repeated_pairs.table, adjustments)
    return user_sums


def movie_lookup_times(query_times: DataFrame, events: DataFrame) -> DataFrame:
    """Return the times at which to look up each user's movies to compute the user effect at their query times.

    Each rating is paired with every later query time of its user. For heavy users this would explode the row count,
    so their ratings are first grouped by movie and compared with how often each movie changes.
    """
    tagged = events.selectExpr("user_id", "false AS asks").union(
        query_times.selectExpr("user_id", "true AS asks")
    )
    user_counts = tagged.groupBy("user_id").agg(
        F.expr("count_if(asks) AS n_moments"), F.expr("count(*) AS n_both")
    )
    n_probes = F.expr("double(n_moments) * greatest(n_both - n_moments, 1)")
    is_heavy = n_probes > F.least(
        HEAVY_USER_THRESHOLD * F.col("n_both"), F.lit(MAX_PAIRS_PER_CELL)
    )
    heavy_users = Lookup.store(user_counts.where(is_heavy).drop("n_both"), "user_id")

    times_by_user = (
        heavy_users.select().attach(query_times, "left_anti").groupBy("user_id")
    )
    light_users = Lookup.store(
        times_by_user.agg(F.sort_array(F.collect_list("time")).alias("moments")),
        "user_id",
    )
    probes = light_users.attach(
        events.selectExpr(*_USER_MOVIE_KEY, "time AS since", "n AS times"),
        "inner",
        packed=True,
    )
    probes = probes.withColumn("time", F.explode("moments")).where("since < time")
    probes = probes.selectExpr(
        *_USER_MOVIE_KEY, "false AS is_followed", "1 AS sign", "time", "times"
    )
    if not heavy_users.n_rows:
        return register_dependencies(probes, light_users.table, heavy_users.table)
    heavy_probes = _heavy_user_lookup_times(
        heavy_users.select().attach(query_times, "left_semi"), events, heavy_users
    )
    return register_dependencies(
        probes.unionByName(heavy_probes),
        light_users.table,
        heavy_users.table,
        heavy_probes,
    )


def _heavy_user_lookup_times(
    query_times: DataFrame, events: DataFrame, heavy_users: Lookup
) -> DataFrame:
    """Compute ``movie_lookup_times`` for heavy users, given their query time counts in ``n_moments``.

    A movie is looked up at each of the user's query times, unless tracking its changes takes fewer lookups. In that
    case it is flagged ``is_followed`` and looked up before and after each change, with opposite signs. This keeps
    both hot users and hot movies from exploding the row count. ``times`` is the user's rating count for the movie,
    or null if that count is not yet final at the lookup time.
    """
    change_counts = Lookup.store(
        events.groupBy("movie_id").agg(F.count("*").alias("n_changes")), "movie_id"
    )
    pairs = heavy_users.attach(events, "inner").groupBy(*_USER_MOVIE_KEY, "n_moments")
    pairs = change_counts.attach(
        pairs.agg(
            *map(
                F.expr, ("min(time) AS since", "max(time) AS latest", "sum(n) AS times")
            )
        )
    )
    pairs = materialize(
        pairs.selectExpr(
            "* EXCEPT (n_moments, n_changes)",
            "2 * n_changes < n_moments AS is_followed",
        )
    )

    untracked = pairs.where("NOT is_followed")
    tracked = pairs.where("is_followed")
    tracked_movies = Lookup.store(tracked.select("movie_id").distinct(), "movie_id")
    change_times = materialize(
        tracked_movies.attach(events.select("movie_id", "time"), "left_semi").distinct()
    )
    grids = build_salt_grid(untracked, query_times, ["user_id"]), build_salt_grid(
        tracked, change_times, ["movie_id"]
    )
    query_probes = join_on_salt_grid(untracked, query_times, grids[0]).selectExpr(
        "*", "time AS read_at", "1 AS sign"
    )
    before_after_expr = "stack(2, time, -1, time + 1, 1) AS (read_at, sign)"
    probes = query_probes.unionByName(
        join_on_salt_grid(tracked, change_times, grids[1]).selectExpr(
            "*", before_after_expr
        )
    )
    probes = probes.where("since < read_at").selectExpr(
        *_USER_MOVIE_KEY,
        "is_followed",
        "sign",
        "read_at AS time",
        "if(latest < read_at, times, NULL) AS times",
    )
    probes = materialize(probes)
    discard(
        pairs,
        change_times,
        *(lookup.table for lookup in (change_counts, tracked_movies, *grids)),
    )
    return probes
