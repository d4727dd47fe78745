"""Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

import contextlib
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. QUERY_SETTINGS can also be applied to a running session.
QUERY_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs rerun their stages with new IDs. Omitting the ID lets them reuse the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Arrow batches are capped by row count. Checking their byte size after every row makes transfers five times slower.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}
SETTINGS = {
    **QUERY_SETTINGS,
    "spark.ui.enabled": "false",
    # Metrics for table writes arrive as listener events, which must not be dropped on a busy cluster.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextlib.contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Contexts may overlap, even across threads. Each setting is reference-counted and unset when its last context exits.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def eager_shuffle_cleanup(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Return a context that deletes shuffle files after each step. Use it for steps that materialize their results.

    By default Spark keeps shuffle files until the driver runs garbage collection, so they accumulate across steps.
    """
    return defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], Any],
    *other_actions: Callable[[], Any],
) -> list[Any]:
    """Run independent actions concurrently, since running small ones sequentially underutilizes the cluster."""
    with ThreadPoolExecutor(max(len(other_actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
