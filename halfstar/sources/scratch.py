"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
downstream steps accurate size statistics, column pruning and filter pushdown.
"""

from __future__ import annotations

import functools
import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar.session import QUERY_SETTINGS, defaults
from halfstar.sources import files

log = logging.getLogger(__name__)

_OBSERVATION_SECONDS = 30

# Writes a DataFrame and returns a new one backed by the written data.
Writer = Callable[[DataFrame], DataFrame]

_scratch_folders: WeakKeyDictionary[DataFrame, files.OwnedFolder] = WeakKeyDictionary()
_dependencies: WeakKeyDictionary[DataFrame, Sequence[DataFrame]] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return a job's output folder: ``chosen`` if given, otherwise a new folder that is retained after the run."""
    folder = (
        chosen
        or f"{get_checkpoint_folder(spark)}/halfstar-output/{job}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job, folder)
    return str(folder)


@functools.cache
def _get_scratch_folder(spark: SparkSession, parent: str) -> str:
    folder = files.OwnedFolder(spark, parent, "halfstar-scratch")
    folder.remove_at_exit()
    return folder.path


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), packed: bool = False
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. The table lasts until ``discard`` or application exit.

    ``packed`` suits raw ratings: it uses delta encoding for bigint columns and dictionary encoding for the rest.
    """
    spark = rows.sparkSession
    folder = files.OwnedFolder(
        spark, _get_scratch_folder(spark, get_checkpoint_folder(spark)), "table"
    )
    # IDs, hashes and residuals have high cardinality, so dictionary encoding only helps string columns.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": dtype == "string"
        for name, dtype in rows.dtypes
    }
    if packed:
        encoding_options = {
            f"parquet.enable.dictionary#{name}": dtype != "bigint"
            for name, dtype in rows.dtypes
        }
        encoding_options["parquet.writer.version"] = "v2"
    with defaults(spark, QUERY_SETTINGS):
        writer = (
            rows.write.mode("append")
            .option("parquet.enable.dictionary", False)
            .options(**encoding_options)
        )
        writer.parquet(
            folder.path, partitionBy=list(partition_by) or None, compression="zstd"
        )
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, write: Writer = materialize, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame with ``write``, observing named aggregates during the write to avoid a second scan.

    The metrics arrive as a listener event. If a busy cluster drops it, they are recomputed from the written table.
    """
    observation, observed_metrics = Observation(), {}
    aggregates = [column.alias(name) for name, column in metrics.items()]
    materialized_df = write(rows.observe(observation, *aggregates))
    listener = threading.Thread(
        target=lambda: observed_metrics.update(observation.get), daemon=True
    )
    listener.start()
    listener.join(_OBSERVATION_SECONDS)
    return (
        materialized_df,
        observed_metrics or materialized_df.agg(*aggregates).first().asDict(),
    )


def register_dependencies(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """Register ``rows`` as the sole consumer of the scratch tables, so that ``discard(rows)`` also deletes them."""
    _dependencies[rows] = tables
    return rows


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed, and any registered dependencies. Anything else is ignored."""
    for table in tables:
        discard(*_dependencies.pop(table, ()))
        if table in _scratch_folders:
            _scratch_folders.pop(table).remove()
