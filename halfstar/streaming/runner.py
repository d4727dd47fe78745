"""Run a stream in micro-batches, checkpointing its progress and state alongside its output tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.session import QUERY_SETTINGS, defaults

# Events can be arbitrarily late, so state never expires and must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and polling interval. With ``poll_seconds=None``, process the available files and stop."""

    files_per_batch: int = 1000
    poll_seconds: int | None = None


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per ID. No watermark is used, as it would drop late rows and miss late duplicates.

    Streaming deduplication shuffles every row, so each Arrow batch is first deduplicated map-side. This
    keeps a burst of retries from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def run_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    trigger_config: Pace = Pace(),
    output_mode: str = "append",
) -> None:
    """Run the stream, calling ``batch_handler`` with each micro-batch and its batch ID.

    After a restart the last batch may be replayed with the same rows and ID. Handlers use the batch ID
    as the table version, which makes their writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The whole batch must be computed for its state to be committed, even if the handler doesn't consume it.
        batch_df.persist().count()
        try:
            batch_handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if trigger_config.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_config.poll_seconds} seconds")
    spark = stream.sparkSession
    # The number of state partitions is fixed by a query's first run, and adaptive query execution can't adjust it.
    partition_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with defaults(spark, QUERY_SETTINGS | _STATE_SETTINGS | partition_settings):
        query = writer.option("checkpointLocation", f"{folder}/_progress").start()
    query.awaitTermination()
