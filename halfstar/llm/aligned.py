"""Partition-wise join of a lookup table to stored documents, which avoids shuffling text at any lookup size.

Only join keys and row ids take part in the join. Each result is then routed to the partition that its row
came from, sorted into the original row order, and zipped with a second scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from halfstar.llm.frames import materialize_lookup
from halfstar.llm.sieve import join_with_bloom_filter
from halfstar.operators.lookup import Lookup
from halfstar.session import defaults

# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33
_REPARTITION_PATTERN = re.compile("Exchange|Coalesce|Limit|TakeOrdered")


def join_partitionwise(
    lookup: Lookup, df: DataFrame, how: str = "left", probe: DataFrame | None = None
) -> DataFrame:
    """Left or inner join like ``lookup.attach``, keeping each row in the task that reads it from its file.

    A lookup within the broadcast threshold is simply broadcast. Input that isn't a plain file scan has no stable
    row order and falls back to ``join_with_bloom_filter``. The job fails if the two scans don't line up.
    """
    if lookup.is_small or not _is_plain_scan(df):
        return join_with_bloom_filter(lookup, df, how, probe)
    spark = df.sparkSession
    schema = df.schema.toNullable()
    # Pin the minimum partition count, or the file splits would change with the number of executors.
    with defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        row_ids = materialize_lookup(
            df.select(F.monotonically_increasing_id().alias("_place"), *lookup.keys)
        )
        if not row_ids.n_rows:
            return lookup.attach(df, how)
        scan_df = df.select(F.struct("*").cast(_strings_to_binary(schema)).alias("row"))
        partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
        joined_df = lookup.derive(
            lookup.table.withColumn("_is_found", F.lit(True))
        ).attach(row_ids.table)
        joined_df = joined_df.repartitionById(
            scan_df._jdf.javaRDD().getNumPartitions(), partition_id
        )
        zipped_df = _zip_rows(scan_df, joined_df.sortWithinPartitions("_place"))

    zipped_df = zipped_df.select(
        F.col("_1.row").cast(schema).alias("row"), F.col("_2").alias("answer")
    )
    is_aligned = F.expr(
        " AND ".join(f"row.{key} <=> answer.{key}" for key in lookup.keys)
    )
    should_keep = F.col("answer._is_found") if how == "inner" else F.lit(True)
    zipped_df = zipped_df.filter(
        F.when(is_aligned, should_keep).otherwise(
            F.raise_error("The documents changed between scans.")
        )
    )
    return zipped_df.select(
        "row.*", *(f"answer.{name}" for name in lookup.table.drop(*lookup.keys).columns)
    )


def _is_plain_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan()
    return (
        bool(df.inputFiles())
        and plan.collectLeaves().size() == 1
        and not _REPARTITION_PATTERN.search(plan.toString())
    )


def _strings_to_binary(data_type: DataType) -> DataType:
    """Replace string types with binary, recursing into structs, to avoid a decode/encode round trip."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_to_binary(field.dataType))
                for field in data_type
            ]
        )
    return BinaryType() if isinstance(data_type, StringType) else data_type


def _zip_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Pair rows by position as structs ``_1`` and ``_2``. Zipping in the JVM avoids serializing them to Python."""
    spark = left_df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").tuple(
        left_df._jdf.encoder(), right_df._jdf.encoder()
    )
    zipped_rdd = left_df._jdf.javaRDD().zip(right_df._jdf.javaRDD())
    return DataFrame(
        spark._jsparkSession.createDataset(zipped_rdd.rdd(), encoder).toDF(), spark
    )
