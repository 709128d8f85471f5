"""Partitioning and size estimation utilities."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_BYTES = 128 * 2**20
SPLITS_PER_SKETCH = 8
MAX_READERS, BYTES_PER_READER = 8, 2**19
MAX_TASKS = 1_000_000


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a join strategy, without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's sources, ignoring unknown sizes. Joins do not inflate it."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes read by a single file scan task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Coalesce partitions before a sketch aggregation, since each group's reducer must merge one sketch per task."""
    num_partitions = rows._jdf.queryExecution().toRdd().getNumPartitions()
    return rows.coalesce(
        max(cores(rows.sparkSession), math.ceil(num_partitions / SPLITS_PER_SKETCH))
    )


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Add a whole-stage codegen boundary without shuffling, materializing or changing the partition count.

    Spark fuses consecutive operators into one method, and the JVM does not JIT-compile methods over 8,000 bytes.
    """
    return rows.coalesce(MAX_TASKS)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A few Parquet files, often with one row group each, would leave most cores idle. Inputs with
    enough files or bytes for every core are returned unchanged, so large tables avoid a shuffle.
    """
    num_cores = cores(rows.sparkSession)
    if rows.isStreaming or estimated_bytes(rows) > num_cores * SPLIT_BYTES:
        return rows
    return (
        rows.repartition(num_cores)
        if 0 < len(rows._jdf.inputFiles()) < num_cores
        else rows
    )


def parallelize_scan(df: DataFrame) -> DataFrame:
    """Like :func:`repartition_small_input`, for a Parquet table whose values must not be written to shuffle files.

    Otherwise idle cores scan the same files, each keeping a disjoint subset of the rows.
    """
    size_bytes = estimated_bytes(df)
    num_tasks = max(len(df._jdf.inputFiles()), size_bytes // SPLIT_BYTES, 1)
    num_readers = min(
        cores(df.sparkSession) // num_tasks,
        size_bytes // num_tasks // BYTES_PER_READER,
        MAX_READERS,
    )
    if num_readers < 2:
        return df
    return reduce(
        DataFrame.union,
        [
            df.where(F.col("_metadata.row_index") % num_readers == reader_id)
            for reader_id in range(num_readers)
        ],
    )
