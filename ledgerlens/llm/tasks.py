"""Helpers for applying NumPy functions to Arrow batches and groups. Functions return columns keyed by name."""

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.arrays import RaggedArray, changes
from ledgerlens.primitives.layout import cores, get_shuffle_partitions
from ledgerlens.primitives.shipping import ship_package

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | RaggedArray | list]

# Groups are hash-partitioned, so assigning several per task reduces skew.
GROUPS_PER_TASK = 4
# Past this limit, each task processes more groups but still holds only one in memory at a time.
MAX_TASKS = 100_000


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields columns keyed by name."""
    spark_schema, to_table = _prepare_arrow_output(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _use_system_allocator()
        yield from (
            batch for result in func(batches) for batch in to_table(result).to_batches()
        )
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: str,
    n_groups: int = 0,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size, and should pass ``n_groups`` if known."""
    # Groups are small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
    return map_prepartitioned_groups(
        df.repartition(choose_task_count(df, n_groups), key), [key], func, schema
    )


def map_prepartitioned_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_groups`, but avoids a shuffle for data already partitioned by a subset of ``keys``."""
    spark_schema, to_table = _prepare_arrow_output(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: to_table(_call_and_release_memory(func, group)), spark_schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    spark_schema, to_table = _prepare_arrow_output(left, schema)
    # Alias the key to avoid an ambiguous column reference when the right side is derived from the left.
    right = right.withColumn(key, F.col(key).alias(key))
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: to_table(
            _call_and_release_memory(func, left_group, right_group)
        ),
        spark_schema,
    )


def choose_task_count(df: DataFrame, n_groups: int = 0) -> int:
    """Return a task count large enough to use every core and give each task only a few groups."""
    target_tasks = min(math.ceil(n_groups / GROUPS_PER_TASK), MAX_TASKS)
    return max(
        get_shuffle_partitions(df.sparkSession), cores(df.sparkSession), target_tasks
    )


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` of ``column``. A slice may overshoot by less than its last row's size."""
    sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
    starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // max_bytes))
    for start, end in zip(starts, [*starts[1:], len(sizes)], strict=False):
        yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and they would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _use_system_allocator() -> None:
    """Use the system allocator so Arrow and NumPy reuse each other's freed memory instead of keeping separate pools."""
    pa.set_memory_pool(pa.system_memory_pool())


def _call_and_release_memory(
    func: Callable[..., Columns], *groups: pa.Table
) -> Columns:
    """Call ``func`` and then release memory, since any group may be the last one a worker processes."""
    _use_system_allocator()
    result = func(*groups)
    release_memory()
    return result


def _prepare_arrow_output(
    df: DataFrame, schema: str | StructType
) -> tuple[StructType, Callable[[Columns], pa.Table]]:
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def to_table(result: Columns) -> pa.Table:
        arrays = [_as_arrow(result[field.name], field.type) for field in arrow_schema]
        return pa.Table.from_arrays(arrays, schema=arrow_schema)

    return spark_schema, to_table


def _as_arrow(column, data_type: pa.DataType) -> pa.Array | pa.ChunkedArray:
    if isinstance(column, RaggedArray):
        if pa.types.is_list(data_type):
            return column.to_list().cast(data_type)
        # Use a view instead of a cast to allow invalid UTF-8, as Spark does.
        return column.to_binary().cast(pa.binary()).view(data_type)
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array | pa.ChunkedArray)
        else pa.array(column, data_type)
    )
