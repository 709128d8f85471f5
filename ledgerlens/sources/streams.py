"""Structured Streaming sources and sinks.

Each query stores its checkpoint inside its output directory, so the two are moved or deleted together.
Without a trigger ``interval``, a query processes all available data and stops; with one, it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.primitives.storage import (
    join,
    resolve_hadoop_path,
    short_lived_intermediates,
)
from ledgerlens.schema import Columns, to_ddl
from ledgerlens.sources.stored import StoredTable

# Cap the micro-batch size so that a backlog is processed incrementally.
MAX_BYTES_PER_TRIGGER = 256 * 2**30
# By default, Spark silently skips new files whose modification time is over a week old.
MAX_FILE_AGE = "36500d"

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
DEFAULT_STATE_PARTITIONS = 8


def build_file_source_options(files_per_batch: int | None) -> dict[str, int | str]:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_TRIGGER}
    )
    return {**rate_limit, "maxFileAge": MAX_FILE_AGE}


def stream_table(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. A path to a single file is read as a one-file stream."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source requires a directory or glob pattern; braces turn the file name into a glob.
        path = join(hadoop_path.getParent().toString(), f"{{{hadoop_path.getName()}}}")
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(**build_file_source_options(files_per_batch))
        .parquet(path)
    )


def append_to_table(
    stream: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table. Spark's file sink provides exactly-once semantics."""
    return _build_stream_writer(stream, path, interval).format("parquet").start(path)


def for_each_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent as the last batch may be replayed."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_intermediates(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        _build_stream_writer(stream, path, interval)
        .foreachBatch(process_with_cleanup)
        .start()
    )


def upsert_aggregates(
    aggregates: DataFrame,
    table: StoredTable,
    interval: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> StreamingQuery:
    """Write each micro-batch's updated aggregates to a table that upserts them by key.

    The first run fixes ``state_partitions`` for the lifetime of the checkpoint. Each partition adds overhead
    to every batch, so the default suits low-cardinality aggregations.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_commit():
            # The batch is already committed, but Spark only updates its state when the rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        table.commit(batch_id, batch_df)

    configured_stream = _with_shuffle_partitions(aggregates, state_partitions)
    return (
        _build_stream_writer(configured_stream, table.path, interval)
        .outputMode("update")
        .foreachBatch(commit_batch)
        .start()
    )


def _with_shuffle_partitions(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Set the stream's shuffle partition count in a cloned session, leaving the caller's config unchanged."""
    spark = stream.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(SHUFFLE_PARTITIONS_KEY, str(num_partitions))
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            cloned_session, stream._jdf.logicalPlan()
        ),
        spark,
    )


def _build_stream_writer(
    stream: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", join(path, "_checkpoint")
    )
