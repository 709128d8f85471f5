"""Helpers for paths, small files and intermediate results, backed by the session's Hadoop file systems."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def join(path: str, *parts: str) -> str:
    return "/".join([path.rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staging(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique staging path starting with ``prefix``, and delete anything left there on exit."""
    staging_path = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)


def try_commit_folder(spark: SparkSession, folder: str, target: str) -> bool:
    """Commit a staged folder by renaming it to ``target``. If the target exists, leave the folder and return False.

    The folder must have a hidden, unique name. Where folder renames are atomic, exactly one concurrent writer
    succeeds. Depending on the file system, the other renames either fail or move their folder inside the target.
    """
    if exists(spark, target):
        return False
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    with suppress(Py4JJavaError):
        fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1])
    if not exists(spark, target):
        raise OSError(f"could not rename {folder} to {target}")
    if exists(spark, nested_path := join(target, hadoop_path.getName())):
        rename(spark, nested_path, folder)
    return not exists(spark, folder)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def beside(path: str, name: str) -> str:
    """Return the sibling of ``path`` with the given name."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{name}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return _basenames(spark, paths)


def input_file_names(rows: DataFrame) -> list[str]:
    """Return the basenames of the DataFrame's input files."""
    return _basenames(rows.sparkSession, rows._jdf.inputFiles())


def get_folder_size(spark: SparkSession, folder: str, attempts: int = 5) -> int:
    """Return the size in bytes, retrying because a losing :func:`try_commit_folder` may move files out mid-scan."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    for _ in range(attempts - 1):
        with suppress(Py4JJavaError):
            return fs.getContentSummary(hadoop_path).getLength()
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which all executors can access and which survives executor loss."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgerlens-"))
    return spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, preserving its partitioning."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def intermediate_path(spark: SparkSession) -> str:
    """Return a new path in the shared folder, to be deleted by any enclosing :func:`short_lived_intermediates`."""
    path = scratch_path(spark, "intermediate")
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(path)
    return path


def materialize(
    rows: DataFrame, compression: str | None = None, by: str | None = None
) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared folder, optionally partitioned ``by`` its last column.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
    """
    path = intermediate_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_by(
    rows: DataFrame, key: str, buckets: int, compression: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that joins and aggregations on it avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"intermediate_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(
        min(buckets, int(spark.conf.get(MAX_BUCKETS_SETTING))), key
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=intermediate_path(spark),
        compression=compression or "snappy",
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame retains the bucketing metadata, and dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables and checkpoints created inside the block.

    Write all results before exiting: a DataFrame used after the block may still depend on the deleted files.
    """
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _basenames(spark: SparkSession, paths) -> list[str]:
    """Return the basenames of a JVM path array, fetched as one string to avoid a Py4J call per element."""
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [path.rsplit("/", 1)[-1] for path in listing.split("\n") if path]
