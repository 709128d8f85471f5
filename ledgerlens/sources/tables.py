"""Reading and writing Parquet tables."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerlens.primitives import storage
from ledgerlens.schema import TABLE_SCHEMAS, Columns, to_ddl
from ledgerlens.sources import swaps

# Name prefixes expected in an output directory: data files, markers, checksums, and swap and rewrite artifacts.
OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".", "_swap.", "_batches")


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(schema)).parquet(
        swaps.resolve_readable_path(spark, path)
    )


def read_validated_table(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read all of a table's columns, validating that they include those in ``schema``.

    With an explicit schema, reading the wrong table would silently return rows of nulls.
    """
    df = spark.read.parquet(swaps.resolve_readable_path(spark, path))
    missing_columns = [
        f"{name} {data_type}"
        for name, data_type in schema.items()
        if (name, data_type) not in df.dtypes
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of session defaults."""
    return rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def publish(
    rows: DataFrame, path: str, max_files: int | None = None, confined: bool = False
) -> DataFrame:
    """Write ``rows`` as Parquet, replacing any previous output, and return the table read back from ``path``.

    The new table is swapped in only once fully written, so a crash or failed write leaves one version
    readable. The old version is kept as a sibling, ``_<name>.replaced-<time>``, until the deployment expires it.
    Set ``confined`` for data that must not leave the directory; it is then staged and archived inside it.
    ``max_files`` uses a repartition, because coalescing would also reduce upstream parallelism.
    """
    spark = rows.sparkSession
    writer = writer_with_success_marker(
        rows.repartition(max_files) if max_files else rows
    )
    if ensure_replaceable(rows, path):
        (swaps.InPlaceSwap if confined else swaps.DirectorySwap)(spark, path).replace(
            writer.parquet
        )
    else:
        writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_replaceable(rows: DataFrame, path: str) -> bool:
    """Return whether ``path`` holds previous output. Raise if it holds unrelated files or the input of ``rows``."""
    swaps.recover_swap(rows.sparkSession, path)
    existing_names = storage.list_names(rows.sparkSession, path)
    input_names = set(storage.input_file_names(rows) if existing_names else ())
    for name in existing_names:
        if name in input_names or not name.startswith(OUTPUT_PREFIXES):
            raise FileExistsError(f"will not replace {path}, which holds {name}")
    return bool(existing_names)
