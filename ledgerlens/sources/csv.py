"""Readers for CSV files and line archives.

A source is a CSV file, directory or glob pattern. If its name ends in ``.parquet``, it is a line archive
with one row per CSV line (``file_name``, ``line_no``, ``line``). In both formats, a file's first
non-blank line is its header, every later non-blank line is a record, and large files are split across
tasks. Only CSV files support a non-default :class:`Dialect`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions.cells import (
    get_csv_field,
    is_blank,
    null_if_empty,
    split_csv_line,
)
from ledgerlens.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TEMPORAL_PATTERNS,
    is_full_match,
    strict_cast,
)
from ledgerlens.primitives.joins import lookup_join, materialize_for_size_estimate
from ledgerlens.primitives.layout import repartition_small_input
from ledgerlens.primitives.storage import materialize
from ledgerlens.schema import CSV_LINE_SCHEMA, TRANSACTION_SCHEMA
from ledgerlens.sources.streams import build_file_source_options
from ledgerlens.sources.tables import read_table

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_MARKERS = ("NA", "N/A", "null", "NaN")
# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")
# More distinct column names than this indicates that the files have no headers.
MAX_COLUMNS = 100_000


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Quotes inside a quoted field are escaped by doubling.

    Files with multiline fields (``line_breaks``) or a wide-character ``encoding`` are not splittable,
    so each is parsed by a single task. Deliver such data in many files to read it in parallel.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    quote: str = '"'
    line_breaks: bool = False

    @property
    def options(self) -> dict[str, str | bool]:
        multiline = self.line_breaks or "\n".encode(self.encoding) != b"\n"
        quote_options = {
            "quote": self.quote,
            "escape": self.quote,
            "multiLine": multiline,
        }
        return {"sep": self.separator, "encoding": self.encoding, **quote_options}


DEFAULT_DIALECT = Dialect()


def is_line_archive(source: str, dialect: Dialect = DEFAULT_DIALECT) -> bool:
    is_archive = source.rstrip("/").endswith(".parquet")
    if is_archive and dialect != DEFAULT_DIALECT:
        raise ValueError("a line archive holds plain CSV")
    return is_archive


def read_transactions(
    spark: SparkSession, source: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read ``file_name`` and the transaction columns, mapping fields by position and ignoring header names.

    All records are kept: missing, empty and invalid fields become null, and extra fields are dropped.
    """
    if is_line_archive(source, dialect):
        lines = read_lines(spark, source)
        return to_transactions(
            parse_records(
                lines, parse_headers(lines).select("file_name", "header_line")
            )
        )
    return to_transactions(
        _read_records(spark.read, source, list(TRANSACTION_SCHEMA), dialect)
    )


def stream_transactions(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files as they arrive in a directory, with the same output as :func:`read_transactions`."""
    reader = spark.readStream.options(**build_file_source_options(files_per_batch))
    return to_transactions(_read_records(reader, input_dir, list(TRANSACTION_SCHEMA)))


def read_by_name(
    spark: SparkSession,
    source: str,
    names: Sequence[str],
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read the named columns as strings, resolving them against each file's header. Missing values become null."""
    headers, records = _read_headers_and_records(spark, source, dialect)
    positions = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in names]
    )
    with_positions = lookup_join(
        records,
        headers.select("file_name", positions.alias("places")),
        ["file_name"],
        "inner",
    )
    return with_positions.select(
        *[
            _null_if_missing(F.get("cells", F.col("places")[index])).alias(name)
            for index, name in enumerate(names)
        ]
    )


def infer_schemas(
    spark: SparkSession, source: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Infer the narrowest type that fits all values, and count missing values, for each column of each file.

    Scans every record, since a single nonconforming value can invalidate a type inferred from a sample.
    """
    headers, records = _read_headers_and_records(spark, source, dialect)
    cells = records.select("file_name", F.posexplode("cells").alias("index", "cell"))
    column_stats = (
        cells.select(
            "file_name", "index", _infer_type_index(F.col("cell")).alias("width")
        )
        .groupBy("file_name", "index")
        .agg(
            F.max("width").alias("width"),
            F.count("width").alias("present"),
            F.count("*").alias("reached"),
        )
    )
    columns = headers.select("file_name", F.posexplode("header").alias("index", "name"))
    # Every record has a first field, so the maximum per-column count is the file's record count.
    record_count = F.coalesce(
        F.max("reached").over(Window.partitionBy("file_name")), F.lit(0)
    )
    return columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        null_if_empty(F.col("name")).alias("column_name"),
        F.get(F.lit(list(INFERRED_TYPES)), F.col("width")).alias("inferred_type"),
        record_count.alias("records"),
        (record_count - F.coalesce("present", F.lit(0))).alias("missing"),
    )


def read_inferred(
    spark: SparkSession,
    source: str,
    tolerance: float = 0.02,
    dialect: Dialect = DEFAULT_DIALECT,
    dates: bool = False,
) -> DataFrame:
    """Read all records into one DataFrame, taking column names from the headers and inferring types.

    Files may reorder or omit columns, and header rows repeated inside a file are skipped. Each column gets
    the narrowest type that fits all but a ``tolerance`` fraction of its values. Values that fail to cast
    become null, and their raw text is kept in the ``unparsed`` map, keyed by column name. That map is omitted
    when ``tolerance`` is zero. With ``dates``, date and timestamp types are tried after the numeric types.
    Timestamps with a time zone remain strings.
    """
    headers, records = _read_headers_and_records(spark, source, dialect)
    records = lookup_join(
        records, headers.select("file_name", "header"), ["file_name"], "inner"
    )
    cells = F.transform("header", lambda _, index: F.get("cells", index))
    records = records.where(cells != F.col("header")).select(
        "header", cells.alias("cells")
    )
    named_cells = records.select(
        F.inline(F.arrays_zip("header", "cells")).alias("name", "cell")
    )
    type_index, cell = F.col("width"), F.col("cell")
    type_checks = {"bigint": type_index == 0, "double": type_index <= 1}
    type_checks |= {
        dtype: (type_index == 2) & strict_cast(cell, dtype).isNotNull()
        for dtype in TEMPORAL_PATTERNS
        if dates
    }
    match_counts = [
        F.count_if(condition).alias(dtype) for dtype, condition in type_checks.items()
    ]
    type_counts = (
        named_cells.withColumn("width", _infer_type_index(cell))
        .groupBy("name")
        .agg(F.count(type_index).alias("present"), *match_counts)
    )
    positions = headers.select(F.posexplode("header").alias("position", "name")).where(
        F.col("name") != ""
    )
    column_stats = (
        positions.groupBy("name")
        .agg(F.min("position").alias("position"))
        .join(type_counts, "name", "left")
        .fillna(0)
    )

    def infer_type(column: Row) -> str:
        max_invalid = tolerance * column.present
        return next(
            (
                dtype
                for dtype in type_checks
                if column.present and column.present - column[dtype] <= max_invalid
            ),
            "string",
        )

    columns = column_stats.orderBy("position", "name").take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the headers in {source} name more than {MAX_COLUMNS} columns"
        )
    raw_cols = [
        _null_if_missing(
            F.get("cells", F.array_position("header", c.name).cast("int") - 1)
        )
        for c in columns
    ]
    raw_df = records.select(
        *[cell.alias(f"_c{index}") for index, cell in enumerate(raw_cols)]
    )
    values = {
        c.name: (F.col(raw_name), strict_cast(raw_name, infer_type(c)))
        for raw_name, c in zip(raw_df.columns, columns, strict=True)
    }
    unparsed_entries = [
        part
        for name, (cell, value) in values.items()
        for part in (F.lit(name), F.when(value.isNull(), cell))
    ]
    unparsed = F.map_filter(
        F.create_map(*unparsed_entries).cast("map<string,string>"),
        lambda _, cell: cell.isNotNull(),
    )
    typed_cols = [value.alias(name) for name, (_, value) in values.items()]
    return (
        raw_df.select(*typed_cols, unparsed.alias("unparsed"))
        if tolerance
        else raw_df.select(*typed_cols)
    )


def get_type_names(df: DataFrame) -> dict[str, str]:
    """Return each column's type name for reports, omitting ``_ntz`` since all timestamps here are timezone-naive."""
    return {name: data_type.removesuffix("_ntz") for name, data_type in df.dtypes}


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the source in line archive format. CSV files are identified by their full path."""
    if is_line_archive(source):
        return read_table(spark, source, CSV_LINE_SCHEMA)

    # Row IDs are only stable once materialized. Cumulative split sizes then convert them to line numbers.
    lines = materialize(
        spark.read.text(source).select(
            _source_path().alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("row").alias("last_row")
    )
    last_line = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = materialize_for_size_estimate(
        splits.select(
            "file_name", "split", (last_line - F.col("last_row")).alias("shift")
        )
    )
    return lookup_join(lines, offsets, ["file_name", "split"], "inner").select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line"
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number (``header_line``) and fields (``header``), or nulls for a blank file."""
    candidates = lines.select(
        "file_name",
        "line",
        F.when(~is_blank("line"), F.col("line_no")).alias("line_no"),
    )
    header_lines = candidates.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"), F.min_by("line", "line_no").alias("line")
    )
    return header_lines.select(
        "file_name", "header_line", split_csv_line("line").alias("header")
    )


def parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the ``cells`` and ``line_no`` of every record in the files listed in ``headers``."""
    header_lines = materialize_for_size_estimate(
        headers.select("file_name", "header_line")
    )
    non_blank_lines = repartition_small_input(lines.where(~is_blank("line")))
    data_lines = lookup_join(
        non_blank_lines, header_lines, ["file_name"], "inner"
    ).where(F.col("line_no") > F.col("header_line"))
    return data_lines.select(
        "file_name", "line_no", split_csv_line("line").alias("cells")
    )


def to_transactions(records: DataFrame) -> DataFrame:
    """Cast fields to the transaction schema by position, with the file's base name as the first column."""
    typed_cols = [
        strict_cast(get_csv_field("cells", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(TRANSACTION_SCHEMA.items())
    ]
    return records.select(
        F.substring_index("file_name", "/", -1).alias("file_name"), *typed_cols
    )


def matches_transaction_schema(cells_col: str = "cells") -> Column:
    """Check that a record has the transaction schema's field count and each field is empty or valid for its type."""
    is_valid = F.size(cells_col) == len(TRANSACTION_SCHEMA)
    for index, data_type in enumerate(TRANSACTION_SCHEMA.values()):
        if data_type != "string":
            cell = get_csv_field(cells_col, index)
            is_valid &= cell.isNull() | strict_cast(cell, data_type).isNotNull()
    return is_valid


def _read_headers_and_records(
    spark: SparkSession, source: str, dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    if is_line_archive(source, dialect):
        lines = read_lines(spark, source)
        headers = materialize_for_size_estimate(parse_headers(lines))
        return headers, parse_records(lines, headers)
    if dialect != DEFAULT_DIALECT:
        return _parse_and_materialize(spark, source, dialect)

    first_splits = spark.read.text(source).where(
        F.col("_metadata.file_block_start") == 0
    )
    numbered_lines = first_splits.select(
        _source_path().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    headers = materialize(parse_headers(numbered_lines))
    # Fields are mapped by position, but Spark logs a warning for each file whose header differs from these names.
    widest = (
        headers.groupBy("header")
        .count()
        .orderBy(F.desc(F.array_size("header")), F.desc("count"))
        .first()
    )
    names = widest.header if widest and widest.header else ["_c0"]
    if len(
        {
            name.lower()
            for name in names
            if name.isidentifier() and not name.startswith("_")
        }
    ) < len(names):
        names = [f"_c{index}" for index in range(len(names))]
    return headers, _read_records(spark.read, source, names)


def _parse_and_materialize(
    spark: SparkSession, source: str, dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    """Parse and materialize files in a non-default dialect, returning their headers and records.

    Only the CSV reader can locate these headers, so they are read as ordinary rows. Materializing the rows
    lets later passes run with any parallelism. The column count comes from the first file, and the source is
    reparsed with more columns only if another file has a wider header.
    """
    num_columns = max(1, len(spark.read.options(**dialect.options).csv(source).columns))
    while True:
        names = [f"_c{index}" for index in range(num_columns)]
        reader = spark.read.schema(_build_string_schema([*names, "_misfit"])).options(
            **dialect.options
        )
        raw_df = reader.csv(source, columnNameOfCorruptRecord="_misfit")
        is_blank_row = (
            F.col("_c0").isNotNull()
            & F.col("_misfit").isNotNull()
            & is_blank(F.concat_ws("", *names))
        )
        # A header can only be in a file's first split.
        line_no = F.when(
            F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
        ).alias("line_no")
        has_extra_fields = (
            F.col("_misfit").isNotNull() & F.col(names[-1]).isNotNull()
        ).alias("overflows")
        projection = (
            _source_path().alias("file_name"),
            line_no,
            F.array(*names).alias("cells"),
            has_extra_fields,
        )
        rows = materialize(raw_df.where(~is_blank_row).select(*projection))
        first_row = F.min_by(
            F.struct("line_no", "cells", "overflows"), "line_no"
        ).alias("first")
        header_rows = materialize(
            rows.groupBy("file_name").agg(first_row).select("file_name", "first.*")
        )
        if header_rows.where("overflows").isEmpty():
            break
        num_columns *= 2

    header_length = F.array_max(
        F.transform(
            "cells",
            lambda cell, index: F.when(cell.isNotNull(), index + 1).otherwise(0),
        )
    )
    with_header_line = lookup_join(
        rows,
        header_rows.select("file_name", F.col("line_no").alias("header_line")),
        ["file_name"],
        "inner",
    )
    records = with_header_line.where(
        ~F.col("line_no").eqNullSafe(F.col("header_line"))
    ).select("file_name", "cells")
    return (
        header_rows.select(
            "file_name", F.slice("cells", 1, header_length).alias("header")
        ),
        records,
    )


def _read_records(
    reader, source: str, names: Sequence[str], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    raw_df = (
        reader.schema(_build_string_schema(names))
        .options(**dialect.options)
        .csv(source, header=True)
    )
    return raw_df.select(
        _source_path().alias("file_name"), F.array(*names).alias("cells")
    )


def _build_string_schema(names: Sequence[str]) -> StructType:
    """Build an all-string schema, because the CSV reader's numeric parsing is too permissive."""
    return StructType([StructField(name, StringType()) for name in names])


def _source_path() -> Column:
    """Return the decoded input file path. Spark percent-encodes it but leaves plus signs unescaped."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def _infer_type_index(cell: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits the value, or null if it is missing."""
    value = _null_if_missing(cell)
    return (
        F.when(~is_full_match(value, DECIMAL_PATTERN), 2)
        .when(
            is_full_match(value, INTEGER_PATTERN)
            & value.try_cast("bigint").isNotNull(),
            0,
        )
        .when(value.isNotNull(), 1)
    )


def _null_if_missing(cell: Column) -> Column:
    return F.when(~cell.isin("", *NULL_MARKERS), cell)
