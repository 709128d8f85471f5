"""Ingest CSV files into typed tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.trail import AuditTrail, Progress
from ledgerlens.primitives.counts import write_with_counts
from ledgerlens.primitives.joins import materialize_for_size_estimate
from ledgerlens.primitives.storage import materialize
from ledgerlens.schema import TRANSACTION_SCHEMA
from ledgerlens.sources import csv
from ledgerlens.sources.tables import publish

log = logging.getLogger(__name__)


def ingest_csv(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Overwrite the table with all source records and return it. Malformed values become null."""
    return _store(csv.read_transactions(spark, source), table_path, Progress())


def ingest_job(
    spark: SparkSession,
    source: str,
    table_path: str,
    trail: AuditTrail,
    dialect: csv.Dialect = csv.DEFAULT_DIALECT,
) -> DataFrame:
    """Like :func:`ingest_csv`, but require write permission and record the run in the audit trail."""
    with trail.run("land") as progress:
        return _store(
            csv.read_transactions(spark, source, dialect), table_path, progress
        )


def load_inferred(
    spark: SparkSession,
    source: str,
    table_path: str,
    trail: AuditTrail,
    dialect: csv.Dialect = csv.DEFAULT_DIALECT,
) -> DataFrame:
    """Overwrite the table from CSV files using an inferred schema, and return it.

    Each column gets the first of bigint, double, date, timestamp and string that fits all its values across all files.
    The row count and inferred types are recorded in the audit trail.
    """
    with trail.run("load") as progress:
        table = _store(
            csv.read_inferred(spark, source, 0, dialect, dates=True),
            table_path,
            progress,
        )
        progress.detail = ", ".join(
            f"{name} {type_name}"
            for name, type_name in csv.get_type_names(table).items()
        )
    return table


def load_strict(
    spark: SparkSession, source: str, table_path: str, rejections_path: str
) -> DataFrame:
    """Load only files that fully match the schema, and record a rejection reason for the rest.

    Mapping columns by position would silently load reordered columns into the wrong fields, so each
    file is accepted or rejected as a whole. Returns the validation result for every file.
    """
    lines = csv.read_lines(spark, source)
    headers = materialize_for_size_estimate(csv.parse_headers(lines))
    is_malformed = ~csv.matches_transaction_schema()
    file_stats = (
        csv.parse_records(lines, headers)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_malformed).alias("malformed"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_malformed_line"),
        )
    )
    validation_df = materialize(
        headers.join(file_stats, "file_name", "left")
        .fillna(0, ["records", "malformed"])
        .withColumn(
            "header_ok", F.col("header").eqNullSafe(F.lit(list(TRANSACTION_SCHEMA)))
        )
        .withColumn("accepted", F.col("header_ok") & (F.col("malformed") == 0))
        .drop("header")
    )

    publish(
        csv.to_transactions(csv.parse_records(lines, validation_df.where("accepted"))),
        table_path,
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.col("header_line").isNull(), "no header").when(
            ~F.col("header_ok"), "unexpected header"
        ),
        F.when(
            F.col("malformed") > 0,
            F.format_string(
                "%d malformed records, the first on line %d",
                "malformed",
                "first_malformed_line",
            ),
        ),
    )
    publish(
        validation_df.where(~F.col("accepted")).select(
            "file_name", reason.alias("reason")
        ),
        rejections_path,
    )
    return validation_df.select(
        "file_name",
        "header_ok",
        "records",
        "malformed",
        "first_malformed_line",
        "accepted",
    )


def _store(records: DataFrame, table_path: str, progress: Progress) -> DataFrame:
    table, counts = write_with_counts(records, partial(publish, path=table_path))
    progress.rows_read = progress.rows_done = progress.rows_stored = counts["rows"]
    log.info("landed %d records in %s", counts["rows"], table_path)
    return table
