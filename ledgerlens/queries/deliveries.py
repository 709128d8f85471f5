"""Queries that ingest and monitor the delivered CSV files, stored as one row per line in ``export_lines``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import landing, monitoring
from ledgerlens.primitives.storage import join, scratch_path
from ledgerlens.sources import csv
from ledgerlens.sources.tables import load, table_path


def csv_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered records into the typed transaction table."""
    return landing.ingest_csv(
        spark, table_path(data_dir, "export_lines"), scratch_path(spark, "landed")
    )


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files that match the schema, reject the rest, and return a per-file report."""
    output_dir = scratch_path(spark, "strict")
    source_path = table_path(data_dir, "export_lines")
    return landing.load_strict(
        spark,
        source_path,
        join(output_dir, "transactions"),
        join(output_dir, "rejections"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and data types of each file."""
    return csv.infer_schemas(spark, table_path(data_dir, "export_lines"))


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records into one DataFrame, using a schema inferred from the files."""
    return csv.read_inferred(spark, table_path(data_dir, "export_lines"))


def security_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON report of data quality results, fraud totals and role permissions, and return it as a row."""
    report_path = join(scratch_path(spark, "monitoring"), "report.json")
    return monitoring.monitor_csv(
        spark,
        table_path(data_dir, "export_lines"),
        report_path,
        load(spark, data_dir, "role_grants"),
    )
