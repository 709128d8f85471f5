"""Authorize access requests, serve them from the archive, and log each outcome exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import access
from ledgerlens.operators.protection import Keys, Scheme, decrypt_columns
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.layout import repartition_small_input
from ledgerlens.primitives.storage import join, materialize, short_lived_intermediates
from ledgerlens.schema import (
    ACCESS_REQUEST_SCHEMA,
    ARCHIVED_RECORD_SCHEMA,
    ENCRYPTED_COLUMN_NAMES,
    ENCRYPTED_CELL_TYPE,
    SENSITIVE_COLUMNS,
)
from ledgerlens.sources.stored import StoredTable
from ledgerlens.sources.tables import read_validated_table

DECISION_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "user_id": "bigint",
    "role_name": "string",
    "operation": "string",
    "record_id": "bigint",
    "allowed": "boolean",
    "verdict": "string",
    "request_date": "date",
}

_METADATA_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "channel",
    "is_fraud",
)
_BASE_EXPORT_SCHEMA = {
    "request_id": "bigint",
    **{name: ARCHIVED_RECORD_SCHEMA[name] for name in _METADATA_COLUMNS},
}
PLAINTEXT_EXPORT_SCHEMA = {**_BASE_EXPORT_SCHEMA, **SENSITIVE_COLUMNS}
ENCRYPTED_EXPORT_SCHEMA = {
    **_BASE_EXPORT_SCHEMA,
    "key_version": "int",
    **dict.fromkeys(ENCRYPTED_COLUMN_NAMES.values(), ENCRYPTED_CELL_TYPE),
}


def decision_log(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, DECISION_SCHEMA, day="request_date")


def archive_access_log(spark: SparkSession, path: str) -> StoredTable:
    """Return the log of archive reads or exports. It stores decisions and their ``outcome``, never decrypted values."""
    return StoredTable(
        spark, path, {"outcome": "string", **DECISION_SCHEMA}, day="request_date"
    )


def audit_requests(requests: DataFrame, grants: DataFrame, log_path: str) -> DataFrame:
    """Append a decision for each request not yet logged, including denials, and summarise the full log."""
    log_table = decision_log(requests.sparkSession, log_path)
    log_table.append_new(access.build_decision_log(requests, grants), "request_id")
    return access.audit_summary(log_table.read())


def serve_reads(
    requests: DataFrame,
    grants: DataFrame,
    archive: DataFrame,
    keys: Keys,
    log_path: str,
) -> DataFrame:
    """Serve read and decrypt requests. Only authorized decrypt requests return plaintext.

    Denied requests are never matched against the archive, so they do not reveal whether a record
    exists. Outcomes are logged before any response can be read. Responses are stored encrypted and
    decrypted lazily when the caller reads the result.
    """
    decisions = access.build_decision_log(
        requests.where(F.col("operation").isin("read", "decrypt")), grants
    )
    records = archive.select(
        F.col("record_id").alias("granted_record"),
        F.lit(True).alias("found"),
        "transaction_id",
        "customer_id",
        "key_version",
        *SENSITIVE_COLUMNS,
    )
    keyed_decisions = decisions.withColumn(
        "granted_record", F.when(F.col("allowed"), F.col("record_id"))
    )
    outcome = (
        F.when(~F.col("allowed"), "denied")
        .when(F.col("found"), "served")
        .otherwise("not_found")
    )
    masked_columns = {
        name: F.when(F.col("operation") == "decrypt", F.col(name))
        for name in SENSITIVE_COLUMNS
    }
    responses = materialize(
        lookup_join(keyed_decisions, records, ["granted_record"]).withColumns(
            {"outcome": outcome, **masked_columns}
        )
    )

    log_table = archive_access_log(requests.sparkSession, log_path)
    log_table.append_new(responses.select(*log_table.columns), "request_id")
    output_columns = (
        "request_id",
        "outcome",
        "transaction_id",
        "customer_id",
        *SENSITIVE_COLUMNS,
    )
    encrypted_df = repartition_small_input(
        responses.select(*output_columns, "record_id", "key_version")
    )
    return decrypt_columns(
        encrypted_df, keys, SENSITIVE_COLUMNS, *Scheme.of(archive)
    ).select(*output_columns)


def serve_exports(
    spark: SparkSession,
    requests_path: str,
    archive_path: str,
    grants: DataFrame,
    keys: Keys,
    export_dir: str,
    log_path: str,
) -> DataFrame:
    """Serve export requests and return every logged request with its ``outcome`` and exported data.

    Records are written to ``<export_dir>/clear`` for roles with decrypt permission, and otherwise to
    ``<export_dir>/encrypted`` without decryption. The log is the source of truth: requests are logged before
    they are served, and a rerun serves exactly those that are logged but not yet exported. Values are
    decrypted only while writing the plaintext export.
    """
    requests = read_validated_table(spark, requests_path, ACCESS_REQUEST_SCHEMA).where(
        F.col("operation") == "export"
    )
    archive = read_validated_table(spark, archive_path, ARCHIVED_RECORD_SCHEMA)
    records = archive.select(*ARCHIVED_RECORD_SCHEMA)
    scheme = Scheme.of(archive)
    log_table = archive_access_log(spark, log_path)
    plaintext_table = StoredTable(
        spark, join(export_dir, "clear"), PLAINTEXT_EXPORT_SCHEMA
    )
    encrypted_table = StoredTable(
        spark, join(export_dir, "encrypted"), ENCRYPTED_EXPORT_SCHEMA
    )

    def export_records(
        table: StoredTable, outcome: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        logged_requests = (
            log_table.read()
            .where(F.col("outcome") == outcome)
            .select("request_id", "record_id")
        )

        def build_pending_exports(last_commit: int) -> DataFrame:
            pending_df = materialize(
                logged_requests.join(
                    table.read(last_commit).select("request_id"), "request_id", "anti"
                )
            )
            return transform(
                lookup_join(
                    pending_df,
                    records.limit(0) if pending_df.isEmpty() else records,
                    ["record_id"],
                    "inner",
                )
            )

        table.append(build_pending_exports)
        return table.read().withColumn("outcome", F.lit(outcome))

    with short_lived_intermediates(spark):
        grants = materialize(grants)
        decisions = lookup_join(
            materialize(access.build_decision_log(requests, grants)),
            grants,
            ["role_name"],
        )
        joined_df = lookup_join(
            decisions,
            records.select("record_id", F.lit(True).alias("found")),
            ["record_id"],
        )
        outcome = F.when(~F.col("allowed"), "denied").when(
            F.col("found").isNull(), "not_found"
        )
        outcome = outcome.when(
            F.array_contains("permissions", "decrypt"), "clear"
        ).otherwise("encrypted")
        log_table.append_new(
            joined_df.withColumn("outcome", outcome).select(*log_table.columns),
            "request_id",
        )
        plaintext_df = export_records(
            plaintext_table,
            "clear",
            lambda df: decrypt_columns(df, keys, SENSITIVE_COLUMNS, *scheme),
        )
        encrypted_df = export_records(
            encrypted_table,
            "encrypted",
            lambda df: df.withColumnsRenamed(ENCRYPTED_COLUMN_NAMES),
        )

    rejected_df = (
        log_table.read()
        .where(F.col("outcome").isin("denied", "not_found"))
        .select("request_id", "outcome")
    )
    return rejected_df.unionByName(plaintext_df, allowMissingColumns=True).unionByName(
        encrypted_df, allowMissingColumns=True
    )
