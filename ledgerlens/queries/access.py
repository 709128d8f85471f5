"""Queries that authorize, serve, audit and review staff requests for archived records."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import access
from ledgerlens.plans import auditing
from ledgerlens.primitives.storage import scratch_path
from ledgerlens.queries.protection import sample_archive_keys
from ledgerlens.sources.tables import load, table_path


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each request as allowed or denied, with the reason."""
    return access.authorize(
        load(spark, data_dir, "access_requests"), load(spark, data_dir, "role_grants")
    )


def access_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each authorization decision to the audit log, and summarise the log by day, role and operation."""
    requests = load(spark, data_dir, "access_requests")
    grants = load(spark, data_dir, "role_grants")
    return auditing.audit_requests(requests, grants, scratch_path(spark, "audit-log"))


def role_scoped_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve read and decrypt requests, returning plaintext only to roles with decrypt permission."""
    requests = load(spark, data_dir, "access_requests")
    grants = load(spark, data_dir, "role_grants")
    archive = load(spark, data_dir, "encrypted_archive")
    return auditing.serve_reads(
        requests,
        grants,
        archive,
        sample_archive_keys(),
        scratch_path(spark, "read-log"),
    )


def role_scoped_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve staff and external export requests, returning plaintext only to roles that also have decrypt permission."""
    grants = access.merge_grants(
        load(spark, data_dir, "role_grants"), load(spark, data_dir, "external_grants")
    )
    input_paths = table_path(data_dir, "access_requests"), table_path(
        data_dir, "encrypted_archive"
    )
    output_paths = scratch_path(spark, "export"), scratch_path(spark, "export-log")
    return auditing.serve_exports(
        spark, *input_paths, grants, sample_archive_keys(), *output_paths
    )


def role_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request against the user's role at request time to detect stale or false role claims."""
    requests = load(spark, data_dir, "access_requests")
    grants = load(spark, data_dir, "role_grants")
    return access.authorize_point_in_time(
        requests, load(spark, data_dir, "role_assignments"), grants
    )


def denied_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of five or more denied requests per user, with at most ten minutes between consecutive denials."""
    return access.denial_bursts(
        load(spark, data_dir, "access_requests"), load(spark, data_dir, "role_grants")
    )


def permission_usage_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each user has used each of their permissions, for a least-privilege review."""
    requests = load(spark, data_dir, "access_requests")
    grants = load(spark, data_dir, "role_grants")
    return access.permission_usage(
        requests, load(spark, data_dir, "role_assignments"), grants
    )


def customer_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads, decrypts and exports of each customer's archived data, and the distinct staff who made them."""
    requests = load(spark, data_dir, "access_requests")
    grants = load(spark, data_dir, "role_grants")
    return access.customer_access(
        requests, grants, load(spark, data_dir, "encrypted_archive")
    )
