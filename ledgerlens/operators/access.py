"""Role-based authorization of access requests, and audit reports.

Requests are delivered at least once and duplicates are identical, so every function here counts
each request once. Roles and operations must match exactly; unknown or null values are denied.
These decisions are only data and do not enforce a security boundary around the Spark session.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import truncate_to_date
from ledgerlens.primitives.bursts import detect_bursts
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.ordered import get_latest_records, running_max
from ledgerlens.primitives.small import create_local_df
from ledgerlens.schema import ROLE_GRANT_SCHEMA

# The standard roles and the operations that each may perform.
STANDARD_GRANTS = {
    "admin": ("read", "write", "decrypt", "export"),
    "analyst": ("read", "decrypt", "export"),
    "viewer": ("read",),
}

DAILY_COUNT_COLUMNS = ("requests", "denied", "decrypts", "exports")


def grants_table(
    spark: SparkSession, grants: Mapping[str, Sequence[str]] = STANDARD_GRANTS
) -> DataFrame:
    return create_local_df(
        spark,
        [(role, list(permissions)) for role, permissions in grants.items()],
        ROLE_GRANT_SCHEMA,
    )


def merge_grants(*tables: DataFrame) -> DataFrame:
    """Merge grant tables into one row per role, with the union of its permissions."""
    by_role = reduce(DataFrame.unionByName, tables).groupBy("role_name")
    return by_role.agg(
        F.array_distinct(F.flatten(F.collect_list("permissions"))).alias("permissions")
    )


def check_permission(grants: DataFrame, role_name: str | None, operation: str) -> str:
    """Return the :func:`authorize` verdict for a single request."""
    matches = (
        grants.where(F.col("role_name") == role_name)
        .select(F.array_contains("permissions", operation))
        .collect()
    )
    return (
        "granted"
        if any(row[0] for row in matches)
        else "not_permitted" if matches else "unknown_role"
    )


def authorize(
    requests: DataFrame, grants: DataFrame, keep: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return one row per request with its ID, the ``keep`` columns, role, operation, ``allowed`` and ``verdict``.

    The verdict is ``granted``, ``unknown_role`` or ``not_permitted``.
    """
    columns = ["request_id", *keep, "role_name", "operation"]
    roles_df = grants.select(
        "role_name", "permissions", F.lit(True).alias("known_role")
    )
    verdict = (
        F.when(_is_permitted(), "granted")
        .when(F.col("known_role"), "not_permitted")
        .otherwise("unknown_role")
    )
    joined_df = lookup_join(requests.select(*columns), roles_df, ["role_name"])
    return joined_df.select(
        *columns, _is_permitted().alias("allowed"), verdict.alias("verdict")
    ).distinct()


def build_decision_log(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Return authorization decisions in the audit log schema, which excludes the free-text reason."""
    decisions_df = authorize(
        requests, grants, keep=("requested_at", "user_id", "record_id")
    )
    return decisions_df.withColumn("request_date", truncate_to_date("requested_at"))


def audit_summary(decision_log: DataFrame) -> DataFrame:
    """Count requests and distinct users per day, role, operation and decision."""
    return decision_log.groupBy(
        "request_date", "role_name", "operation", "allowed"
    ).agg(F.count("*").alias("requests"), F.count_distinct("user_id").alias("users"))


def daily_access_counts(decision_log: DataFrame) -> DataFrame:
    """Count requests, denials, and granted decryptions and exports per user and day."""
    return decision_log.groupBy("user_id", "request_date").agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("allowed")).alias("denied"),
        _count_granted("decrypt").alias("decrypts"),
        _count_granted("export").alias("exports"),
    )


def authorize_point_in_time(
    requests: DataFrame, assignments: DataFrame, grants: DataFrame
) -> DataFrame:
    """Authorize each request against the user's assigned role at request time, rather than the presented role.

    The as-of join unions assignments and requests into one timeline per user and forward-fills the
    latest assignment. This avoids joining each request to all of its user's assignments.
    """
    request_events = requests.select(
        "request_id", "user_id", "requested_at", "role_name", "operation"
    ).distinct()
    request_events = request_events.withColumnsRenamed(
        {"requested_at": "at", "role_name": "presented_role"}
    )
    assignment = F.struct("valid_from", "assignment_id", "role_name").alias(
        "assignment"
    )
    role_events = assignments.select(
        "user_id", F.col("valid_from").alias("at"), assignment
    )
    # Assignments have a null request_id, so they sort before requests with the same timestamp.
    order_by = ["at", "request_id", F.col("assignment.assignment_id")]
    timeline_df = running_max(
        request_events.unionByName(role_events, allowMissingColumns=True),
        ["user_id"],
        order_by,
        "assignment",
    )
    as_of_df = timeline_df.where(F.col("request_id").isNotNull()).withColumn(
        "role_name", F.col("assignment_so_far.role_name")
    )
    return lookup_join(as_of_df, grants, ["role_name"]).select(
        "request_id",
        "user_id",
        "presented_role",
        F.col("role_name").alias("held_role"),
        F.coalesce(F.col("presented_role") == F.col("role_name"), F.lit(False)).alias(
            "role_matches"
        ),
        _is_permitted().alias("allowed"),
    )


def denial_bursts(
    requests: DataFrame, grants: DataFrame, gap_seconds: int = 600, min_denied: int = 5
) -> DataFrame:
    """Detect bursts of denied requests per user, which can indicate permission probing."""
    denied_df = authorize(
        requests, grants, keep=("requested_at", "user_id", "record_id")
    ).where(~F.col("allowed"))
    bursts_df = detect_bursts(
        denied_df, "user_id", "requested_at", "record_id", gap_seconds, min_denied
    )
    return bursts_df.withColumnsRenamed({"events": "denied", "items": "records"})


def permission_usage(
    requests: DataFrame, assignments: DataFrame, grants: DataFrame
) -> DataFrame:
    """Count each user's uses of each permission in their current role. Unused ones are candidates for revocation."""
    current_roles_df = get_latest_records(
        assignments, ["user_id"], ["valid_from", "assignment_id"]
    ).select("user_id", "role_name")
    permissions_df = lookup_join(
        current_roles_df, grants, ["role_name"], "inner"
    ).select(
        "user_id",
        "role_name",
        F.explode(F.array_distinct(F.array_compact("permissions"))).alias("operation"),
    )
    join_keys = ["user_id", "role_name", "operation"]
    usage_df = requests.groupBy(*join_keys).agg(
        F.count_distinct("request_id").alias("uses"),
        F.max("requested_at").alias("last_used_at"),
    )
    return permissions_df.join(usage_df, join_keys, "left").select(
        "user_id",
        F.col("operation").alias("permission"),
        "role_name",
        F.coalesce("uses", F.lit(0)).alias("uses"),
        "last_used_at",
    )


def customer_access(
    requests: DataFrame, grants: DataFrame, archive: DataFrame
) -> DataFrame:
    """Count reads, decryptions and exports of each customer's archived records, and the users granted access."""
    record_requests_df = requests.where(F.col("record_id").isNotNull())
    owners_df = archive.select("record_id", "customer_id").where(
        F.col("customer_id").isNotNull()
    )
    # Deduplicate after the join, so that the join reads the requests as stored.
    joined_df = lookup_join(
        record_requests_df.drop("reason"), owners_df, ["record_id"], "inner"
    )
    allowed = F.col("allowed")
    return (
        authorize(joined_df, grants, keep=("requested_at", "user_id", "customer_id"))
        .groupBy("customer_id")
        .agg(
            _count_granted("read").alias("reads"),
            _count_granted("decrypt").alias("decrypts"),
            _count_granted("export").alias("exports"),
            F.count_if(~allowed).alias("denied"),
            F.count_distinct(F.when(allowed, F.col("user_id"))).alias("users"),
            F.max(F.when(allowed, F.col("requested_at"))).alias("last_allowed_at"),
        )
    )


def _is_permitted() -> Column:
    return F.coalesce(F.array_contains("permissions", F.col("operation")), F.lit(False))


def _count_granted(operation: str) -> Column:
    return F.count_if(F.col("allowed") & (F.col("operation") == operation))
