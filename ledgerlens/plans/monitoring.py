"""Data quality monitoring and fraud reporting."""

import json
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.values import strict_cast, sum_or_zero
from ledgerlens.operators import quality, rates
from ledgerlens.operators.access import grants_table
from ledgerlens.primitives import storage
from ledgerlens.primitives.small import create_local_df
from ledgerlens.session import run_in_parallel
from ledgerlens.sources import csv
from ledgerlens.sources.tables import publish

log = logging.getLogger(__name__)

# Rules for the monitoring report, using the rule IDs its consumers expect.
MONITORED_RULES = (
    quality.NotNull("R001_amount_not_null", "transaction_amount"),
    quality.Unique("R002_txn_id_unique", "transaction_id"),
    quality.InRange(
        "R003_amount_range",
        "transaction_amount",
        -quality.AMOUNT_LIMIT,
        quality.AMOUNT_LIMIT,
    ),
)

MONITORING_REPORT_SCHEMA = {
    "timestamp": "string",
    "quality_checks": "array<struct<rule_id:string,passed:boolean,failed:bigint>>",
    "total": "bigint",
    "fraud": "bigint",
    "normal": "bigint",
    "fraud_rate_pct": "double",
    "user_roles": "array<struct<role_name:string,permissions:array<string>>>",
}


def monitor_csv(
    spark: SparkSession,
    source: str,
    report_path: str,
    grants: DataFrame | None = None,
    dialect: csv.Dialect = csv.DEFAULT_DIALECT,
) -> DataFrame:
    """Run :func:`monitor` on CSV files with no declared schema, resolving columns from each file's header."""
    raw_df = csv.read_by_name(
        spark, source, ["transaction_id", "transaction_amount", "is_fraud"], dialect
    )
    records = raw_df.withColumns(
        {
            name: strict_cast(name, "double")
            for name in ("transaction_amount", "is_fraud")
        }
    )
    return monitor(records, report_path, grants)


def monitor(
    records: DataFrame,
    report_path: str,
    grants: DataFrame | None = None,
    rules: Sequence[quality.Rule] = MONITORED_RULES,
) -> DataFrame:
    """Overwrite the JSON report with quality check results, fraud statistics and role permissions.

    Checks and statistics are computed in a single scan. Returns the report as a single-row DataFrame.
    Lists the standard roles if ``grants`` is omitted.
    """
    spark = records.sparkSession
    summary_df = records.agg(
        quality.verdicts(records, rules).alias("verdicts"),
        F.count("*").alias("total"),
        sum_or_zero("is_fraud").try_cast("bigint").alias("fraud"),
        (F.avg("is_fraud") * 100).alias("fraud_rate_pct"),
    )
    grants = grants_table(spark) if grants is None else grants
    summary, roles = run_in_parallel(spark, [summary_df.first, grants.collect])

    checks = [
        {"rule_id": v.rule_id, "passed": v.passed, "failed": v.failed}
        for v in summary.verdicts
    ]
    for check in checks:
        log.info(
            "%s %s (%d failed)",
            check["rule_id"],
            "passed" if check["passed"] else "FAILED",
            check["failed"],
        )
    log.info(
        "%d of %d quality rules passed",
        sum(check["passed"] for check in checks),
        len(checks),
    )

    stats = {
        "total": summary.total,
        "fraud": summary.fraud,
        "normal": None if summary.fraud is None else summary.total - summary.fraud,
        "fraud_rate_pct": summary.fraud_rate_pct,
    }
    roles.sort(key=lambda role: role.role_name)
    report = {
        "timestamp": datetime.now().isoformat(),
        "quality_checks": checks,
        "fraud_stats": stats,
        "user_roles": {role.role_name: role.permissions for role in roles},
    }
    storage.write_text(
        spark, report_path, json.dumps(report, indent=2, ensure_ascii=False) + "\n"
    )
    return create_local_df(
        spark,
        [{**report, **stats, "user_roles": [role.asDict() for role in roles]}],
        MONITORING_REPORT_SCHEMA,
    )


def publish_analysis(transactions: DataFrame, report_path: str) -> DataFrame:
    """Overwrite the stored fraud analysis (overall, by channel, by time of day) and return it."""
    return publish(rates.analysis_report(transactions), report_path)


def quarantine(
    transactions: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Split all rows between the clean and quarantine tables, overwriting both, and return the quarantined rows."""
    spark = transactions.sparkSession
    with storage.short_lived_intermediates(spark):
        flagged_df = quality.flag_rows(transactions)
        # Materialize so the rules are evaluated once. The _is_clean flag lets each write skip the other table's rows.
        flagged_df = storage.materialize(
            flagged_df.withColumn("_is_clean", F.size("failed_rules") == 0),
            by="_is_clean",
        )
        valid_df, invalid_df = (
            flagged_df.where(F.col("_is_clean") == is_clean).drop("_is_clean")
            for is_clean in (True, False)
        )
        write_tasks = [
            lambda: publish(valid_df.drop("failed_rules"), clean_path),
            lambda: publish(invalid_df, quarantine_path),
        ]
        return run_in_parallel(spark, write_tasks)[1]
