"""Only authorized roles can write, and every attempt produces exactly one audit log entry."""

import inspect
import json
from functools import partial

import pytest
from ledgerlens.ml.models import boosted_trees
from ledgerlens.plans import auditing, modelling
from ledgerlens.primitives import storage
from ledgerlens.queries import analytics_sql, deliveries_sql, models
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.tables import load
from tests.support import assert_same_rows, collect_rows, run_sql

DENIAL_REASONS = {
    "analyst": "not_permitted",
    "viewer": "not_permitted",
    "Admin": "unknown_role",
    None: "unknown_role",
}
EXPECTED_OUTPUT_SQL = {
    "land": deliveries_sql.TYPED_RECORDS,
    "merge": analytics_sql.MERGED_TRANSACTIONS,
    "encrypt": "FROM bank_transactions",
    "rotate": "FROM encrypted_archive",
    "train": "FROM bank_transactions WHERE is_fraud IN (0, 1)",
    "score": "FROM transaction_feed",
}


def test_only_authorized_role_writes_among_concurrent_callers(
    spark, rough_dir, monkeypatch
):
    monkeypatch.setattr(modelling, "boosted_trees", lambda: boosted_trees(2, 3))
    denied = [
        (job, role, reason, "denied", False, None)
        for job in EXPECTED_OUTPUT_SQL
        for role, reason in DENIAL_REASONS.items()
    ]
    row_counts = {
        job: len(run_sql(statement, rough_dir)[1])
        for job, statement in EXPECTED_OUTPUT_SQL.items()
    }
    granted = [
        (job, "admin", "granted", "succeeded", True, row_count)
        for job, row_count in row_counts.items()
    ]
    assert_same_rows(
        collect_rows(models.write_permission_job(spark, rough_dir)), denied + granted
    )


def test_losing_commit_race_preserves_staging_folder(spark, tmp_path, monkeypatch):
    staging_dir = f"{tmp_path}/_staged"
    target_dir = f"{tmp_path}/0"
    original_exists = storage.exists

    def exists_with_concurrent_write(session, path: str) -> bool:
        existed = original_exists(session, path)
        storage.write_text(session, f"{target_dir}/theirs", "")
        return existed

    storage.write_text(spark, f"{staging_dir}/ours", "")
    monkeypatch.setattr(storage, "exists", exists_with_concurrent_write)
    assert not storage.try_commit_folder(spark, staging_dir, target_dir)
    assert [
        storage.list_names(spark, folder) for folder in (staging_dir, target_dir)
    ] == [["ours"], ["theirs"]]


def test_overlapping_audits_log_every_request_once(spark, rough_dir, tmp_path):
    requests, grants = (
        load(spark, rough_dir, name) for name in ("access_requests", "role_grants")
    )
    # Each job gets two thirds of the requests, so every request is submitted twice.
    batches = [
        requests.where(f"pmod(request_id, 3) != {remainder}") for remainder in range(3)
    ]
    run_in_parallel(
        spark,
        [
            partial(auditing.audit_requests, batch, grants, str(tmp_path))
            for batch in batches
        ],
    )
    logged_df = auditing.decision_log(spark, str(tmp_path)).read().select("request_id")
    assert sorted(collect_rows(logged_df)) == sorted(
        set(collect_rows(requests.select("request_id")))
    )
