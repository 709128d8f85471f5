"""Tests that table maintenance jobs are idempotent and give the same result for any batch order."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import quality
from ledgerlens.plans import auditing, monitoring, upkeep
from ledgerlens.primitives.small import create_local_df
from ledgerlens.queries import access_sql, analytics_sql
from ledgerlens.schema import TRANSACTION_SCHEMA
from ledgerlens.sources.tables import load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    run_sql,
)


@pytest.fixture
def history(spark, rough_dir):
    return load(spark, rough_dir, "bank_transactions")


@pytest.fixture
def feed(spark, rough_dir):
    return load(spark, rough_dir, "transaction_feed")


def split_into_overlapping_batches(df, key):
    return [
        df.where(F.pmod(key, 4).isin(*buckets)) for buckets in ([3], [0, 1], [1, 2])
    ]


def test_incremental_merge_matches_full_merge(
    spark, history, feed, rough_dir, tmp_path
):
    for batch_index, batch_df in enumerate(
        split_into_overlapping_batches(feed, "delivery_id")
    ):
        merged_df = upkeep.merge_feed(
            history, batch_df, str(tmp_path), rewrite=batch_index == 1
        )
    assert_matches_sql(
        merged_df.select(*TRANSACTION_SCHEMA, "delivery_id"),
        analytics_sql.MERGED_TRANSACTIONS,
        rough_dir,
    )

    quarantined_df = upkeep.TransactionStore(history, str(tmp_path)).unidentified.read()
    assert_same_rows(
        collect_rows(quarantined_df), collect_rows(feed.where("transaction_id IS NULL"))
    )


def test_repeated_merge_writes_no_files(history, feed, tmp_path):
    upkeep.merge_feed(history, feed, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    upkeep.merge_feed(history, feed, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_merge_preserves_previous_snapshot(
    history, feed, rough_dir, tmp_path
):
    first_batch, *_ = split_into_overlapping_batches(feed, "delivery_id")
    previous_rows = collect_rows(upkeep.merge_feed(history, first_batch, str(tmp_path)))
    upkeep.merge_feed(history, feed, str(tmp_path))
    for marker in (tmp_path / "transactions").rglob("commit=1/_SUCCESS"):
        marker.unlink()
    assert_same_rows(
        collect_rows(upkeep.TransactionStore(history, str(tmp_path)).read()),
        previous_rows,
    )

    merged_df = upkeep.merge_feed(history, feed, str(tmp_path))
    assert_matches_sql(
        merged_df.select(*TRANSACTION_SCHEMA, "delivery_id"),
        analytics_sql.MERGED_TRANSACTIONS,
        rough_dir,
    )


def test_incremental_channel_rates_match_full_recomputation(
    history, feed, rough_dir, tmp_path
):
    store_path = str(tmp_path / "store")
    rates_path = str(tmp_path / "rates")
    first_batch, second_batch, third_batch = split_into_overlapping_batches(
        feed, "delivery_id"
    )
    upkeep.update_channel_rates(history, first_batch, store_path, rates_path)
    # Simulate a run that merged its batch but failed before updating the rates.
    upkeep.merge_feed(history, second_batch, store_path)
    rates_df = upkeep.update_channel_rates(history, third_batch, store_path, rates_path)
    assert_matches_sql(rates_df, analytics_sql.CURRENT_CHANNEL_RATES, rough_dir)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        collect_rows(
            upkeep.update_channel_rates(history, feed, store_path, rates_path)
        ),
        collect_rows(rates_df),
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_audit_log_records_each_request_exactly_once(spark, rough_dir, tmp_path):
    requests_df = load(spark, rough_dir, "access_requests")
    grants_df = load(spark, rough_dir, "role_grants")
    for batch_df in [
        *split_into_overlapping_batches(requests_df, "request_id"),
        requests_df,
    ]:
        summary_df = auditing.audit_requests(batch_df, grants_df, str(tmp_path))
    assert_matches_sql(summary_df, access_sql.AUDIT_SUMMARY, rough_dir)

    columns, expected = run_sql(access_sql.AUTHORIZED_REQUESTS, rough_dir)
    audit_log_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(collect_rows(audit_log_df.select(*columns)), expected)
    assert all(
        Path(file).parent.name.startswith("request_date=")
        for file in audit_log_df.inputFiles()
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, history, tmp_path):
    valid_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "invalid")
    monitoring.quarantine(history.limit(50), valid_path, quarantine_path)
    quarantined_df = monitoring.quarantine(history, valid_path, quarantine_path)
    valid_df = spark.read.parquet(valid_path)
    assert_same_rows(
        collect_rows(valid_df) + collect_rows(quarantined_df.drop("failed_rules")),
        collect_rows(history),
    )
    assert valid_df.count() > 0
    assert all(rule_result.passed for rule_result in quality.check(valid_df).collect())


def test_missing_value_fails_range_rule_without_counting_as_out_of_range(spark):
    amounts_df = create_local_df(
        spark,
        [(1.0,), (None,), (float("nan"),), (1e7,), (-1e7,)],
        {"transaction_amount": "double"},
    )
    not_null_rule, _, range_rule, *_ = quality.STANDARD_RULES
    report_df = quality.check(amounts_df, [not_null_rule, range_rule]).select(
        "rule_id", "failed", "missing", "passed"
    )
    assert_same_rows(
        collect_rows(report_df), [("R001", 2, 2, False), ("R003", 0, 2, False)]
    )


def test_small_merge_writes_only_upserted_rows(spark, sample_dir, tmp_path):
    feed = load(spark, sample_dir, "transaction_feed").where("delivery_id % 50 = 0")
    upkeep.merge_feed(load(spark, sample_dir, "bank_transactions"), feed, str(tmp_path))
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )
        <= feed.count()
    )
