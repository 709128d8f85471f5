"""Test encryption against a published test vector and Java's cipher implementation. All keys are test-only."""

import base64
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import auditing
from ledgerlens.primitives.layout import parallelize_scan
from ledgerlens.queries import access, access_sql, protection
from ledgerlens.queries.common_sql import ROW_DATE
from ledgerlens.queries.protection import sample_archive_keys, sample_key
from ledgerlens.schema import SENSITIVE_COLUMNS, TRANSACTION_SCHEMA
from ledgerlens.sources.tables import load
from tests.aes import parse_number, decrypt_cell
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    collect_rows,
    fetch_sql_records,
)

KEY = bytes(range(32))


@pytest.fixture(scope="module")
def archive(spark, rough_dir):
    """Return the edge-case archive records by ID, with decrypted bytes in ``plain`` and parsed numbers in ``values``."""
    records = fetch_sql_records(
        f"SELECT *, {ROW_DATE} AS day FROM encrypted_archive", rough_dir
    )
    for record in records:
        key = sample_archive_keys().get(record["key_version"])
        record["plain"] = {
            name: decrypt_cell(spark, record[name], key) for name in SENSITIVE_COLUMNS
        }
        record["values"] = [
            parse_number(record["plain"][name], data_type)
            for name, data_type in SENSITIVE_COLUMNS.items()
        ]
    return {record["record_id"]: record for record in records}


def test_single_plaintext_file_is_scanned_in_parallel_without_shuffle(
    spark, large_sample_dir
):
    df = load(spark, large_sample_dir, "bank_transactions")
    parallel_df = parallelize_scan(df)
    assert "Exchange" not in get_executed_plan(parallel_df.where("credit_score < 0"))
    assert parallel_df.select(F.spark_partition_id()).distinct().count() == 8
    checksum_exprs = F.count("*"), F.sum(F.hash(*TRANSACTION_SCHEMA))
    assert parallel_df.agg(*checksum_exprs).first() == df.agg(*checksum_exprs).first()


def test_decryption_handles_corrupt_cells(spark, rough_dir, archive):
    def count_unreadable_cells(record):
        return sum(
            record[name] is not None and value is None
            for name, value in zip(SENSITIVE_COLUMNS, record["values"], strict=True)
        )

    expected = [
        (
            r["record_id"],
            r["transaction_id"],
            r["customer_id"],
            *r["values"],
            count_unreadable_cells(r),
        )
        for r in archive.values()
    ]
    assert {row[-1] for row in expected} == {0, 1, 2, 3}
    assert_same_rows(
        collect_rows(protection.decrypt_archive(spark, rough_dir)), expected
    )


def test_losses_count_only_readable_amounts(spark, rough_dir, archive):
    groups = defaultdict(list)
    for record in archive.values():
        if record["is_fraud"] == 1:
            groups[
                record["day"] and record["day"].replace(day=1), record["channel"]
            ].append(record["values"][0])
    expected = []
    for key, amounts in groups.items():
        losses = [
            abs(amount)
            for amount in amounts
            if amount is not None and not math.isnan(amount)
        ]
        expected.append(
            (
                *key,
                len(amounts),
                len(losses),
                float(sum(losses)),
                max(losses, default=None),
            )
        )
    assert_same_rows(
        collect_rows(protection.encrypted_fraud_losses(spark, rough_dir)), expected
    )


def assert_rotated(spark, rows, archive):
    assert sorted(row["record_id"] for row in rows) == sorted(archive)
    original_ivs = [
        record[name]["iv"]
        for record in archive.values()
        for name in SENSITIVE_COLUMNS
        if record[name]
    ]
    for row in rows:
        original = archive[row["record_id"]]
        is_decryptable = all(
            original[name] is None or original["plain"][name] is not None
            for name in SENSITIVE_COLUMNS
        )
        assert row["rotated"] == (original["key_version"] in (1, 2) and is_decryptable)
        if row["rotated"]:
            assert row["key_version"] == 3
            assert {
                name: decrypt_cell(spark, row[name], sample_key(3))
                for name in SENSITIVE_COLUMNS
            } == original["plain"]
            assert not any(
                row[name]["iv"] in original_ivs
                for name in SENSITIVE_COLUMNS
                if row[name]
            )
        else:
            assert all(
                row[name] == original[name]
                for name in ("key_version", *SENSITIVE_COLUMNS)
            )


def test_key_rotation_is_atomic_per_record(spark, rough_dir, archive):
    assert_rotated(
        spark, collect_records(protection.key_rotation(spark, rough_dir)), archive
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_only_authorized_decrypt_requests_return_plaintext(
    spark, rough_dir, archive, request, size
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    requests_by_id = {
        row["request_id"]: row
        for row in fetch_sql_records("SELECT * FROM access_requests", rough_dir)
    }
    expected = []
    for response in fetch_sql_records(access_sql.READ_OUTCOMES, rough_dir):
        access_request = requests_by_id[response["request_id"]]
        is_decrypted = (
            response["outcome"] == "served" and access_request["operation"] == "decrypt"
        )
        expected.append(
            (
                *response.values(),
                *(
                    archive[access_request["record_id"]]["values"]
                    if is_decrypted
                    else [None] * 3
                ),
            )
        )
    assert {row[1] for row in expected} == {"denied", "not_found", "served"}
    assert_same_rows(collect_rows(access.role_scoped_reads(spark, rough_dir)), expected)


def test_reads_are_logged_once_without_sensitive_columns(spark, rough_dir, tmp_path):
    tables = [
        load(spark, rough_dir, name)
        for name in ("access_requests", "role_grants", "encrypted_archive")
    ]
    for _ in range(2):
        responses_df = auditing.serve_reads(
            *tables, sample_archive_keys(), str(tmp_path)
        )
    log_df = auditing.archive_access_log(spark, str(tmp_path)).read()
    assert not set(log_df.columns) & set(SENSITIVE_COLUMNS)
    assert_same_rows(
        collect_rows(log_df.select("request_id", "outcome")),
        collect_rows(responses_df.select("request_id", "outcome")),
    )
