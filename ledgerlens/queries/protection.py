"""Column encryption queries that use the sample tables' published keys."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import protection
from ledgerlens.plans import encryption
from ledgerlens.plans.trail import AuditTrail
from ledgerlens.primitives.layout import repartition_small_input
from ledgerlens.primitives.storage import scratch_path
from ledgerlens.schema import (
    ENCRYPTED_COLUMN_NAMES,
    SENSITIVE_COLUMNS,
    TRANSACTION_SCHEMA,
)
from ledgerlens.sources.tables import load, table_path


def sample_key(version: int) -> bytes:
    """Derive an encryption key for the sample tables.

    The key is publicly known and provides no security. No job or operator uses it as a fallback.
    """
    return hashlib.sha256(f"test-key-{version}".encode()).digest()


def sample_archive_keys() -> dict[int, bytes]:
    return {version: sample_key(version) for version in (1, 2)}


def create_audit_trail(spark: SparkSession) -> AuditTrail:
    return AuditTrail(spark, scratch_path(spark, "trail"), "admin")


def encrypt_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions with cell-level encryption of amount, credit score and balance."""
    source = table_path(data_dir, "bank_transactions")
    target = scratch_path(spark, "protected")
    encrypted_df = encryption.encrypt_table(
        spark, source, target, 1, sample_key(1), create_audit_trail(spark)
    )
    return encrypted_df.select(
        "transaction_id", "customer_id", "channel", "is_fraud", *SENSITIVE_COLUMNS
    )


def decrypt_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the archive and count the cells in each record that could not be decrypted."""
    decrypted_df = protection.decrypt_columns(
        repartition_small_input(load(spark, data_dir, "encrypted_archive")),
        sample_archive_keys(),
    )
    return decrypted_df.select(
        "record_id", "transaction_id", "customer_id", *SENSITIVE_COLUMNS, "unreadable"
    )


def key_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the archive to key version 3 and return the stored result."""
    source = table_path(data_dir, "encrypted_archive")
    target = scratch_path(spark, "rotated")
    old_keys = sample_archive_keys()
    audit_trail = create_audit_trail(spark)
    rotated_df = encryption.rotate_archive(
        spark, source, target, old_keys, 3, sample_key(3), audit_trail
    )
    return rotated_df.select("record_id", "rotated", "key_version", *SENSITIVE_COLUMNS)


def key_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt the transactions with key 1, rotate to key 3, and decrypt using only key 3."""
    source = table_path(data_dir, "bank_transactions")
    audit_trail = create_audit_trail(spark)
    encrypted_path, rotated_path, decrypted_path = (
        scratch_path(spark, name) for name in ("protected", "rotated", "restored")
    )
    encryption.encrypt_table(
        spark, source, encrypted_path, 1, sample_key(1), audit_trail
    )
    encryption.rotate_archive(
        spark,
        encrypted_path,
        rotated_path,
        {1: sample_key(1)},
        3,
        sample_key(3),
        audit_trail,
    )
    decrypted_df = encryption.decrypt_table(
        spark,
        rotated_path,
        decrypted_path,
        {3: sample_key(3)},
        audit_trail,
        keep_cells=True,
    )
    return decrypted_df.select(
        *TRANSACTION_SCHEMA, "key_version", *ENCRYPTED_COLUMN_NAMES.values()
    )


def encrypted_fraud_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud losses by month and channel directly from the encrypted archive, exposing only totals."""
    return protection.fraud_losses(
        load(spark, data_dir, "encrypted_archive"), sample_archive_keys()
    )


def encryption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archive for malformed cells and reused IVs. No key is required."""
    return protection.audit_cells(load(spark, data_dir, "encrypted_archive"))
