"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.primitives.storage import join, scratch_path
from ledgerlens.queries.protection import sample_key
from ledgerlens.schema import SENSITIVE_COLUMNS, TABLE_SCHEMAS
from ledgerlens.sources.streams import stream_table
from ledgerlens.sources.tables import load, publish, read_table, table_path
from ledgerlens.streaming.alerts import CustomerBursts, StreamingScorer
from ledgerlens.streaming.audit import StreamingAuditLog
from ledgerlens.streaming.feedback import LabelFeedback
from ledgerlens.streaming.ingest import (
    ENCRYPTED_DELIVERY_SCHEMA,
    CurrentVersions,
    encrypt_feed,
)
from ledgerlens.streaming.monitors import ChannelRates, DetectionRates, QualityMonitor


def stream_channel_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly fraud rates per channel by event time, counting deliveries over 24 hours late separately."""
    job = ChannelRates(spark, scratch_path(spark, "channel-rates"))
    job.start(
        _read_table_stream(spark, data_dir, "transaction_feed")
    ).awaitTermination()
    return job.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six data quality rules for each ingestion hour."""
    job = QualityMonitor(spark, scratch_path(spark, "quality"))
    job.start(
        _read_table_stream(spark, data_dir, "transaction_feed")
    ).awaitTermination()
    return job.read().drop("missing")


def stream_detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's detection rate and precision over a seven-day sliding window."""
    job = DetectionRates(spark, scratch_path(spark, "detection"))
    job.start(_read_table_stream(spark, data_dir, "score_log")).awaitTermination()
    return job.read()


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return each transaction's latest version, delivery count and first arrival time."""
    job = CurrentVersions(spark, scratch_path(spark, "current"))
    job.start(
        _read_table_stream(spark, data_dir, "transaction_feed")
    ).awaitTermination()
    return job.read().select(
        "transaction_id",
        "delivery_id",
        "received_at",
        "customer_id",
        "transaction_amount",
        "transaction_status",
        "channel",
        "is_fraud",
        "deliveries",
        "first_received_at",
    )


def stream_encrypt_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt the feed's sensitive columns on ingestion and return the stored rows."""
    path = scratch_path(spark, "protected-feed")
    encrypt_feed(
        _read_table_stream(spark, data_dir, "transaction_feed"), path, 2, sample_key(2)
    ).awaitTermination()
    return read_table(spark, path, ENCRYPTED_DELIVERY_SCHEMA).select(
        "delivery_id",
        "received_at",
        "transaction_id",
        "customer_id",
        "key_version",
        *SENSITIVE_COLUMNS
    )


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming delivery with a random forest trained on historical transactions."""
    job = StreamingScorer(spark, scratch_path(spark, "scoring"))
    history = load(spark, data_dir, "bank_transactions")
    job.start(
        _read_table_stream(spark, data_dir, "transaction_feed"), history
    ).awaitTermination()
    return job.read()


def stream_customer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more transactions per customer, each within five minutes of the previous one."""
    job = CustomerBursts(spark, scratch_path(spark, "bursts"))
    job.start(
        _read_table_stream(spark, data_dir, "transaction_feed")
    ).awaitTermination()
    return job.read()


def stream_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and log incoming access requests, and return daily request counts per user."""
    job = StreamingAuditLog(spark, scratch_path(spark, "audit"))
    job.start(
        _read_table_stream(spark, data_dir, "access_requests"),
        load(spark, data_dir, "role_grants"),
    ).awaitTermination()
    return job.read()


def stream_label_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score's outcome against the feed's latest label, regardless of which arrived first."""
    job = LabelFeedback(spark, scratch_path(spark, "feedback"))
    job.start(
        *(
            _read_table_stream(spark, data_dir, name)
            for name in ("score_log", "transaction_feed")
        )
    ).awaitTermination()
    publish(job.report(), join(job.path, "report"))
    return job.read()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
