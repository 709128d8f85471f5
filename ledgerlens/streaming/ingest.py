"""Streaming ingestion of CSV files, encrypted deliveries, and the current version of each transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.values import present, sum_or_zero
from ledgerlens.operators.protection import encrypt_columns
from ledgerlens.plans.upkeep import VERSION_COLUMNS
from ledgerlens.primitives.joins import fits_broadcast
from ledgerlens.primitives.storage import join
from ledgerlens.schema import DELIVERY_SCHEMA, ENCRYPTED_COLUMNS
from ledgerlens.session import run_in_parallel
from ledgerlens.sources import csv
from ledgerlens.sources.stored import StoredTable, appending
from ledgerlens.sources.streams import append_to_table, for_each_batch

ENCRYPTED_DELIVERY_SCHEMA = {
    **DELIVERY_SCHEMA,
    **ENCRYPTED_COLUMNS,
    "key_version": "int",
}
CURRENT_VERSION_SCHEMA = {
    **DELIVERY_SCHEMA,
    "deliveries": "bigint",
    "first_received_at": "timestamp_ntz",
}


def ingest_csv(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the typed records of each new CSV file in the landing directory exactly once.

    Files must appear atomically: move them in, or upload them under a hidden name first.
    """
    return append_to_table(
        csv.stream_transactions(spark, landing_dir, files_per_batch),
        table_path,
        interval,
    )


def summarize_ingestion(df: DataFrame) -> DataFrame:
    """Return control totals per ingested file so that the sender can reconcile the load."""
    amount = present("transaction_amount")
    return df.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_distinct("transaction_id").alias("transaction_ids"),
        F.count_if(amount.isNull()).alias("missing_amounts"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
        sum_or_zero(F.abs(amount)).alias("gross_amount"),
    )


def encrypt_feed(
    feed: DataFrame,
    table_path: str,
    key_version: int,
    key: bytes,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deliveries with their sensitive columns encrypted. The query is stateless, so it persists no plaintext."""
    encrypted = encrypt_columns(feed, key).withColumn("key_version", F.lit(key_version))
    return append_to_table(encrypted, table_path, interval)


class CurrentVersions:
    """Maintains one row per transaction id with its latest delivery, regardless of arrival order.

    Each batch stores its latest version and aggregates per id, and the table's merge function selects the
    latest overall. Corrections can arrive arbitrarily late without growing executor state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = StoredTable(
            spark, join(path, "current"), CURRENT_VERSION_SCHEMA, _merge_versions
        )
        self.unidentified = StoredTable(
            spark, join(path, "unidentified"), DELIVERY_SCHEMA
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(feed, self.path, self.update, interval)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        has_id = F.col("transaction_id").isNotNull()
        versions = batch.where(has_id).withColumns(
            {"deliveries": F.lit(1), "first_received_at": F.col("received_at")}
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self.table.commit(batch_id, _newest(versions)),
                lambda: self.unidentified.commit(batch_id, batch.where(~has_id)),
            ],
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _merge_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into ``stored``. If the changed ids can be broadcast, unchanged rows avoid a shuffle."""
    changed_ids = changes.select("transaction_id")
    if not fits_broadcast(changed_ids):
        return _newest(appending(stored, changes))
    changed, unchanged = (
        stored.join(F.broadcast(changed_ids), "transaction_id", how)
        for how in ("semi", "anti")
    )
    return unchanged.unionByName(_newest(appending(changed, changes)))


def _newest(versions: DataFrame) -> DataFrame:
    value_columns = [name for name in DELIVERY_SCHEMA if name != "transaction_id"]
    merged = versions.groupBy("transaction_id").agg(
        F.max_by(F.struct(*value_columns), F.struct(*VERSION_COLUMNS)).alias("newest"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return merged.select(
        "transaction_id", "newest.*", "deliveries", "first_received_at"
    )
