"""Incrementally update the transaction table and its daily fraud rates from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.rates import COUNTS, RATE, daily_counts, rate_pct
from ledgerlens.plans.trail import AuditTrail
from ledgerlens.primitives.joins import lookup_join, materialize_for_size_estimate
from ledgerlens.primitives.ordered import get_latest_records
from ledgerlens.primitives.storage import join
from ledgerlens.schema import DELIVERY_SCHEMA, TRANSACTION_SCHEMA
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.stored import StoredTable, adding
from ledgerlens.sources.tables import read_validated_table

# Sort key for the versions of a transaction. Greater values are newer.
VERSION_COLUMNS = ("received_at", "delivery_id")

DAILY_COUNTS_SCHEMA = {
    "transaction_date": "date",
    "channel": "string",
    **dict.fromkeys(COUNTS, "bigint"),
}


class TransactionStore:
    """Transaction history with feed records upserted by transaction ID.

    A merge writes only new or updated records and never rewrites the history.
    ``history`` is read in place until the first compaction writes the full table under
    ``path``. Rows from the history have a null ``delivery_id``.
    """

    def __init__(self, history: DataFrame, path: str):
        spark = history.sparkSession
        initial_df = history.select(
            *[
                F.lit(None).cast(DELIVERY_SCHEMA[name]).alias(name)
                for name in VERSION_COLUMNS
            ],
            *TRANSACTION_SCHEMA
        )
        self.table = StoredTable(
            spark,
            join(path, "transactions"),
            DELIVERY_SCHEMA,
            _upsert_by_id,
            initial=initial_df,
        )
        self.unidentified = StoredTable(
            spark, join(path, "unidentified"), DELIVERY_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, feed: DataFrame) -> None:
        """Upsert feed records, routing those with a null transaction ID to ``unidentified``.

        Merges are idempotent, order-independent and safe to run concurrently.
        """
        feed, has_id = (
            feed.select(*DELIVERY_SCHEMA),
            F.col("transaction_id").isNotNull(),
        )
        latest_df = get_latest_records(
            feed.where(has_id), ["transaction_id"], VERSION_COLUMNS
        )

        def get_newer_records(last_commit: int) -> DataFrame:
            existing_df = self.table.read(last_commit).where(
                F.col("delivery_id").isNotNull()
            )
            existing_versions = existing_df.select(
                "transaction_id", F.struct(*VERSION_COLUMNS).alias("held")
            )
            return latest_df.join(existing_versions, "transaction_id", "left").where(
                F.col("held").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("held"))
            )

        run_in_parallel(
            feed.sparkSession,
            [
                lambda: self.table.append(get_newer_records),
                lambda: self.unidentified.append_new(
                    feed.where(~has_id), "delivery_id"
                ),
            ],
        )


def merge_feed(
    history: DataFrame, feed: DataFrame, store_path: str, rewrite: bool = False
) -> DataFrame:
    """Merge the feed into the stored table and return the table.

    A merge writes only new or updated records. The table is compacted into a single snapshot once
    the accumulated changes reach half its size, or immediately if ``rewrite`` is set.
    """
    store = TransactionStore(history, store_path)
    store.merge(feed)
    if rewrite:
        store.table.compact()
    else:
        store.table.compact_if_due()
    return store.read()


def merge_job(
    spark: SparkSession,
    history_path: str,
    feed_path: str,
    store_path: str,
    trail: AuditTrail,
    rewrite: bool = False,
) -> None:
    """Run :func:`merge_feed` on stored tables. Requires write permission and adds an audit trail entry."""
    with trail.run("merge") as progress:
        history = read_validated_table(spark, history_path, TRANSACTION_SCHEMA)
        feed = read_validated_table(spark, feed_path, DELIVERY_SCHEMA)
        progress.rows_stored = merge_feed(history, feed, store_path, rewrite).count()
        progress.rows_read, progress.rows_done = feed.agg(
            F.count("*"), F.count("transaction_id")
        ).first()


def update_channel_rates(
    history: DataFrame, feed: DataFrame, store_path: str, rates_path: str
) -> DataFrame:
    """Merge the feed, then update and return the stored daily fraud rates per channel.

    Rates are updated one commit at a time by adding the counts of upserted rows and retracting those of
    the rows they replaced. If a run stops between updating the two tables, the next run catches up.
    """
    spark = history.sparkSession
    store = TransactionStore(history, store_path)
    rates_table = StoredTable(
        spark,
        rates_path,
        DAILY_COUNTS_SCHEMA,
        adding(["transaction_date", "channel"], COUNTS),
    )
    # Rates commit 0 covers the history, so rates commit n + 1 corresponds to store commit n.
    run_in_parallel(
        spark,
        [
            lambda: rates_table.commit(0, daily_counts(history)),
            lambda: store.merge(feed),
        ],
    )
    for commit_id in range(rates_table.last_commit(), store.table.last_commit() + 1):
        upserted_df = store.table.changes(commit_id)
        replaced_df = lookup_join(
            store.table.read(until=commit_id - 1),
            upserted_df.select("transaction_id"),
            ["transaction_id"],
            "semi",
        )
        retractions = daily_counts(replaced_df).withColumns(
            {name: -F.col(name) for name in COUNTS}
        )
        rates_table.commit(
            commit_id + 1, daily_counts(upserted_df).unionByName(retractions)
        )
    return rates_table.read().withColumn(RATE, rate_pct()).drop("labelled")


def _upsert_by_id(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per transaction ID, replacing all stored rows with that ID.

    Unmatched rows are preserved, including duplicates and rows with null IDs.
    """
    unchanged_df = lookup_join(
        stored,
        materialize_for_size_estimate(changes.select("transaction_id").distinct()),
        ["transaction_id"],
        "anti",
    )
    return unchanged_df.unionByName(
        get_latest_records(
            changes.select(*DELIVERY_SCHEMA), ["transaction_id"], VERSION_COLUMNS
        )
    )
