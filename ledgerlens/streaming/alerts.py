"""Streaming jobs that raise alerts on the live feed based on model scores and transaction bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.calendar import (
    truncate_to_date,
    seconds_to_interval,
    parse_timestamp,
)
from ledgerlens.ml.models import FraudModel, random_forest
from ledgerlens.plans.modelling import train_model
from ledgerlens.primitives.bursts import detect_bursts
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.storage import join, materialize
from ledgerlens.sources.stored import StoredTable, adding, build_day_partition_filter
from ledgerlens.sources.streams import for_each_batch
from ledgerlens.streaming.monitors import is_late

PREDICTION_SCHEMA = {
    "delivery_id": "bigint",
    "transaction_id": "string",
    "customer_id": "string",
    "prediction": "double",
    "fraud_probability": "double",
}

EVENT_SCHEMA = {
    "customer_id": "string",
    "moment": "timestamp_ntz",
    "transaction_id": "string",
    "day": "date",
}
BURST_SCHEMA = {
    "customer_id": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "transactions": "bigint",
}

# Bursts that a batch merges form a session, keyed by customer and earliest start time.
_SESSION_KEYS = ("customer_id", "chain")


class StreamingScorer:
    """Scores every delivery with one saved model and copies those predicted as fraud to an alert table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.model_path = join(path, "model")
        self.predictions = StoredTable(
            spark, join(path, "predictions"), PREDICTION_SCHEMA
        )
        self.alerts = StoredTable(spark, join(path, "alerts"), PREDICTION_SCHEMA)

    def start(
        self, feed: DataFrame, history: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring. The first run trains a random forest on ``history``; restarts reuse the saved model."""
        if not FraudModel.is_saved(self.spark, self.model_path):
            train_model(history, self.model_path, random_forest())
        model = FraudModel.load(self.spark, self.model_path)

        def score_batch(batch: DataFrame, number: int) -> None:
            self.predictions.commit(number, model.score(batch))
            self.alerts.commit(
                number, self.predictions.changes(number).where(F.col("prediction") == 1)
            )

        return for_each_batch(feed, self.path, score_batch, interval)

    def read(self) -> DataFrame:
        return self.predictions.read()


class CustomerBursts:
    """Alerts on customers who make several transactions, each within ``gap_seconds`` of the previous one.

    An out-of-order delivery can extend a burst or merge two, so no burst is ever final. Each batch
    merges its bursts with overlapping or adjacent stored bursts and writes the delta. A stored burst's
    count is incremented by its new ids; when two merge, only the smaller one's events are
    recounted. Spark's session windows would require a watermark, and would hold all ids of
    the busiest customer's burst in a single state row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 300,
        min_transactions: int = 3,
    ):
        self.path = path
        self.gap_seconds = gap_seconds
        self.min_transactions = min_transactions
        # A weight of 1 inserts a burst and a weight of -1 retracts it.
        weighted_schema = {**BURST_SCHEMA, "weight": "bigint"}
        merge_fn = adding(list(BURST_SCHEMA), ["weight"])
        self.events = StoredTable(spark, join(path, "events"), EVENT_SCHEMA, day="day")
        self.runs = StoredTable(spark, join(path, "runs"), weighted_schema, merge_fn)
        self.alerts = StoredTable(
            spark, join(path, "alerts"), weighted_schema, merge_fn
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        valid = (
            feed.withColumn("moment", parse_timestamp())
            .dropna(subset=["customer_id", "transaction_id"])
            .where(~is_late())
        )
        events = valid.withColumn("day", truncate_to_date("moment")).select(
            *EVENT_SCHEMA
        )
        return for_each_batch(events, self.path, self.update, interval)

    def update(self, batch: DataFrame, number: int) -> None:
        self.events.commit(number, batch.distinct())
        if number > self.runs.last_commit():
            self.runs.commit(number, self._changed_runs(number))
        self.alerts.commit(
            number,
            self.runs.changes(number).where(
                F.col("transactions") >= self.min_transactions
            ),
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("weight")

    def _changed_runs(self, number: int) -> DataFrame:
        new_events = self.events.changes(number)
        new_bursts = detect_bursts(
            new_events, "customer_id", "moment", "transaction_id", self.gap_seconds
        )
        new_bursts = new_bursts.withColumnRenamed("items", "transactions").select(
            *BURST_SCHEMA
        )
        if number == 0:
            return new_bursts.withColumn("weight", F.lit(1).cast("bigint"))

        bursts = self._chained(materialize(new_bursts), number)
        prior_events = self.events.read(until=number - 1)
        candidate_ids = materialize(self._ids_to_add(bursts, new_events, prior_events))
        base_bursts = bursts.where("is_base")
        new_ids = candidate_ids.join(
            self._already_counted(candidate_ids, base_bursts, prior_events),
            candidate_ids.columns,
            "anti",
        )
        counts = new_ids.groupBy(*_SESSION_KEYS).agg(F.count("*").alias("transactions"))
        time_ranges = bursts.withColumn(
            "transactions", F.when(F.col("is_base"), F.col("transactions"))
        )
        merged = (
            time_ranges.unionByName(counts, allowMissingColumns=True)
            .groupBy(*_SESSION_KEYS)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("transactions").alias("transactions"),
                F.lit(1).cast("bigint").alias("weight"),
            )
        )
        retractions = bursts.where("is_stored").select(
            *BURST_SCHEMA, F.lit(-1).alias("weight")
        )
        return self.runs.fold(merged.drop("chain"), retractions)

    def _chained(self, new_bursts: DataFrame, number: int) -> DataFrame:
        """Sessionize the batch's bursts with overlapping or adjacent stored bursts, adding the session key ``chain``.

        The largest stored burst in each session is marked as its base.
        """
        gap = seconds_to_interval(self.gap_seconds)
        lookback = materialize(
            new_bursts.groupBy("customer_id").agg(
                (F.min("started_at") - gap).alias("since")
            )
        )
        first_day = F.date_from_unix_date(
            F.lit(
                lookback.agg(F.unix_date(truncate_to_date(F.min("since")))).first()[0]
            ).cast("int")
        )
        recent = self.runs.read(until=number - 1).where(
            F.col("ended_at") >= first_day.cast("timestamp_ntz")
        )
        stored = lookup_join(recent, lookback, ["customer_id"], "inner").where(
            F.col("ended_at") >= F.col("since")
        )
        stored = stored.select(*BURST_SCHEMA, F.lit(True).alias("is_stored"))
        bursts = stored.union(new_bursts.withColumn("is_stored", F.lit(False)))

        customer_window = Window.partitionBy("customer_id").orderBy(
            "started_at", "is_stored"
        )
        latest_end = F.max("ended_at").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("started_at") <= latest_end + gap
        with_starts = bursts.withColumn(
            "chain", F.when(is_within_gap, None).otherwise(F.col("started_at"))
        )
        sessionized = with_starts.withColumn(
            "chain", F.max("chain").over(customer_window)
        )
        session_window = Window.partitionBy(*_SESSION_KEYS)
        is_largest = (
            F.row_number().over(
                session_window.orderBy(
                    F.desc("is_stored"), F.desc("transactions"), "started_at"
                )
            )
            == 1
        )
        is_unchanged = F.min("is_stored").over(session_window)
        flagged = sessionized.withColumns(
            {"is_base": F.col("is_stored") & is_largest, "untouched": is_unchanged}
        )
        return materialize(flagged.where(~F.col("untouched")).drop("untouched"))

    def _ids_to_add(
        self, bursts: DataFrame, new_events: DataFrame, prior_events: DataFrame
    ) -> DataFrame:
        """Return each session's distinct ids from non-base bursts: the batch's and the smaller stored ones being merged."""
        ids = _ids_within(
            new_events, _explode_by_day(bursts.where(~F.col("is_stored")))
        )
        non_base_spans = _explode_by_day(
            bursts.where(F.col("is_stored") & ~F.col("is_base"))
        )
        if not non_base_spans.isEmpty():
            ids = ids.union(
                _ids_within(
                    prior_events.where(
                        build_day_partition_filter(non_base_spans, "day")
                    ),
                    non_base_spans,
                )
            )
        return ids.distinct()

    def _already_counted(
        self, candidate_ids: DataFrame, base_bursts: DataFrame, prior_events: DataFrame
    ) -> DataFrame:
        """Return candidate ids already in their session's base burst. The id range filter lets Parquet skip older events."""
        min_id, max_id = candidate_ids.agg(
            F.min("transaction_id"), F.max("transaction_id")
        ).first()
        spans = _explode_by_day(base_bursts)
        pruned_events = prior_events.where(
            build_day_partition_filter(spans, "day")
            & F.col("transaction_id").between(min_id, max_id)
        )
        return _ids_within(
            lookup_join(
                pruned_events, candidate_ids, ["customer_id", "transaction_id"], "semi"
            ),
            spans,
        )


def _explode_by_day(bursts: DataFrame) -> DataFrame:
    return bursts.withColumn(
        "day",
        F.explode(
            F.sequence(truncate_to_date("started_at"), truncate_to_date("ended_at"))
        ),
    )


def _ids_within(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the session keys and id of each event within a span. Joining on customer and day limits fan-out."""
    joined = lookup_join(events, spans, ["customer_id", "day"], "inner")
    return joined.where(
        F.col("moment").between(F.col("started_at"), F.col("ended_at"))
    ).select(*_SESSION_KEYS, "transaction_id")
