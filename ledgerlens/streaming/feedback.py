"""Streaming job that joins logged scores with fraud labels, which may arrive before or long after the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.metrics import is_alert, is_usable_score
from ledgerlens.plans.upkeep import VERSION_COLUMNS
from ledgerlens.primitives.joins import lookup_join, materialize_for_size_estimate
from ledgerlens.primitives.ordered import get_latest_records
from ledgerlens.primitives.storage import join
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.stored import StoredTable, upserting
from ledgerlens.sources.streams import for_each_batch

_PREDICTION_SCHEMA = {
    "score_id": "bigint",
    "model_name": "string",
    "transaction_id": "string",
    "score": "double",
}
SCORE_SCHEMA = {**_PREDICTION_SCHEMA, "logged_label": "int"}
LABEL_SCHEMA = {
    "transaction_id": "string",
    "received_at": "timestamp_ntz",
    "delivery_id": "bigint",
    "label": "int",
}
OUTCOME_SCHEMA = {
    **_PREDICTION_SCHEMA,
    "delivery_id": "bigint",
    "label": "int",
    "outcome": "string",
}

# Indexed by 2 * label + is_alert. Unlabelled scores get the outcome "open".
OUTCOMES = ("cleared", "false_alarm", "missed", "detected")

_KEY_COLUMNS = ("transaction_id",)


class LabelFeedback:
    """Keeps each usable score's outcome up to date with the feed's latest label for its transaction.

    A stream-stream join would need unbounded executor state or would drop late data. Instead, each side is
    appended to a table, and a batch evaluates only new or relabelled scores. Stored rows are filtered to
    those ids before any aggregation, and a single hot key is spread across all tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.scores = StoredTable(spark, join(path, "scores"), SCORE_SCHEMA)
        self.labels = StoredTable(spark, join(path, "labels"), LABEL_SCHEMA)
        self.outcomes = StoredTable(
            spark, join(path, "outcomes"), OUTCOME_SCHEMA, upserting("score_id")
        )

    def start(
        self, score_log: DataFrame, feed: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        valid_label = F.when(F.col("is_fraud").isin(0, 1), F.col("is_fraud"))
        scores = (
            score_log.where(is_usable_score())
            .withColumn("logged_label", valid_label)
            .select(*SCORE_SCHEMA)
        )
        labels = (
            feed.withColumn("label", valid_label)
            .dropna(subset=[*_KEY_COLUMNS, "label"])
            .select(*LABEL_SCHEMA)
        )
        return for_each_batch(
            scores.unionByName(labels, allowMissingColumns=True),
            self.path,
            self.update,
            interval,
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Commit once per batch to each of the three tables, so a replayed batch applies only the missing commits."""
        is_label = F.col("label").isNotNull()
        run_in_parallel(
            self.spark,
            [
                lambda: self.scores.commit(batch_id, batch.where(~is_label)),
                lambda: self.labels.commit(
                    batch_id,
                    get_latest_records(
                        batch.where(is_label).select(*LABEL_SCHEMA),
                        _KEY_COLUMNS,
                        VERSION_COLUMNS,
                    ),
                ),
            ],
        )
        new_scores = self.scores.changes(batch_id)
        relabelled_keys = self.labels.changes(batch_id).select(*_KEY_COLUMNS)
        affected_scores = lookup_join(
            self.scores.read(until=batch_id - 1), relabelled_keys, _KEY_COLUMNS, "semi"
        ).unionByName(new_scores)
        affected_keys = materialize_for_size_estimate(
            relabelled_keys.union(new_scores.select(*_KEY_COLUMNS)).distinct()
        )
        latest_labels = materialize_for_size_estimate(
            get_latest_records(
                lookup_join(
                    self.labels.read(until=batch_id),
                    affected_keys,
                    _KEY_COLUMNS,
                    "semi",
                ),
                _KEY_COLUMNS,
                VERSION_COLUMNS,
            )
        )

        labelled = lookup_join(affected_scores, latest_labels, _KEY_COLUMNS).withColumn(
            "label", F.coalesce("label", "logged_label")
        )
        outcome = F.get(
            F.lit(list(OUTCOMES)), 2 * F.col("label") + is_alert().cast("int")
        )
        self.outcomes.commit(
            batch_id, labelled.withColumn("outcome", F.coalesce(outcome, F.lit("open")))
        )

    def read(self) -> DataFrame:
        return self.outcomes.read()

    def report(self) -> DataFrame:
        """Return the current outcome counts and ``detection_rate`` for each model."""
        counts = [
            F.count_if(F.col("outcome") == name).alias(name)
            for name in (*OUTCOMES, "open")
        ]
        rate = F.try_divide("detected", F.col("detected") + F.col("missed"))
        return (
            self.read()
            .groupBy("model_name")
            .agg(*counts)
            .withColumn("detection_rate", rate)
        )
