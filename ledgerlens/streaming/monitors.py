"""Streams that keep figures current: fraud rates, detection rates and quality verdicts.

None uses a watermark. A watermark makes the result depend on the order of arrival, and these
figures must come out the same when a feed is replayed. Their state is small all the same: a few
counters per hour or week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.calendar import (
    SECONDS_PER_DAY,
    truncate_to_date,
    seconds_to_interval,
    truncate_to_hour,
    parse_timestamp,
)
from ledgerlens.functions.values import sum_or_zero
from ledgerlens.operators import quality
from ledgerlens.operators.metrics import filter_evaluable, is_alert
from ledgerlens.operators.rates import rate_pct
from ledgerlens.primitives.ordered import unpivot_features
from ledgerlens.primitives.storage import join, materialize
from ledgerlens.sources.stored import StoredTable, build_day_partition_filter, upserting
from ledgerlens.sources.streams import (
    DEFAULT_STATE_PARTITIONS,
    for_each_batch,
    upsert_aggregates,
)

HOURLY_RATE_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "channel": "string",
    "total": "bigint",
    "fraud": "bigint",
    "fraud_rate_pct": "double",
    "late": "bigint",
}

WEEKLY_DETECTION_SCHEMA = {
    "model_name": "string",
    "window_start": "date",
    **dict.fromkeys(("total", "fraud", "flagged", "detected"), "bigint"),
    "detection_rate": "double",
    "alert_precision": "double",
}

RULE_COUNT_COLUMNS = ("total", "failed", "missing")
HOURLY_RULE_RESULT_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "rule_id": "string",
    **dict.fromkeys(RULE_COUNT_COLUMNS, "bigint"),
    "passed": "boolean",
}
SEEN_VALUE_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "rule_id": "string",
    "value": "string",
    "day": "date",
}


def is_late(
    event_time_column: str = "moment", allowed_lateness_seconds: int = SECONDS_PER_DAY
) -> Column:
    """Flag late deliveries using only their own timestamps, independent of processing order."""
    return F.col("received_at") > F.col(event_time_column) + seconds_to_interval(
        allowed_lateness_seconds
    )


class ChannelRates:
    """Tracks fraud rates per channel and event-time hour. Deliveries over a day late count only towards ``late``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, HOURLY_RATE_SCHEMA, upserting("hour_start", "channel")
        )

    def start(
        self,
        feed: DataFrame,
        interval: str | None = None,
        state_stores: int = DEFAULT_STATE_PARTITIONS,
    ) -> StreamingQuery:
        events = (
            feed.withColumn("moment", parse_timestamp())
            .where(F.col("moment").isNotNull())
            .withColumn("is_late", is_late())
        )
        on_time_label = F.when(~F.col("is_late"), F.col("is_fraud"))
        hourly = events.groupBy(
            truncate_to_hour("moment").alias("hour_start"), "channel"
        ).agg(
            F.count_if(~F.col("is_late")).alias("total"),
            sum_or_zero(on_time_label).alias("fraud"),
            rate_pct(F.sum(on_time_label), F.count(on_time_label)).alias(
                "fraud_rate_pct"
            ),
            F.count_if("is_late").alias("late"),
        )
        return upsert_aggregates(hourly, self.table, interval, state_stores)

    def read(self) -> DataFrame:
        return self.table.read()


class DetectionRates:
    """Tracks each model's detection rate and precision over seven-day sliding windows starting every midnight."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark,
            path,
            WEEKLY_DETECTION_SCHEMA,
            upserting("model_name", "window_start"),
        )

    def start(
        self,
        scores: DataFrame,
        interval: str | None = None,
        state_stores: int = DEFAULT_STATE_PARTITIONS,
    ) -> StreamingQuery:
        is_fraud = F.col("is_fraud") == 1
        weekly = (
            filter_evaluable(scores)
            .groupBy("model_name", F.window("scored_at", "7 days", "1 day"))
            .agg(
                F.count("*").alias("total"),
                F.count_if(is_fraud).alias("fraud"),
                F.count_if(is_alert()).alias("flagged"),
                F.count_if(is_fraud & is_alert()).alias("detected"),
            )
        )
        derived_columns = {
            "window_start": truncate_to_date("window.start"),
            "detection_rate": F.try_divide("detected", "fraud"),
            "alert_precision": F.try_divide("detected", "flagged"),
        }
        return upsert_aggregates(
            weekly.withColumns(derived_columns), self.table, interval, state_stores
        )

    def read(self) -> DataFrame:
        return self.table.read()


class QualityMonitor:
    """Evaluates each data quality rule per hour of arrival.

    Uniqueness rules need the ids already seen in each hour. These are kept in a table partitioned by day
    rather than in streaming state that could never be evicted. Each batch reads only its own days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[quality.Rule] = quality.STANDARD_RULES,
    ):
        self.path, self.rules = path, rules
        self.unique_rules = [rule for rule in rules if isinstance(rule, quality.Unique)]
        self.verdicts = StoredTable(
            spark,
            join(path, "verdicts"),
            HOURLY_RULE_RESULT_SCHEMA,
            upserting("hour_start", "rule_id"),
        )
        self.seen = StoredTable(spark, join(path, "seen"), SEEN_VALUE_SCHEMA, day="day")

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        columns = sorted({rule.column for rule in self.rules})
        rule_inputs = feed.select(
            truncate_to_hour("received_at").alias("hour_start"), *columns
        )
        return for_each_batch(rule_inputs, self.path, self.update, interval)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's counts to the stored counts and recompute rule results for the affected hours."""
        if batch_id <= self.verdicts.last_commit():
            return
        batch = materialize(batch)
        hours = batch.select("hour_start").distinct()
        prior_results = self.verdicts.read(until=batch_id - 1).join(
            hours, "hour_start", "semi"
        )
        counts = prior_results.drop("passed").unionByName(
            self._counts(batch, batch_id), allowMissingColumns=True
        )
        totals = counts.groupBy("hour_start", "rule_id").agg(
            *[F.sum(name).alias(name) for name in RULE_COUNT_COLUMNS]
        )
        self.verdicts.commit(
            batch_id,
            totals.withColumn(
                "passed", quality.passed(F.col("failed"), F.col("missing"))
            ),
        )

    def read(self) -> DataFrame:
        return self.verdicts.read()

    def _counts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Compute the batch's rule counts. Uniqueness rules fail every row, then subtract each value's first occurrence."""
        rules = [
            (
                _RejectAllRule(rule.rule_id, rule.column)
                if rule in self.unique_rules
                else rule
            )
            for rule in self.rules
        ]
        counts = quality.check(batch, rules, ["hour_start"]).drop("passed")
        if not self.unique_rules:
            return counts
        self.seen.commit(batch_id, self._first_sightings(batch, batch_id))
        adjustments = (
            self.seen.changes(batch_id)
            .groupBy("hour_start", "rule_id")
            .agg((-F.count("*")).alias("failed"))
        )
        return counts.unionByName(adjustments, allowMissingColumns=True)

    def _first_sightings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        with_day = batch.withColumn("day", truncate_to_date("hour_start"))
        values = {
            rule.rule_id: rule.value_in(batch).cast("string")
            for rule in self.unique_rules
        }
        unpivoted = unpivot_features(
            with_day, values, keep=["hour_start", "day"]
        ).withColumnRenamed("feature", "rule_id")
        distinct_values = unpivoted.where(F.col("value").isNotNull()).distinct()
        if batch_id == 0:
            return distinct_values
        seen_values = self.seen.read(until=batch_id - 1).where(
            build_day_partition_filter(with_day, "day")
        )
        return distinct_values.join(seen_values, list(SEEN_VALUE_SCHEMA), "anti")


class _RejectAllRule(quality.Rule):
    def rejects(self, value: Column) -> Column:
        return F.lit(True)
