"""Streaming job that evaluates and logs access requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import access
from ledgerlens.plans.auditing import decision_log
from ledgerlens.primitives.storage import join
from ledgerlens.sources.stored import StoredTable, adding
from ledgerlens.sources.streams import for_each_batch

DAILY_COUNTS_SCHEMA = {
    "user_id": "bigint",
    "request_date": "date",
    **dict.fromkeys(access.DAILY_COUNT_COLUMNS, "bigint"),
}


class StreamingAuditLog:
    """Logs each request once, however far apart its duplicates arrive, and maintains daily counts per user.

    Requests are deduplicated against the log itself, and the counts are updated once per log commit, so
    the two are consistent after any restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.log = decision_log(spark, join(path, "log"))
        self.tally = StoredTable(
            spark,
            join(path, "tally"),
            DAILY_COUNTS_SCHEMA,
            adding(["user_id", "request_date"], access.DAILY_COUNT_COLUMNS),
        )

    def start(
        self, requests: DataFrame, grants: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            requests.drop("reason"),
            self.path,
            lambda batch, _: self.update(batch, grants),
            interval,
        )

    def update(self, requests: DataFrame, grants: DataFrame) -> None:
        self.log.append_new(access.build_decision_log(requests, grants), "request_id")
        for commit_id in range(
            self.tally.last_commit() + 1, self.log.last_commit() + 1
        ):
            self.tally.commit(
                commit_id, access.daily_access_counts(self.log.changes(commit_id))
            )

    def read(self) -> DataFrame:
        return self.tally.read()
