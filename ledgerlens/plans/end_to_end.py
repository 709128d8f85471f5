"""The whole flow in one resumable run: from raw CSV to scored, encrypted and quality-checked results."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.ml.experiments import compare_models
from ledgerlens.ml.models import FraudModel, as_predictions, standard_classifiers
from ledgerlens.ml.split import prepare_labelled_rows, train_and_test
from ledgerlens.operators import quality
from ledgerlens.operators.protection import encrypt_columns
from ledgerlens.plans.landing import ingest_csv
from ledgerlens.plans.modelling import log_comparison
from ledgerlens.primitives.layout import add_codegen_barrier
from ledgerlens.primitives.small import create_local_df
from ledgerlens.primitives.storage import join
from ledgerlens.schema import SENSITIVE_COLUMNS, TRANSACTION_SCHEMA
from ledgerlens.session import run_in_parallel
from ledgerlens.sources import csv
from ledgerlens.sources.stored import StoredTable
from ledgerlens.sources.tables import publish, read_table

log = logging.getLogger(__name__)

STAGE_OUTCOME_SCHEMA = {
    "stage": "string",
    "outcome": "string",
    "error": "string",
    "ended_at": "timestamp",
    "ms": "bigint",
}


class FraudRun:
    """One run, which keeps everything that it makes in ``run_dir``.

    Stages hand over through stored tables only and each outcome is appended to ``audit_log``, so a
    run that is started again goes on with the first stage that has not succeeded.
    """

    def __init__(self, spark: SparkSession, source: str, run_dir: str, key: bytes):
        self.spark = spark
        self.source = source
        self.run_dir = run_dir
        self._key = key
        self.audit_log = StoredTable(
            spark, self.path("audit_log"), STAGE_OUTCOME_SCHEMA
        )

    def path(self, *parts: str) -> str:
        return join(self.run_dir, *parts)

    def run(self) -> DataFrame:
        """Do the stages that remain and return the published results."""
        done = {
            row.stage
            for row in self.audit_log.read()
            .where(F.col("outcome") == "succeeded")
            .collect()
        }
        for stage in (
            self.store_raw,
            self.load,
            self.train,
            self.predict,
            self.check_quality,
            self.publish_results,
        ):
            if stage.__name__ not in done:
                self._logged(stage)
        return self.spark.read.parquet(self.path("results"))

    def store_raw(self) -> None:
        """Keep the deliveries line by line as they came, so that later stages do not depend on the source."""
        publish(csv.read_lines(self.spark, self.source), self.path("raw.parquet"))

    def load(self) -> None:
        ingest_csv(self.spark, self.path("raw.parquet"), self.path("transactions"))

    def train(self) -> None:
        models, comparison = compare_models(
            *train_and_test(prepare_labelled_rows(self._transactions())),
            standard_classifiers()
        )
        saves = [
            lambda n=name, m=model: m.save(self.spark, self.path("models", n))
            for name, model in models.items()
        ]
        run_in_parallel(
            self.spark,
            [*saves, lambda: publish(comparison, self.path("comparison"), max_files=1)],
        )
        log_comparison(comparison)

    def predict(self) -> None:
        """Score the test records. Their sensitive columns are encrypted in the same pass, before any write."""
        _, test = train_and_test(prepare_labelled_rows(self._transactions()))
        scored = FraudModel.load(self.spark, self.path("models", "gbt")).score(test)
        columns = (
            "transaction_id",
            "customer_id",
            "label",
            "prediction",
            "fraud_probability",
            *SENSITIVE_COLUMNS,
        )
        protected = publish(
            encrypt_columns(add_codegen_barrier(scored.select(*columns)), self._key),
            self.path("scored"),
        )
        publish(as_predictions(protected), self.path("predictions"))

    def check_quality(self) -> None:
        publish(quality.suite_report(self._transactions()), self.path("quality"))

    def publish_results(self) -> None:
        failed = {
            row.rule_id: row.failed
            for row in self.spark.read.parquet(self.path("quality")).collect()
        }
        counts = F.lit([failed[rule.rule_id] for rule in quality.STANDARD_RULES]).cast(
            "array<bigint>"
        )
        publish(
            self.spark.read.parquet(self.path("scored")).withColumn(
                "failed_counts", counts
            ),
            self.path("results"),
        )

    def _transactions(self) -> DataFrame:
        return read_table(self.spark, self.path("transactions"), TRANSACTION_SCHEMA)

    def _logged(self, stage: Callable[[], None]) -> None:
        """Of an error only the type is kept, since its message may quote the data."""
        started = time.perf_counter()

        def record(outcome: str, error: str | None = None) -> None:
            entry = (
                stage.__name__,
                outcome,
                error,
                datetime.now(UTC),
                int((time.perf_counter() - started) * 1000),
            )
            self.audit_log.commit(
                self.audit_log.last_commit() + 1,
                create_local_df(self.spark, [entry], STAGE_OUTCOME_SCHEMA),
            )
            log.info("stage %s %s", stage.__name__, outcome)

        try:
            stage()
        except Exception as error:
            record("failed", type(error).__name__)
            raise
        record("succeeded")


def run_end_to_end(
    spark: SparkSession, source: str, run_dir: str, key: bytes
) -> DataFrame:
    """Start or resume the run in ``run_dir`` and return its results, which hold no sensitive value in the clear."""
    return FraudRun(spark, source, run_dir, key).run()
