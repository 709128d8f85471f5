"""Training, saving and applying the fraud models."""

import json
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from threading import Lock
from typing import Self

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.features import FEATURES, add_features
from ledgerlens.ml.balance import (
    build_balanced_dataset,
    generate_smote_samples,
    with_class_weights,
)
from ledgerlens.ml.bins import BinnedRows, bin_features, fit_bin_edges
from ledgerlens.ml.ensembles import (
    Classifier,
    FittedClassifier,
    supports_binned_fit,
    fit_binned,
)
from ledgerlens.ml.preparation import Preparation
from ledgerlens.ml.split import SEED
from ledgerlens.operators.metrics import is_alert
from ledgerlens.primitives import storage
from ledgerlens.primitives.counts import write_with_counts
from ledgerlens.primitives.layout import cores, repartition_small_input

MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestClassificationModel, GBTClassificationModel)
}
MODEL_FILE = "model.json"
IN_SERVICE_FILE = "_IN_SERVICE"

# Tree training runs one job per level. Each task reads its partition from MLlib's cache (about 400 bytes
# per row) and shuffles statistics for every active node. At this size a cached partition is about 100 MB,
# which is still larger than its statistics. The partition count depends only on the row count:
# MLlib samples per partition, so cluster-dependent partitioning would make the model cluster-dependent too.
PARTITION_ROWS = 250_000
MIN_PARTITIONS = 8
# Duplicate rows are distributed across partitions in chunks of at most this size.
RUN_ROWS = 256
SMALL_FIT_PARALLELISM = 4
# Larger datasets are binned before training. On smaller ones, MLlib's lower job overhead offsets its per-row cost.
MAX_UNBINNED_ROWS = 500_000

# Tells MLlib that there are two classes even if the training data contains only one.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class NothingToTrainOn(ValueError):
    """Raised when the training set has no labelled rows."""


def random_forest(
    trees: int = 50, depth: int = 8, seed: int = SEED
) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, featuresCol="vector"
    )


def boosted_trees(rounds: int = 30, depth: int = 6, seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(
        maxIter=rounds, maxDepth=depth, seed=seed, featuresCol="vector"
    )


def standard_classifiers() -> dict[str, Classifier]:
    return {"random_forest": random_forest(), "gbt": boosted_trees()}


@dataclass(frozen=True)
class FraudModel:
    """A fitted classifier with the preprocessor and features used to train it."""

    preparation: Preparation
    classifier: FittedClassifier
    features: tuple[str, ...] = FEATURES
    train_ms: int = 0

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add the feature columns, ``fraud_probability`` and ``prediction``. No rows are dropped."""
        return self.score_prepared(
            self.preparation.apply(add_features(transactions))
        ).drop("features")

    def score_prepared(self, prepared: DataFrame) -> DataFrame:
        raw_df = self.classifier.transform(with_vector(prepared, self.features))
        scored_df = raw_df.select(
            *prepared.columns,
            vector_to_array("probability")[1].alias("fraud_probability"),
        )
        return scored_df.withColumn(
            "prediction", is_alert("fraud_probability").cast("double")
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return impurity-based feature importances in descending order, breaking ties by name."""
        pairs = zip(
            self.features,
            self.classifier.featureImportances.toArray().tolist(),
            strict=True,
        )
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))

    def save(self, spark: SparkSession, path: str, in_service: bool = True) -> str:
        """Save the model as a new version under ``path`` and return the version's folder.

        Earlier versions are not modified. The marker that promotes a version is written last, so an
        interrupted save never causes a partial model to be served.
        """
        folder = storage.join(
            path, f"version={max(_list_versions(spark, path), default=0) + 1}"
        )
        self.preparation.save(spark, storage.join(folder, "preparation"))
        self.classifier.write().save(storage.join(folder, "classifier"))
        metadata = {
            "type": type(self.classifier).__name__,
            "features": self.features,
            "train_ms": self.train_ms,
        }
        storage.write_text(
            spark, storage.join(folder, MODEL_FILE), json.dumps(metadata, indent=2)
        )
        if in_service:
            promote_version(spark, folder)
        return folder

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return _find_serving_version(spark, path) is not None

    @staticmethod
    def folder(spark: SparkSession, path: str) -> str:
        """Return the serving version's folder under ``path``, or ``path`` itself if it is a version folder."""
        folder = (
            path
            if storage.exists(spark, storage.join(path, MODEL_FILE))
            else _find_serving_version(spark, path)
        )
        if folder is None:
            raise FileNotFoundError(f"no complete model at {path}")
        return folder

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = cls.folder(spark, path)
        metadata = json.loads(
            storage.read_text(spark, storage.join(folder, MODEL_FILE))
        )
        classifier = MODEL_TYPES[metadata["type"]].load(
            storage.join(folder, "classifier")
        )
        preprocessor = Preparation.load(spark, storage.join(folder, "preparation"))
        return cls(
            preprocessor, classifier, tuple(metadata["features"]), metadata["train_ms"]
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data (``label``, ``features``), preprocessed once and reused across models.

    Tree training samples rows by position within a partition, so partitions must be identical after executor
    loss. Small datasets are therefore checkpointed directly, and large ones in binned form (one byte per feature).
    """

    preparation: Preparation
    prepared: DataFrame
    normal: int
    fraud: int
    offered: int
    _binning: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, train: DataFrame) -> Self:
        """Fit and apply the preprocessor to a DataFrame with feature columns, dropping unlabelled rows."""

        def materialize_labelled(rows: DataFrame) -> DataFrame:
            return storage.materialize(rows.where(F.col("label").isin(0, 1)))

        class_aggs = {
            "normal": F.count_if(F.col("label") == 0),
            "fraud": F.count_if(F.col("label") == 1),
        }
        input_df, counts = write_with_counts(
            repartition_small_input(train.select("label", *FEATURES)),
            materialize_labelled,
            **class_aggs,
        )
        normal_count = counts["normal"]
        fraud_count = counts["fraud"]
        preprocessor = Preparation.fit(input_df, normal_count + fraud_count)
        prepared = preprocessor.apply(input_df).select("label", "features")
        if normal_count + fraud_count <= MAX_UNBINNED_ROWS:
            prepared = checkpoint_deterministically(
                prepared, normal_count + fraud_count
            )
        return cls(preprocessor, prepared, normal_count, fraud_count, counts["rows"])

    @property
    def rows(self) -> int:
        return self.normal + self.fraud

    def weighted(self) -> Self:
        """Return a copy of the training set with balanced class weights."""
        return replace(
            self, prepared=with_class_weights(self.prepared, self.normal, self.fraud)
        )

    def oversampled(self, neighbours: int = 5, seed: int = SEED) -> Self:
        """Oversample the fraud class with SMOTE so that both classes are the same size."""
        if not 2 <= self.fraud < self.normal:
            return self
        synthetic_df = generate_smote_samples(
            self.prepared, self.fraud, self.normal - self.fraud, neighbours, seed
        )
        if 2 * self.normal <= MAX_UNBINNED_ROWS:
            balanced_df = checkpoint_deterministically(
                build_balanced_dataset(self.prepared, synthetic_df).select(
                    "label", "features"
                ),
                2 * self.normal,
            )
        else:
            materialized_df = storage.materialize(
                synthetic_df.select("label", "features")
            )
            balanced_df = build_balanced_dataset(
                self.prepared.select("label", "features"), materialized_df
            )
        return replace(self, prepared=balanced_df, fraud=self.normal)

    def fit(
        self, classifier: Classifier, features: Sequence[str] = FEATURES
    ) -> FraudModel:
        if not self.rows:
            raise NothingToTrainOn("there are no labelled transactions to train on")
        is_large = self.rows > MAX_UNBINNED_ROWS
        if is_large and supports_binned_fit(classifier):
            with self._binning:
                fit_fn = partial(
                    fit_binned,
                    classifier,
                    self._binned,
                    [FEATURES.index(name) for name in features],
                )
        else:
            weight_params = (
                {classifier.weightCol: "weight"}
                if "weight" in self.prepared.columns
                else None
            )
            train_df = with_vector(
                (
                    checkpoint_deterministically(self.prepared, self.rows)
                    if is_large
                    else self.prepared
                ),
                features,
            )
            fit_fn = partial(
                classifier.fit,
                train_df.withMetadata("label", BINARY_LABEL),
                weight_params,
            )
        start = time.perf_counter()
        fitted = fit_fn()
        return FraudModel(
            self.preparation,
            fitted,
            tuple(features),
            math.ceil((time.perf_counter() - start) * 1000),
        )

    @cached_property
    def _binned(self) -> BinnedRows:
        class_weights = np.ones(2)
        if "weight" in self.prepared.columns:
            for label, weight in (
                self.prepared.groupBy("label").agg(F.max("weight")).collect()
            ):
                class_weights[int(label)] = weight
        bin_edges = fit_bin_edges(self.prepared, self.rows, class_weights)
        return BinnedRows.of(
            bin_edges,
            class_weights,
            repartition_deterministically(
                bin_features(self.prepared, bin_edges), self.rows
            ),
            self.rows,
        )

    def prepare(self, holdout_df: DataFrame) -> DataFrame:
        """Preprocess holdout data into ``label`` and ``features``, checkpointed for scoring by several models."""
        input_df = repartition_small_input(holdout_df.select("label", *FEATURES))
        return storage.checkpoint(
            self.preparation.apply(input_df).select("label", "features")
        )


def with_vector(prepared: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add a ``vector`` column containing the selected features as an MLlib vector."""
    return prepared.withColumn(
        "vector", array_to_vector(select_feature_slots(features))
    )


def select_feature_slots(features: Sequence[str]) -> Column:
    slots = F.col("features")
    return (
        slots
        if tuple(features) == FEATURES
        else F.array(*[slots[FEATURES.index(name)] for name in features])
    )


def partition_count(rows: int) -> int:
    """Return a partition count that is a multiple of ``MIN_PARTITIONS``, so tree levels rarely end on a straggler."""
    return MIN_PARTITIONS * max(1, math.ceil(rows / (MIN_PARTITIONS * PARTITION_ROWS)))


def fit_parallelism(spark: SparkSession, rows: int) -> int:
    """Return the number of models to train concurrently for the given row count.

    Small fits are dominated by job scheduling. A large fit saturates the cores, and concurrent fits
    would spill its cached rows to disk, forcing every level of every tree to reread them.
    """
    return 1 if rows > cores(spark) * PARTITION_ROWS else SMALL_FIT_PARALLELISM


def checkpoint_deterministically(rows: DataFrame, count: int) -> DataFrame:
    """Apply :func:`repartition_deterministically` and checkpoint the result."""
    return storage.checkpoint(repartition_deterministically(rows, count))


def repartition_deterministically(rows: DataFrame, count: int) -> DataFrame:
    """Repartition ``count`` rows evenly, with partitioning and sort order determined only by row content."""
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(RUN_ROWS)))
    )
    keyed_df = chunks_df.withColumn("_order", F.xxhash64(*rows.columns, "_first"))
    partitioned_df = keyed_df.repartition(partition_count(count), "_order")
    copies = F.array_repeat(
        F.lit(0),
        F.least(F.col("_copies") - F.col("_first"), F.lit(RUN_ROWS)).cast("int"),
    )
    sorted_df = partitioned_df.sortWithinPartitions("_order", *rows.columns)
    return sorted_df.withColumn("_copy", F.explode(copies)).select(*rows.columns)


def as_predictions(
    scored_df: DataFrame, ids: Sequence[str] = ("transaction_id", "customer_id")
) -> DataFrame:
    """Convert scored rows to a prediction table, where ``probability`` is [P(normal), P(fraud)]."""
    p_fraud = F.col("fraud_probability")
    return scored_df.select(
        *ids, "label", "prediction", F.array(1 - p_fraud, p_fraud).alias("probability")
    )


def promote_version(spark: SparkSession, version_folder: str) -> None:
    """Mark a model version as promoted. The highest promoted version is the one served."""
    storage.write_text(spark, storage.join(version_folder, IN_SERVICE_FILE), "")


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    names = storage.list_names(spark, path)
    return sorted(
        int(name.removeprefix("version="))
        for name in names
        if name.startswith("version=")
    )


def _find_serving_version(spark: SparkSession, path: str) -> str | None:
    folders = (
        storage.join(path, f"version={version}")
        for version in reversed(_list_versions(spark, path))
    )
    return next(
        (
            folder
            for folder in folders
            if storage.exists(spark, storage.join(folder, IN_SERVICE_FILE))
        ),
        None,
    )
