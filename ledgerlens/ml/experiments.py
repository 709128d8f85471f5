"""Experiments that train models on labelled data and evaluate them on held-out data.

Only a few metrics per model are collected to the driver. Test rows never leak into training.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.features import FEATURES
from ledgerlens.ml.models import (
    Classifier,
    FraudModel,
    TrainingSet,
    boosted_trees,
    fit_parallelism,
    random_forest,
    with_vector,
)
from ledgerlens.ml.split import assign_fold
from ledgerlens.operators.metrics import evaluate
from ledgerlens.primitives.small import create_local_df
from ledgerlens.session import run_in_parallel

COMPARISON_SCHEMA = {
    "model_name": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "test_fraud": "bigint",
    "auc": "double",
    "detected": "bigint",
    "false_alarms": "bigint",
    "train_ms": "bigint",
}


class EvaluationResult(NamedTuple):
    """A model's evaluation metrics on held-out rows."""

    fraud: int = 0
    normal: int = 0
    auc: float | None = None
    detected: int = 0
    false_alarms: int = 0


def evaluate_models(
    models: Sequence[FraudModel], prepared_df: DataFrame
) -> list[EvaluationResult]:
    """Evaluate models that share their preprocessing on the same prepared rows in a single pass."""
    score_dfs = [
        model.score_prepared(prepared_df).select(
            F.lit(model_id).alias("model"),
            F.col("fraud_probability").alias("score"),
            F.col("label").alias("is_fraud"),
        )
        for model_id, model in enumerate(models)
    ]
    rows = (
        evaluate(reduce(DataFrame.unionByName, score_dfs), ["model"])
        .select("model", *EvaluationResult._fields)
        .collect()
    )
    results_by_model = {row.model: EvaluationResult(*row[1:]) for row in rows}
    return [
        results_by_model.get(model_id, EvaluationResult())
        for model_id in range(len(models))
    ]


def compare_models(
    train_df: DataFrame,
    test_df: DataFrame,
    classifiers: Mapping[str, Classifier],
    parallel: bool = False,
) -> tuple[dict[str, FraudModel], DataFrame]:
    """Return the fitted models and a DataFrame with each model's test metrics and training time.

    Preprocessing is fitted once and shared. Models train sequentially by default, so each ``train_ms``
    measures only that model. ``parallel`` finishes sooner, but its timings include waiting for cores.
    """
    spark = train_df.sparkSession
    training_set = TrainingSet.of(train_df)
    fit_actions = [
        partial(training_set.fit, classifier) for classifier in classifiers.values()
    ]
    actions = [*fit_actions, partial(training_set.prepare, test_df)]
    *models, holdout_df = run_in_parallel(
        spark, actions, at_once=len(actions) if parallel else 1
    )
    rows = [
        (
            name,
            training_set.rows,
            r.fraud + r.normal,
            r.fraud,
            r.auc,
            r.detected,
            r.false_alarms,
            model.train_ms,
        )
        for name, model, r in zip(
            classifiers, models, evaluate_models(models, holdout_df), strict=True
        )
    ]
    return dict(zip(classifiers, models, strict=True)), create_local_df(
        spark, rows, COMPARISON_SCHEMA
    )


def get_top_features(train_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the random forest's most important features, each with its percentage of the impurity reduction."""
    importances = TrainingSet.of(train_df).fit(random_forest()).importances()[:top_n]
    rows = [
        (rank, name, 100 * importance)
        for rank, (name, importance) in enumerate(importances, start=1)
    ]
    return create_local_df(
        train_df.sparkSession,
        rows,
        {"importance_rank": "int", "feature": "string", "importance_pct": "double"},
    )


def tune_forest(
    train_df: DataFrame,
    test_df: DataFrame,
    trees: Sequence[int] = (20, 50),
    depths: Sequence[int] = (4, 8),
    folds: int = 3,
) -> DataFrame:
    """Tune tree count and depth by cross-validation, then refit the best combination and test it once.

    Preprocessing is fitted once per fold and shared across the parameter grid. Ties go to the smaller forest.
    """
    spark = train_df.sparkSession
    param_grid = sorted(product(trees, depths))
    parallelism = fit_parallelism(spark, train_df.count())

    def evaluate_fold(fold: int) -> list[float | None]:
        in_fold = assign_fold(folds) == fold
        training_set = TrainingSet.of(train_df.where(~in_fold))
        if not training_set.rows:
            return [None] * len(param_grid)
        fit_actions = [
            partial(training_set.fit, random_forest(*params)) for params in param_grid
        ]
        *models, holdout_df = run_in_parallel(
            spark,
            [*fit_actions, partial(training_set.prepare, train_df.where(in_fold))],
            parallelism,
        )
        return [result.auc for result in evaluate_models(models, holdout_df)]

    fold_actions = [partial(evaluate_fold, fold) for fold in range(folds)]
    *aucs_by_fold, training_set = run_in_parallel(
        spark, [*fold_actions, partial(TrainingSet.of, train_df)], parallelism
    )
    aucs = dict(
        zip(param_grid, map(list, zip(*aucs_by_fold, strict=True)), strict=True)
    )
    valid_aucs = {
        params: [auc for auc in aucs[params] if auc is not None]
        for params in param_grid
    }
    mean_aucs = {
        params: fmean(valid_aucs[params]) if valid_aucs[params] else None
        for params in param_grid
    }
    best_params = max(
        param_grid,
        key=lambda params: -1 if mean_aucs[params] is None else mean_aucs[params],
    )
    test_auc = _fit_and_evaluate(training_set, random_forest(*best_params), test_df).auc

    rows = [
        (
            *p,
            training_set.rows,
            aucs[p],
            mean_aucs[p],
            p == best_params,
            test_auc if p == best_params else None,
        )
        for p in param_grid
    ]
    schema = {
        "trees": "int",
        "depth": "int",
        "train_rows": "bigint",
        "fold_aucs": "array<double>",
        "mean_auc": "double",
        "is_best": "boolean",
        "test_auc": "double",
    }
    return create_local_df(spark, rows, schema)


def compute_boosting_curve(
    train_df: DataFrame, test_df: DataFrame, rounds: int = 30
) -> DataFrame:
    """Compute train and test log loss after each boosting round from one fit. Losses are null without training rows."""
    spark = train_df.sparkSession
    training_set = TrainingSet.of(train_df)
    model, holdout_df = (
        _fit_and_prepare(training_set, boosted_trees(rounds), test_df)
        if training_set.rows
        else (None, test_df)
    )
    test_rows = holdout_df.count()

    def compute_losses(prepared_df: DataFrame, row_count: int) -> list[float | None]:
        if not row_count or model is None:
            return [None] * rounds
        # MLlib reports the deviance, which is twice the negative log likelihood.
        return [
            deviance / 2
            for deviance in model.classifier.evaluateEachIteration(
                with_vector(prepared_df)
            )
        ]

    train_loss = compute_losses(training_set.prepared, training_set.rows)
    test_loss = compute_losses(holdout_df, test_rows)
    best_index = test_loss.index(min(test_loss)) if test_loss[0] is not None else 0
    rows = [
        (
            n + 1,
            training_set.rows,
            test_rows,
            train_loss[n],
            test_loss[n],
            n == best_index,
        )
        for n in range(rounds)
    ]
    schema = {
        "round_no": "int",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "train_loss": "double",
        "test_loss": "double",
        "is_best": "boolean",
    }
    return create_local_df(spark, rows, schema)


def backtest_by_quarter(labelled_df: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: test each quarter after the first on a model trained on all earlier ones."""
    spark = labelled_df.sparkSession
    quarter_start = F.unix_date(F.trunc("transaction_date", "quarter"))
    counts_df = labelled_df.groupBy(quarter_start.alias("start")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("fraud")
    )
    quarters = sorted(row for row in counts_df.collect() if row.start is not None)

    def evaluate_quarter(index: int) -> tuple:
        test_quarter = quarters[index]
        train_quarters = quarters[:index]
        train_rows = sum(q.rows for q in train_quarters)
        train_fraud = sum(q.fraud for q in train_quarters)
        auc = None
        if 0 < train_fraud < train_rows and 0 < test_quarter.fraud < test_quarter.rows:
            training_set = TrainingSet.of(
                labelled_df.where(quarter_start < test_quarter.start)
            )
            auc = _fit_and_evaluate(
                training_set,
                random_forest(),
                labelled_df.where(quarter_start == test_quarter.start),
            ).auc
        return (
            test_quarter.start,
            train_rows,
            test_quarter.rows,
            test_quarter.fraud,
            auc,
        )

    parallelism = fit_parallelism(spark, sum(q.rows for q in quarters[:-1]))
    rows = run_in_parallel(
        spark,
        [partial(evaluate_quarter, index) for index in range(1, len(quarters))],
        parallelism,
    )
    schema = {
        "quarter_start": "int",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "test_fraud": "bigint",
        "auc": "double",
    }
    return create_local_df(spark, rows, schema).withColumn(
        "quarter_start", F.date_from_unix_date("quarter_start")
    )


def eliminate_features(
    train_df: DataFrame, test_df: DataFrame, steps: int = 5, dropped_per_step: int = 3
) -> DataFrame:
    """Run recursive feature elimination with a random forest and evaluate the model from each step."""
    training_set = TrainingSet.of(train_df)
    features = FEATURES
    models = []
    for _ in range(steps):
        models.append(training_set.fit(random_forest(), features))
        features = [name for name, _ in models[-1].importances()[:-dropped_per_step]]
    rows = [
        (
            step,
            len(model.features),
            [name for name, _ in model.importances()],
            result.auc,
        )
        for step, (model, result) in enumerate(
            zip(
                models,
                evaluate_models(models, training_set.prepare(test_df)),
                strict=True,
            ),
            1,
        )
    ]
    schema = {
        "round_no": "int",
        "feature_count": "int",
        "features": "array<string>",
        "auc": "double",
    }
    return create_local_df(train_df.sparkSession, rows, schema)


def _fit_and_prepare(
    training_set: TrainingSet, classifier: Classifier, test_df: DataFrame
) -> tuple[FraudModel, DataFrame]:
    return tuple(
        run_in_parallel(
            test_df.sparkSession,
            [
                partial(training_set.fit, classifier),
                partial(training_set.prepare, test_df),
            ],
        )
    )


def _fit_and_evaluate(
    training_set: TrainingSet, classifier: Classifier, test_df: DataFrame
) -> EvaluationResult:
    model, holdout_df = _fit_and_prepare(training_set, classifier, test_df)
    return evaluate_models([model], holdout_df)[0]
