"""Significance tests for AUC differences between models that scored the same transactions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.metrics import filter_evaluable, with_placements
from ledgerlens.operators.score_log import latest_scores, model_pairs
from ledgerlens.primitives.storage import materialize

MODEL_PAIR_KEYS = ("model_a", "model_b")
MIN_P_VALUE = 1e-300


def auc_differences(scores: DataFrame) -> DataFrame:
    """Compare the AUCs of each model pair on their shared transactions using DeLong's paired test.

    A transaction is shared if both models' latest evaluable scores have the same label. AUCs are null if a
    class is absent, the standard error if either has fewer than two rows, and the p-value if that error is 0.
    """
    pairs_df = model_pairs(
        latest_scores(filter_evaluable(scores)), ["transaction_id", "is_fraud"]
    )
    paired_scores_df = materialize(
        pairs_df.select(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
            "is_fraud",
            F.col("a.score").alias("score_a"),
            F.col("b.score").alias("score_b"),
        )
    )
    placements_df = with_placements(
        paired_scores_df, MODEL_PAIR_KEYS, {"below_a": "score_a", "below_b": "score_b"}
    )

    is_fraud = F.col("is_fraud") == 1
    placement_diff = F.col("below_a") - F.col("below_b")
    stats_df = placements_df.groupBy(*MODEL_PAIR_KEYS).agg(
        F.count_if(is_fraud).alias("fraud"),
        F.count_if(~is_fraud).alias("normal"),
        *[
            F.avg(F.when(is_fraud, F.col(f"below_{side}"))).alias(f"below_{side}")
            for side in "ab"
        ],
        F.var_samp(F.when(is_fraud, placement_diff)).alias("among_fraud"),
        F.var_samp(F.when(~is_fraud, placement_diff)).alias("among_normal"),
    )
    n_fraud = F.col("fraud").cast("double")
    n_normal = F.col("normal").cast("double")
    variance = F.try_divide(
        F.col("among_fraud") * n_fraud + F.col("among_normal") * n_normal,
        (n_fraud * n_normal) ** 2,
    )
    auc_df = stats_df.select(
        *MODEL_PAIR_KEYS,
        "fraud",
        "normal",
        *[
            F.try_divide(f"below_{side}", n_normal).alias(f"auc_{side}")
            for side in "ab"
        ],
        (F.col("auc_a") - F.col("auc_b")).alias("difference"),
        F.sqrt(variance).alias("std_error"),
    )
    p_value = erfc(F.abs(F.try_divide("difference", "std_error")) / math.sqrt(2))
    return auc_df.withColumn("p_value", p_value).withColumn(
        "p_value",
        F.when(F.col("p_value") < MIN_P_VALUE, 0.0).otherwise(F.col("p_value")),
    )


def erfc(x: Column) -> Column:
    """Compute the complementary error function for x >= 0 (power series below 2, continued fraction otherwise)."""
    term_indices = F.sequence(F.lit(120), F.lit(1))
    density = F.exp(-x * x) / math.sqrt(math.pi)
    series = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, n: 1 + acc * 2 * x * x / (2 * n + 1)
    )
    fraction = F.aggregate(term_indices, x, lambda acc, n: x + n / (2 * acc))
    return F.when(x < 2, 1 - 2 * x * density * series).otherwise(density / fraction)
