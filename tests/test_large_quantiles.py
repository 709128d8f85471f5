"""Tests that large-table quantiles use sample-based bounds and stay exact regardless of the sample."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ledgerlens.ml.models import TrainingSet
from ledgerlens.primitives import quantiles
from ledgerlens.primitives.small import create_local_df

NUM_ROWS = 6001


@pytest.fixture(autouse=True)
def small_samples(monkeypatch):
    monkeypatch.setattr(quantiles, "GUESSING_ROWS", 2000)


@pytest.mark.parametrize("sampled", [None, "smooth < 0.01", "smooth > 100", "false"])
def test_quantiles_are_exact_with_biased_sample(spark, monkeypatch, sampled):
    rng = random.Random(5)
    columns = {
        "smooth": [rng.lognormvariate(0, 3) for _ in range(NUM_ROWS)],
        "tied": [
            rng.choice([-math.inf, 0.0, 0.0, 0.0, math.inf, rng.random()])
            for _ in range(NUM_ROWS)
        ],
        "constant": [0.1] * NUM_ROWS,
        "rare": [3.0, 1.0, 2.0] + [None] * (NUM_ROWS - 3),
        "absent": [None] * NUM_ROWS,
    }
    input_df = create_local_df(
        spark, zip(*columns.values(), strict=True), dict.fromkeys(columns, "double")
    )
    if sampled:
        monkeypatch.setattr(
            type(input_df), "sample", lambda df, *_, **__: df.where(sampled)
        )
    probabilities = [Fraction(1, 4), quantiles.MEDIAN]
    actual = quantiles.exact_quantiles(
        input_df, {name: F.col(name) for name in columns}, probabilities, NUM_ROWS
    )
    assert actual.pop("absent") == []
    for name, quantile_values in actual.items():
        sorted_values = sorted(value for value in columns[name] if value is not None)
        assert quantile_values == [
            sorted_values[math.ceil(p * len(sorted_values)) - 1] for p in probabilities
        ]


def test_large_training_set_sketches_only_a_sample_for_exact_medians(
    spark, monkeypatch
):
    sample_sizes = []
    original_quantiles = quantiles.approximate_quantiles
    monkeypatch.setattr(
        quantiles,
        "approximate_quantiles",
        lambda df, *args: sample_sizes.append(df.count())
        or original_quantiles(df, *args),
    )
    periods = {name: 2 + index**4 for index, name in enumerate(NUMERIC_FEATURES)}
    numeric_columns = {
        name: (F.col("id") % period).cast("double") for name, period in periods.items()
    }
    constant_columns = dict.fromkeys(CATEGORICAL_FEATURES, F.lit("same")) | {
        "label": F.lit(0.0)
    }
    fill_values = TrainingSet.of(
        spark.range(NUM_ROWS).withColumns(numeric_columns | constant_columns)
    ).preparation.fills
    assert fill_values == {
        name: sorted(n % period for n in range(NUM_ROWS))[NUM_ROWS // 2]
        for name, period in periods.items()
    }
    assert sum(sample_sizes) < NUM_ROWS / 2
