"""Feature preprocessing for the models: category indexing, imputation, vector assembly and scaling."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)
from ledgerlens.functions.values import (
    finite_or_default,
    matching_condition_names,
    present,
)
from ledgerlens.ml.categories import INDEX_COLUMNS, CategoryIndex
from ledgerlens.primitives import storage
from ledgerlens.primitives.ordered import unpivot_features
from ledgerlens.primitives.quantiles import (
    MEDIAN,
    approximate_quantiles,
    exact_quantiles,
)
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.tables import publish, read_table

STATISTICS_FILE = "statistics.json"
ROUNDING_BITS = 34


class Scale(NamedTuple):
    mean: float
    deviation: float

    def apply(self, value: Column) -> Column:
        """Return the z-score, or 0 for non-null values if the standard deviation is 0.

        An infinite value in the fitted data makes the standard deviation NaN, and therefore every result.
        """
        if self.deviation == 0:
            return F.when(value.isNotNull(), 0.0)
        return (value - self.mean) / self.deviation

    def steadied(self) -> Self:
        """Round off floating-point noise from summation order, using a step far below the standard deviation.

        Values whose squares overflow cannot be scaled and are treated as having zero variance.
        """
        step = math.ldexp(1, math.frexp(self.deviation)[1] - ROUNDING_BITS)
        if not (
            0 < self.deviation < math.inf and step and math.isfinite(self.mean / step)
        ):
            return Scale(0.0, 0.0)
        return Scale(
            round(self.mean / step) * step, round(self.deviation / step) * step
        )


def clean_numeric_columns(columns: Sequence[str]) -> dict[str, Column]:
    return {name: present(F.col(name).cast("double")) for name in columns}


def fit_medians(
    rows: DataFrame,
    values: Mapping[str, Column],
    exact: bool = False,
    row_count: int = 0,
) -> dict[str, float]:
    """Return each expression's lower median (never interpolated), or 0 if it has no values.

    The approximate median takes one scan and has a rank error of at most 0.05%; the exact median takes two.
    """
    quantile_fn = (
        partial(exact_quantiles, row_count=row_count)
        if exact
        else approximate_quantiles
    )
    return {
        name: quantiles[0] if quantiles else 0.0
        for name, quantiles in quantile_fn(rows, values, [MEDIAN]).items()
    }


def fill_missing(rows: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Impute nulls and NaNs, preserving column types, and list each row's imputed columns in ``filled_columns``."""
    dtypes = dict(rows.dtypes)
    values = {name: present(name, dtypes[name]) for name in fill_values}
    imputed = {
        name: F.coalesce(value, F.lit(fill_values[name]).cast(dtypes[name]))
        for name, value in values.items()
    }
    return rows.withColumns(
        {
            **imputed,
            "filled_columns": matching_condition_names(
                {n: v.isNull() for n, v in values.items()}
            ),
        }
    )


def fit_scales(rows: DataFrame, values: Mapping[str, Column]) -> dict[str, Scale]:
    """Compute each expression's mean and sample standard deviation, ignoring nulls."""
    # Detect constants by min/max, since merging partial variances can give them a standard deviation of 1e-17.
    stddev_expr = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
    statistics = (
        unpivot_features(rows, values)
        .groupBy("feature")
        .agg(F.avg("value"), stddev_expr)
        .collect()
    )
    scales = {
        name: Scale(mean or 0.0, stddev or 0.0) for name, mean, stddev in statistics
    }
    return {name: scales.get(name, Scale(0.0, 0.0)) for name in values}


def standardise(rows: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace the columns with their z-scores. Nulls and NaNs become null."""
    values = clean_numeric_columns(list(scales))
    return rows.withColumns(
        {name: scale.apply(values[name]) for name, scale in scales.items()}
    )


def assemble(rows: DataFrame, categories: CategoryIndex) -> DataFrame:
    """Add ``features_raw``: the unimputed, unscaled features in vector order, with NaN for missing values."""
    numeric_cols = [
        F.coalesce(F.col(name).cast("double"), F.lit(math.nan))
        for name in NUMERIC_FEATURES
    ]
    index_cols = [F.col(f"{name}_idx").cast("double") for name in CATEGORICAL_FEATURES]
    return categories.apply(rows).select(
        *rows.columns, F.array(*numeric_cols, *index_cols).alias("features_raw")
    )


@dataclass(frozen=True)
class Preparation:
    """Category indexes, fill values and scales fitted on the training data and applied unchanged to other data.

    Infinite values are treated as missing, since a single one would invalidate the feature's scale.
    """

    categories: CategoryIndex
    fills: dict[str, float]
    scales: dict[str, Scale]

    @classmethod
    def fit(cls, train_df: DataFrame, row_count: int = 0) -> Self:
        """Fit the preprocessor. ``train_df`` is scanned several times, so it should be cheap to read.

        Medians are exact because sketch results depend on merge order and would make the model nondeterministic.
        Passing ``row_count`` speeds up the median computation without changing the result.
        """
        numeric_cols = {name: finite_or_default(name) for name in NUMERIC_FEATURES}
        fit_tasks = [
            partial(CategoryIndex.fit, train_df),
            partial(fit_medians, train_df, numeric_cols, True, row_count),
        ]
        categories, fill_values = run_in_parallel(train_df.sparkSession, fit_tasks)
        scales = fit_scales(categories.apply(train_df), _filled_slots(fill_values))
        return cls(
            categories,
            fill_values,
            {name: scale.steadied() for name, scale in scales.items()},
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, an array of the imputed and scaled features. Input columns are unchanged."""
        return self.categories.apply(rows).select(*rows.columns, self._features)

    def slots(self, names: Sequence[str] = FEATURES, scaled: bool = True) -> Column:
        """Return the imputed features as an array column. Categories must already be indexed."""
        imputed = _filled_slots(self.fills)
        return F.array(
            *[
                self.scales[name].apply(imputed[name]) if scaled else imputed[name]
                for name in names
            ]
        )

    @cached_property
    def _features(self) -> Column:
        return self.slots().alias("features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessor. The statistics file is written last and acts as a completion marker."""
        if self.categories.table is not None:
            publish(self.categories.table, storage.join(path, "categories"))
        statistics = {
            "category_sizes": self.categories.sizes,
            "categories": self.categories.inline,
            "fills": self.fills,
            "scales": self.scales,
        }
        storage.write_text(
            spark, storage.join(path, STATISTICS_FILE), json.dumps(statistics, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        statistics = json.loads(
            storage.read_text(spark, storage.join(path, STATISTICS_FILE))
        )
        sizes = statistics["category_sizes"]
        inline = statistics["categories"]
        has_table = len(inline) < len(sizes)
        table = (
            read_table(spark, storage.join(path, "categories"), INDEX_COLUMNS)
            if has_table
            else None
        )
        scales = {name: Scale(*params) for name, params in statistics["scales"].items()}
        return cls(CategoryIndex(sizes, inline, table), statistics["fills"], scales)


def _filled_slots(fill_values: Mapping[str, float]) -> dict[str, Column]:
    numeric_cols = {
        name: finite_or_default(name, fill_values[name]) for name in NUMERIC_FEATURES
    }
    return numeric_cols | {
        name: F.col(f"{name}_idx").cast("double") for name in CATEGORICAL_FEATURES
    }
