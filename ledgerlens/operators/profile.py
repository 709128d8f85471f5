"""Data profiling: table and column statistics, correlation with the fraud label, and feature drift."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.values import FLOATING_TYPES, is_numeric, present, sum_or_zero
from ledgerlens.primitives.layout import repartition_small_input
from ledgerlens.primitives.ordered import unpivot_features
from ledgerlens.primitives.quantiles import DECILES, bin_number, exact_quantiles
from ledgerlens.primitives.small import create_local_df
from ledgerlens.session import run_in_parallel

# Lower bound on bin fractions, to avoid log(0) for empty bins.
MIN_BIN_FRACTION = 0.0001


def table_size(df: DataFrame) -> DataFrame:
    """Return one row with the total ``rows``, non-empty ``partitions`` and ``largest`` partition's row count."""
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    return partition_counts_df.agg(
        sum_or_zero("count").alias("rows"),
        F.count("*").alias("partitions"),
        F.max("count").alias("largest"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's total, missing and exact distinct counts, numeric range and mean, and max length."""

    def to_value_struct(name: str, data_type: str) -> Column:
        value = present(name, data_type)
        # Longs and decimals can lose precision as doubles, so keep their string form as well.
        text = F.lit(None) if data_type in (*FLOATING_TYPES, "int") else value
        number = value if is_numeric(data_type) else F.lit(None)
        return F.struct(
            text.cast("string").alias("text"), number.cast("double").alias("number")
        )

    long_df = unpivot_features(
        repartition_small_input(df),
        {name: to_value_struct(name, data_type) for name, data_type in df.dtypes},
    )
    counts_df = (
        long_df.select("feature", "value.*")
        .groupBy("feature", "text", "number")
        .count()
    )
    is_present = F.col("text").isNotNull() | F.col("number").isNotNull()
    count, number = F.col("count"), F.col("number")
    return (
        _add_feature_placeholders(counts_df, df.columns)
        .groupBy(F.col("feature").alias("column_name"))
        .agg(
            sum_or_zero(count).alias("total"),
            sum_or_zero(F.when(~is_present, count)).alias("missing"),
            F.count_if(is_present).alias("distinct_values"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (F.sum(number * count) / F.sum(F.when(number.isNotNull(), count))).alias(
                "mean_value"
            ),
            F.max(F.when(number.isNull(), F.length("text"))).alias("max_length"),
        )
    )


def label_correlation(
    labelled_df: DataFrame, features: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Compute each numeric feature's mean per class and its Pearson correlation with the binary label."""
    long_df = unpivot_features(
        labelled_df,
        {name: present(F.col(name).cast("double")) for name in features},
        keep=[label_col],
    )
    value, label = F.col("value"), F.col(label_col)
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    r = F.try_divide(
        F.covar_pop(value, label), F.stddev_pop(value) * F.stddev_pop(label)
    )
    return (
        _add_feature_placeholders(long_df.where(value.isNotNull()), features)
        .groupBy("feature")
        .agg(
            F.count(value).alias("rows_used"),
            F.avg(F.when(label == 1, value)).alias("mean_fraud"),
            F.avg(F.when(label == 0, value)).alias("mean_normal"),
            F.when(has_variance, F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)).alias(
                "correlation"
            ),
        )
    )


def population_stability(
    history: DataFrame,
    recent: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between historical and recent data.

    Numeric features are binned by exact historical deciles and categorical ones by value; missing values
    get their own bin. By convention, PSI below 0.1 is stable and above 0.25 calls for retraining.
    """
    spark: SparkSession = history.sparkSession
    numeric_exprs = {name: present(F.col(name).cast("double")) for name in numeric_cols}
    bin_edges, history_count, recent_count = run_in_parallel(
        spark,
        [
            lambda: exact_quantiles(history, numeric_exprs, DECILES),
            history.count,
            recent.count,
        ],
    )
    bin_exprs = {name: F.col(name) for name in categorical_cols}
    bin_exprs |= {
        name: bin_number(value, bin_edges[name]).cast("string")
        for name, value in numeric_exprs.items()
    }

    def bin_fraction(count_col: str, total_count: int) -> Column:
        fraction = F.try_divide(count_col, F.lit(total_count))
        return F.when(fraction < MIN_BIN_FRACTION, MIN_BIN_FRACTION).otherwise(fraction)

    p = bin_fraction("history_rows", history_count)
    q = bin_fraction("recent_rows", recent_count)
    counts_df = compare_value_counts(
        unpivot_features(history, bin_exprs), unpivot_features(recent, bin_exprs)
    )
    return (
        _add_feature_placeholders(counts_df, bin_exprs)
        .groupBy("feature")
        .agg(
            F.count("history_rows").alias("bins"),
            F.sum((q - p) * F.log(q / p)).alias("psi"),
        )
    )


def compare_value_counts(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Count the occurrences of each (``feature``, ``value``) pair in two long-format DataFrames."""
    combined_df = history.withColumn("recent", F.lit(False)).unionByName(
        recent.withColumn("recent", F.lit(True))
    )
    return combined_df.groupBy("feature", "value").agg(
        F.count_if(~F.col("recent")).alias("history_rows"),
        F.count_if("recent").alias("recent_rows"),
    )


def _add_feature_placeholders(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add a null placeholder row per feature so that features with no values are still reported."""
    placeholders_df = create_local_df(
        df.sparkSession, [(name,) for name in features], {"feature": "string"}
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)
