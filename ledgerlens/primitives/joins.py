"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.primitives.layout import estimated_bytes, get_shuffle_partitions
from ledgerlens.primitives.storage import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
# Keys beyond this limit each hold under 0.4% of the rows, which AQE skew handling can absorb.
MAX_SALTED_KEYS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to get an accurate size estimate, unless it can already be broadcast.

    Use this for results likely to be much smaller than their input, since Spark estimates an aggregate
    to be as large as its input. If the materialized result is small, it is broadcast and the other side
    of the join avoids a shuffle.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key. ``how`` is left, inner, semi or anti.

    A small lookup table is broadcast. Otherwise, hot keys (including null) are detected by sampling and
    salted across the shuffle partitions, with their lookup rows replicated for each salt. Sampling affects
    only partitioning, never the result. If ``df`` is expensive to compute, pass a cheaper DataFrame with
    the same keys as ``sample_from``.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)

    column_types = dict(df.dtypes)
    key_hash = F.xxhash64(*[F.col(name).cast(column_types[name]) for name in on])
    key_hashes = (df if sample_from is None else sample_from).select(
        key_hash.alias("key_hash")
    )
    sample_counts = (
        key_hashes.sample(SAMPLE_FRACTION, seed=0).groupBy("key_hash").count()
    )
    hot_keys = (
        sample_counts.where(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    if not hot_keys:
        return df.join(lookup_df, on, how)

    num_salts = F.when(
        key_hash.isin([row.key_hash for row in hot_keys]),
        get_shuffle_partitions(df.sparkSession),
    ).otherwise(1)
    # Derive the salt from the input partition ID so a retried task sends each row to the same shuffle partition.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
