"""Handle class imbalance in fraud training data with class weights or SMOTE oversampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.ml.neighbours import nearest_neighbours
from ledgerlens.ml.split import SEED
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.layout import get_shuffle_partitions
from ledgerlens.primitives.ordered import running_sums
from ledgerlens.primitives.small import create_local_df
from ledgerlens.primitives.storage import materialize

# Maximum synthetic rows per batch, so that a heavily duplicated fraud row is spread across tasks.
RUN_LENGTH = 100_000

SYNTHETIC_ROW_SCHEMA = {
    "sample_no": "bigint",
    "label": "double",
    "base": "array<double>",
    "neighbour": "array<double>",
    "gap": "double",
    "features": "array<double>",
}


def count_rows_by_class(labelled_df: DataFrame) -> tuple[int, int]:
    """Return the normal and fraud row counts."""
    return tuple(
        labelled_df.agg(
            *[F.count_if(F.col("label") == label) for label in (0, 1)]
        ).first()
    )


def with_class_weights(
    labelled_df: DataFrame, n_normal: int, n_fraud: int
) -> DataFrame:
    """Add a balanced ``weight`` column, so each class present sums to an equal share of the row count."""
    n_classes = (n_normal > 0) + (n_fraud > 0)
    class_size = F.when(F.col("label") == 1, n_fraud).otherwise(n_normal)
    return labelled_df.withColumn(
        "weight",
        F.try_divide(F.lit(n_normal + n_fraud), class_size.cast("bigint") * n_classes),
    )


def generate_smote_samples(
    prepared_df: DataFrame, n_fraud: int, n_samples: int, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Generate ``n_samples`` fraud rows with SMOTE (Chawla et al., JAIR 16, 2002), or none if ``n_fraud < 2``.

    Each sample interpolates by a random fraction ``gap`` from a ``base`` fraud row to a ``neighbour`` among
    its ``k`` nearest. Samples are allocated evenly across the ``n_fraud`` base rows. Random values are hashes
    of the seed and ``sample_no``, so task retries produce identical rows.
    """
    if n_fraud < 2 or n_samples <= 0:
        return create_local_df(prepared_df.sparkSession, [], SYNTHETIC_ROW_SCHEMA)

    # Deduplicate fraud rows by feature vector. Each point's id is the number of fraud rows that precede it.
    distinct_fraud = (
        prepared_df.where(F.col("label") == 1)
        .groupBy("features")
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = running_sums(
        distinct_fraud,
        [],
        [F.xxhash64("features", F.lit(seed)), "features"],
        ["copies"],
    )
    points = materialize(
        cumulative_counts.select(
            (F.col("copies_so_far") - F.col("copies")).alias("id"), "copies", "features"
        )
    )

    def count_samples_before(row_index: Column) -> Column:
        return row_index * (n_samples // n_fraud) + F.least(
            row_index, F.lit(n_samples % n_fraud)
        )

    first_sample = count_samples_before(F.col("id")) + 1
    last_sample = count_samples_before(F.col("id") + F.col("copies"))
    base_points = _with_nearest_neighbours(points, k, seed).where(
        first_sample <= last_sample
    )
    batch_starts = F.explode(F.sequence(first_sample, last_sample, F.lit(RUN_LENGTH)))
    batches = base_points.select(
        "base", "pool", last_sample.alias("last"), batch_starts.alias("first")
    )
    batches = batches.repartition(
        get_shuffle_partitions(prepared_df.sparkSession), "first"
    )
    sample_numbers = F.sequence(
        "first", F.least(F.col("first") + RUN_LENGTH - 1, "last")
    )
    return _interpolate_samples(
        batches.select(F.explode(sample_numbers).alias("sample_no"), "base", "pool"),
        seed,
    )


def build_balanced_dataset(
    prepared_df: DataFrame, synthetic_df: DataFrame
) -> DataFrame:
    """Union the original and synthetic rows. ``sample_no`` is null for the original rows."""
    return synthetic_df.unionByName(prepared_df, allowMissingColumns=True)


def _with_nearest_neighbours(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Return each point with a ``pool`` of its ``k`` nearest fraud feature vectors, listing its own duplicates first."""
    neighbour_lookup = points.select(
        F.col("id").alias("neighbour_id"), "copies", "features"
    )
    neighbours = lookup_join(
        nearest_neighbours(points, points.count(), k, seed),
        neighbour_lookup,
        ["neighbour_id"],
        "inner",
    )
    self_matches = points.select(
        "id",
        F.col("id").alias("neighbour_id"),
        F.lit(-1.0).alias("distance"),
        "copies",
        "features",
    )
    entry = F.struct("distance", "neighbour_id", "copies", "features")
    neighbour_lists = (
        neighbours.unionByName(self_matches)
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(entry)).alias("nearest"))
    )

    def expand_duplicates(point: Column, index: Column) -> Column:
        available_copies = point["copies"] - (index == 0).cast("int")
        return F.array_repeat(
            point["features"], F.least(available_copies, F.lit(k)).cast("int")
        )

    return neighbour_lists.select(
        "id",
        F.col("nearest")[0]["copies"].alias("copies"),
        F.col("nearest")[0]["features"].alias("base"),
        F.slice(F.flatten(F.transform("nearest", expand_duplicates)), 1, k).alias(
            "pool"
        ),
    )


def _interpolate_samples(samples: DataFrame, seed: int) -> DataFrame:
    def draw_uniform(salt: str) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(salt), "sample_no"), 11
        ) / float(1 << 53)

    neighbour = F.get(
        "pool", F.floor(draw_uniform("neighbour") * F.size("pool")).cast("int")
    )
    sampled_pairs = samples.select(
        "sample_no",
        F.lit(1.0).alias("label"),
        "base",
        neighbour.alias("neighbour"),
        draw_uniform("gap").alias("gap"),
    )
    return sampled_pairs.withColumn(
        "features",
        F.zip_with("base", "neighbour", lambda a, b: a + F.col("gap") * (b - a)),
    )
