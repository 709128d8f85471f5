"""Tests that results are unchanged when part of every shuffle is lost and recomputed."""

import pytest

from ledgerlens.queries import (
    access,
    analytics,
    deliveries,
    features,
    protection,
    quality,
    scores,
)
from ledgerlens.schema import TABLE_SCHEMAS
from ledgerlens.sources.tables import load, table_path
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rough_in_many_files(spark, rough_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("many-files"))
    for name in TABLE_SCHEMAS:
        load(spark, rough_dir, name).repartition(5).write.parquet(
            table_path(output_dir, name)
        )
    return output_dir


def simulate_executor_loss(spark) -> int:
    """Remove all cached blocks and every second map output of each shuffle. Return the number of outputs removed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager = spark_env.blockManager()
    removed_count = 0
    shuffles = tracker.shuffleStatuses().toList()
    for index in range(shuffles.size()):
        shuffle = shuffles.apply(index)
        for map_index in range(0, len(shuffle._2().mapStatuses()), 2):
            shuffle._2().removeMapOutput(map_index, block_manager.shuffleServerId())
            removed_count += 1
    tracker.incrementEpoch()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
    return removed_count


@pytest.mark.parametrize(
    "query",
    [
        access.customer_access_report,
        access.role_at_request_time,
        analytics.customer_velocity,
        deliveries.csv_schema_inference,
        features.prepared_features,
        protection.decrypt_archive,
        quality.duplicate_transaction_ids,
        scores.model_quality_by_channel,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_same_rows_after_executor_loss(
    spark, rough_in_many_files, as_if_large, query
):
    result_df = query(spark, rough_in_many_files)
    expected = result_df.collect()
    assert expected and simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)
