import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledgerlens.primitives import storage
from ledgerlens.primitives.small import create_local_df
from ledgerlens.sources import stored
from ledgerlens.sources.stored import StoredTable, adding, upserting
from ledgerlens.sources.tables import publish
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_file_mtimes,
    collect_rows,
)

COUNTER_SCHEMA = {"name": "string", "count": "bigint"}
ENTRY_SCHEMA = {"id": "bigint", "day": "date"}


def test_materialize_writes_to_configured_folder(spark):
    (file,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.shared_folder(spark).removeprefix("file:") in file


def test_only_intermediates_created_in_context_are_deleted_on_exit(spark):
    def get_input_folder(df):
        return df.inputFiles()[0].rsplit("/", 1)[0]

    before_dir = get_input_folder(storage.materialize(spark.range(1)))
    with storage.short_lived_intermediates(spark):
        scoped_dir = get_input_folder(storage.materialize(spark.range(1)))
    after_dir = get_input_folder(storage.materialize(spark.range(1)))
    assert [
        storage.exists(spark, folder) for folder in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://master:7077"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_session(master, None))
    configured_session = make_session(master, "hdfs:///shared")
    assert storage.shared_folder(configured_session) == "hdfs:///shared"
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_publish_overwrites_table_and_limits_file_count(spark, tmp_path):
    path = str(tmp_path / "a table, with an odd name")
    publish(spark.range(100, numPartitions=7), path)
    published_df = publish(spark.range(10, numPartitions=7), path, max_files=2)
    assert sorted(collect_rows(published_df)) == [(row_id,) for row_id in range(10)]
    assert len(published_df.inputFiles()) == 2


def test_publish_rejects_path_with_unrelated_files(spark, tmp_path):
    (tmp_path / "delivery.csv").write_text("id")
    for path in (tmp_path, tmp_path / "delivery.csv"):
        with pytest.raises(FileExistsError, match="delivery.csv"):
            publish(spark.range(1), str(path))
    assert (tmp_path / "delivery.csv").read_text() == "id"


def test_publish_rejects_overwriting_its_own_input(spark, tmp_path):
    published_df = publish(spark.range(5), str(tmp_path))
    with pytest.raises(FileExistsError):
        publish(published_df.where("id > 2"), str(tmp_path))
    assert published_df.count() == 5


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(spark.range(5), path)
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(4, numPartitions=4).where(
                "id < 3 OR raise_error('disk full') IS NULL"
            ),
            path,
        )
    assert spark.read.parquet(path).count() == 5 and [
        folder.name for folder in tmp_path.iterdir()
    ] == ["table"]
    assert publish(spark.range(2), path).count() == 2
    assert len(list(tmp_path.glob("_table.replaced-*/_SUCCESS"))) == 1


def test_bucketed_intermediate_avoids_shuffle_and_leaves_no_catalog_entry(spark):
    bucketed_df = storage.materialize_by(
        spark.range(100).withColumn("key", F.col("id") % 7), "key", 8
    )
    assert (
        "Exchange" not in get_executed_plan(bucketed_df.groupBy("key").count())
        and not spark.catalog.listTables()
    )


def test_merge_strategies_and_time_travel(spark, tmp_path):
    batches = [[("a", 1), (None, 2)], [], [("a", -1), (None, 5), ("b", 1)]]
    expected = {
        "adding": [(None, 7), ("b", 1)],
        "upserting": [("a", -1), (None, 5), ("b", 1)],
    }
    for name, merge_strategy in {
        "adding": adding(["name"], ["count"]),
        "upserting": upserting("name"),
    }.items():
        table = StoredTable(spark, str(tmp_path / name), COUNTER_SCHEMA, merge_strategy)
        assert (table.last_commit(), collect_rows(table.read())) == (-1, [])
        for commit_id, rows in enumerate(batches):
            table.commit(commit_id, create_local_df(spark, rows, COUNTER_SCHEMA))
        assert_same_rows(collect_rows(table.read()), expected[name])
        table.compact()
        assert_same_rows(collect_rows(table.read()), expected[name])
        assert_same_rows(collect_rows(table.read(until=1)), batches[0])
        assert [Path(folder).name for folder in table.superseded()] == [
            "commit=0",
            "commit=1",
            "commit=2",
        ]
        assert all("_snapshots" in file for file in table.read().inputFiles())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTER_SCHEMA)
    table.commit(0, create_local_df(spark, [("kept", 1)], COUNTER_SCHEMA))
    name_expr = F.when(F.col("id") == 3, F.raise_error(F.lit("disk full"))).otherwise(
        "lost"
    )
    failing_df = spark.range(4, numPartitions=4).select(
        name_expr.alias("name"), F.col("id").alias("count")
    )
    with pytest.raises(Exception, match="disk full"):
        table.commit(1, failing_df)
    assert (table.last_commit(), collect_rows(table.read())) == (0, [("kept", 1)])

    table.commit(1, create_local_df(spark, [("half written", 2)], COUNTER_SCHEMA))
    (tmp_path / "commit=1" / "_SUCCESS").unlink()
    assert collect_rows(table.read()) == [("kept", 1)]
    for attempt in ("first", "repeated"):
        table.commit(1, create_local_df(spark, [(attempt, 2)], COUNTER_SCHEMA))
    assert_same_rows(collect_rows(table.read()), [("kept", 1), ("first", 2)])


def test_missing_commit_raises_instead_of_returning_partial_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTER_SCHEMA)
    batch_df = create_local_df(spark, [("a", 1)], COUNTER_SCHEMA)
    with pytest.raises(ValueError, match="cannot take commit 1"):
        table.commit(1, batch_df)
    for commit_id in range(2):
        table.commit(commit_id, batch_df)
    table.compact()
    shutil.rmtree(tmp_path / "commit=0")
    assert table.read().count() == 2
    with pytest.raises(FileNotFoundError, match="no longer has commit 0"):
        table.read(until=0)


def test_append_new_skips_existing_keys_and_prunes_day_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ENTRY_SCHEMA, day="day")
    first_batch = [(1, date(2024, 1, 1)), (2, date(2024, 1, 2)), (3, None)]
    second_batch = [(2, date(2024, 1, 2)), (3, None), (4, None)]
    assert table.append_new(create_local_df(spark, first_batch, ENTRY_SCHEMA), "id")
    assert table.append_new(create_local_df(spark, second_batch, ENTRY_SCHEMA), "id")
    mtimes_before = get_file_mtimes(tmp_path)
    assert not table.append_new(
        create_local_df(spark, first_batch + second_batch[2:], ENTRY_SCHEMA), "id"
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(collect_rows(table.read()), first_batch + second_batch[2:])
    assert (tmp_path / "commit=0" / "day=2024-01-01").is_dir()

    pruned_df = table.read().where(
        stored.build_day_partition_filter(
            create_local_df(spark, second_batch, ENTRY_SCHEMA), "day"
        )
    )
    assert "PartitionFilters: [((day" in get_executed_plan(pruned_df)
    assert sorted(row[0] for row in collect_rows(pruned_df)) == [2, 3, 4]


def test_repeated_commits_trigger_auto_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACTION_CHECK_EVERY", 3)
    table = StoredTable(
        spark, str(tmp_path), COUNTER_SCHEMA, adding(["name"], ["count"])
    )
    for commit_id in range(7):
        table.commit(commit_id, create_local_df(spark, [("a", 1)], COUNTER_SCHEMA))
    assert collect_rows(table.read()) == [("a", 7)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_log_compaction_skips_unchanged_day_partitions(spark, tmp_path, monkeypatch):
    table, entries = StoredTable(spark, str(tmp_path), ENTRY_SCHEMA, day="day"), []
    for days in ([1, 2, None], [2, 3], [3]):
        batch = [
            (len(entries) + n, day and date(2024, 1, day)) for n, day in enumerate(days)
        ]
        table.append(create_local_df(spark, batch, ENTRY_SCHEMA))
        table.compact()
        entries += batch
    assert [
        folder.name for folder in (tmp_path / "_snapshots" / "commit=2").glob("day=*")
    ] == ["day=2024-01-03"]
    superseded = table.superseded()

    monkeypatch.setattr(
        StoredTable,
        "_numbers",
        Mock(side_effect=AssertionError("the steps were listed")),
    )
    table.append(create_local_df(spark, [(9, None)], ENTRY_SCHEMA))
    for folder in superseded:
        shutil.rmtree(folder)
    assert_same_rows(collect_rows(table.read()), [*entries, (9, None)])
