"""Streaming jobs produce the same tables regardless of batch boundaries, input order and restarts."""

import os
import random
import time
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlens.ml.models import TrainingSet, random_forest
from ledgerlens.ml.split import prepare_labelled_rows
from ledgerlens.primitives.small import create_local_df
from ledgerlens.queries import access_sql, deliveries_sql, streams_sql
from ledgerlens.schema import DELIVERY_SCHEMA, SENSITIVE_COLUMNS, TABLE_SCHEMAS
from ledgerlens.sources.streams import stream_table
from ledgerlens.sources.tables import load, table_path
from ledgerlens.streaming import alerts
from ledgerlens.streaming.alerts import CustomerBursts, StreamingScorer
from ledgerlens.streaming.audit import StreamingAuditLog
from ledgerlens.streaming.feedback import OUTCOMES, LabelFeedback
from ledgerlens.streaming.ingest import CurrentVersions, encrypt_feed, ingest_csv
from ledgerlens.streaming.monitors import ChannelRates, DetectionRates, QualityMonitor
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
    run_sql,
    write_csv_files,
)


def simulate_crash_before_commit(
    output_dir: Path, half_written: str | None = None
) -> None:
    """Simulate a crash by deleting the last batch's checkpoint commit and, optionally, its ``_SUCCESS`` file in one table."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    if half_written is not None:
        (output_dir / half_written / f"commit={last_batch_id}" / "_SUCCESS").unlink()


@pytest.fixture
def replay(spark, rough_tables, tmp_path):
    """Stream an edge-case table to a job as four shuffled files, crashing after the second, and return the output folder."""

    def run(table: str, start_query: Callable, half_written: str | None = None) -> str:
        rows = random.Random(3).sample(rough_tables[table], len(rough_tables[table]))
        source_dir = tmp_path / "source"
        output_dir = tmp_path / "output"
        source_dir.mkdir()
        for batch_id, batch in enumerate(batched(rows, len(rows) // 4 + 1)):
            pq.write_table(
                to_arrow_table(batch, TABLE_SCHEMAS[table]),
                source_dir / f"{batch_id}.parquet",
            )
            if batch_id % 2:
                start_query(
                    stream_table(
                        spark, str(source_dir), TABLE_SCHEMAS[table], files_per_batch=1
                    ),
                    str(output_dir),
                ).awaitTermination()
            if batch_id == 1:
                simulate_crash_before_commit(output_dir, half_written)
        return str(output_dir)

    return run


def assert_table_matches_sql(df, statement, data_dir):
    columns, expected = run_sql(statement, data_dir)
    assert expected
    assert_same_rows(collect_rows(df.select(*columns)), expected)


@pytest.mark.parametrize(
    ("job", "table", "half_written", "statement"),
    [
        (ChannelRates, "transaction_feed", None, streams_sql.HOURLY_CHANNEL_RATES),
        (DetectionRates, "score_log", "", streams_sql.WEEKLY_DETECTION_RATES),
        (
            QualityMonitor,
            "transaction_feed",
            "verdicts",
            streams_sql.HOURLY_RULE_RESULTS,
        ),
        (CustomerBursts, "transaction_feed", "alerts", streams_sql.CUSTOMER_BURSTS),
    ],
    ids=["channel rates", "detection rates", "quality", "bursts"],
)
def test_metrics_match_sql_after_out_of_order_input_and_crash(
    spark, replay, rough_dir, job, table, half_written, statement
):
    output_dir = replay(
        table, lambda stream, path: job(spark, path).start(stream), half_written
    )
    assert_table_matches_sql(job(spark, output_dir).read(), statement, rough_dir)


def test_state_store_count_is_independent_of_session_shuffle_partitions(
    spark, rough_dir, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "500"})
    feed = stream_table(
        spark, table_path(rough_dir, "transaction_feed"), DELIVERY_SCHEMA
    )
    query = ChannelRates(spark, str(tmp_path)).start(feed, state_stores=3)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_older_version_never_overwrites_newer_version(spark, replay, rough_dir):
    def compact_and_start(stream, path):
        job = CurrentVersions(spark, path)
        job.table.compact()
        return job.start(stream)

    output_dir = replay("transaction_feed", compact_and_start, "unidentified")
    job = CurrentVersions(spark, output_dir)
    assert_table_matches_sql(job.read(), streams_sql.CURRENT_VERSIONS, rough_dir)
    assert_table_matches_sql(
        job.unidentified.read(),
        "SELECT * FROM transaction_feed WHERE transaction_id IS NULL",
        rough_dir,
    )


def test_requests_are_logged_and_counted_exactly_once(spark, replay, rough_dir):
    grants = load(spark, rough_dir, "role_grants")
    job = StreamingAuditLog(
        spark,
        replay(
            "access_requests",
            lambda stream, path: StreamingAuditLog(spark, path).start(stream, grants),
            "tally",
        ),
    )
    assert_table_matches_sql(job.read(), streams_sql.DAILY_REQUEST_COUNTS, rough_dir)
    assert_table_matches_sql(job.log.read(), access_sql.AUTHORIZED_REQUESTS, rough_dir)


def test_labels_join_scores_regardless_of_arrival_order(
    spark, rough_tables, rough_dir, tmp_path
):
    job = LabelFeedback(spark, str(tmp_path / "output"))
    table_names = ("score_log", "transaction_feed")
    for name in table_names:
        (tmp_path / name).mkdir()
    # A third of the labels arrive before the first score, and a third after the last.
    arrivals = [
        {"transaction_feed": 0},
        {"score_log": 0},
        {"score_log": 1, "transaction_feed": 1},
    ]
    arrivals += [{"score_log": 2}, {"transaction_feed": 2}]
    for batch_id, chunk_indexes in enumerate(arrivals):
        for name, chunk_index in chunk_indexes.items():
            chunk = to_arrow_table(
                rough_tables[name][chunk_index::3], TABLE_SCHEMAS[name]
            )
            pq.write_table(chunk, tmp_path / name / f"{chunk_index}.parquet")
        job.start(
            *(
                stream_table(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
                for name in table_names
            )
        ).awaitTermination()
        if batch_id == 2:
            job.labels.compact()
            simulate_crash_before_commit(tmp_path / "output", "outcomes")
    assert_table_matches_sql(job.read(), streams_sql.SCORE_OUTCOMES, rough_dir)

    counts_sql = ", ".join(
        f"count(*) FILTER (outcome = '{name}') AS \"{name}\""
        for name in (*OUTCOMES, "open")
    )
    rate_sql = "avg((score > 0.5)::INT) FILTER (label = 1) AS detection_rate"
    report_sql = f"SELECT model_name, {counts_sql}, {rate_sql} FROM ({streams_sql.SCORE_OUTCOMES}) GROUP BY 1"
    assert_table_matches_sql(job.report(), report_sql, rough_dir)


def test_late_event_merges_two_bursts(spark, tmp_path):
    job = CustomerBursts(spark, str(tmp_path))
    start = datetime(2025, 1, 1, 23, 50)

    def process_batch(batch_id, minutes_and_ids):
        events = [
            (start + timedelta(minutes=minutes), txn_id)
            for minutes, txn_id in minutes_and_ids
        ]
        job.update(
            create_local_df(
                spark,
                [("c", ts, txn_id, ts.date()) for ts, txn_id in events],
                job.events.columns,
            ),
            batch_id,
        )
        return [
            (row.started_at - start, row.ended_at - start, row.transactions)
            for row in job.read().collect()
        ]

    assert process_batch(0, [(0, "a"), (2, "b"), (4, "c"), (14, "a"), (15, "d")]) == [
        (timedelta(0), timedelta(minutes=4), 3)
    ]
    assert process_batch(1, []) == [(timedelta(0), timedelta(minutes=4), 3)]
    assert process_batch(2, [(9, "e"), (2, "b")]) == [
        (timedelta(0), timedelta(minutes=15), 5)
    ]


def test_rows_scanned_per_batch_stay_bounded_for_always_active_customer(
    spark, tmp_path, monkeypatch
):
    job = CustomerBursts(spark, str(tmp_path))
    start = datetime(2025, 1, 1, 20)
    rows_scanned = []

    def spy_ids_within(events, spans, original_ids_within=alerts._ids_within):
        rows_scanned[-1] += events.count()
        return original_ids_within(events, spans)

    monkeypatch.setattr(alerts, "_ids_within", spy_ids_within)
    for batch_id in range(4):
        # One transaction per minute, plus a duplicate of the first transaction ID in each batch.
        batch = [
            (start + timedelta(minutes=100 * batch_id + n), f"T{100 * batch_id + n}")
            for n in range(100)
        ]
        batch.append((batch[0][0], "T0"))
        rows_scanned.append(0)
        job.update(
            create_local_df(
                spark,
                [("c", ts, txn_id, ts.date()) for ts, txn_id in batch],
                job.events.columns,
            ),
            batch_id,
        )
    assert collect_rows(job.read()) == [
        ("c", start, start + timedelta(minutes=399), 400)
    ]
    assert max(rows_scanned) <= 110


def test_scorer_reuses_model_across_restarts(spark, replay, rough_dir):
    history_df = load(spark, rough_dir, "bank_transactions")
    # The second training set has inverted labels, so retraining on restart would change the predictions.
    training_dfs = iter(
        [history_df, history_df.withColumn("is_fraud", 1 - history_df.is_fraud)]
    )
    output_dir = replay(
        "transaction_feed",
        lambda stream, path: StreamingScorer(spark, path).start(
            stream, next(training_dfs)
        ),
        "alerts",
    )

    job = StreamingScorer(spark, output_dir)
    model = TrainingSet.of(prepare_labelled_rows(history_df)).fit(random_forest())
    expected_df = model.score(load(spark, rough_dir, "transaction_feed")).select(
        *job.predictions.columns
    )
    assert_same_rows(collect_rows(job.read()), collect_rows(expected_df))
    assert job.alerts.read().count() > 0
    assert_same_rows(
        collect_rows(job.alerts.read()),
        collect_rows(expected_df.where("prediction = 1")),
    )


def test_each_csv_file_is_ingested_exactly_once(
    spark, rough_tables, rough_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    table_dir = tmp_path / "table"
    lines = rough_tables["export_lines"]
    write_csv_files([line for line in lines if line["file_name"] < "m"], landing_dir)
    ingest_csv(
        spark, str(landing_dir), str(table_dir), files_per_batch=3
    ).awaitTermination()
    simulate_crash_before_commit(table_dir)
    write_csv_files([line for line in lines if line["file_name"] >= "m"], landing_dir)
    a_year_ago = time.time() - 365 * 86_400
    os.utime(landing_dir / "reordered.csv", (a_year_ago, a_year_ago))
    for _ in range(2):
        ingest_csv(
            spark, str(landing_dir), str(table_dir), files_per_batch=3
        ).awaitTermination()
    assert_matches_sql(
        spark.read.parquet(str(table_dir)), deliveries_sql.TYPED_RECORDS, rough_dir
    )
