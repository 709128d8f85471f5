"""Test the skew-handling primitives against brute-force reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.profile import table_size
from ledgerlens.primitives.bursts import detect_bursts
from ledgerlens.primitives.joins import (
    fits_broadcast,
    lookup_join,
    materialize_for_size_estimate,
)
from ledgerlens.primitives.layout import repartition_small_input
from ledgerlens.primitives.ordered import (
    get_latest_records,
    with_row_number,
    running_max,
    running_sums,
)
from ledgerlens.primitives.quantiles import DECILES, exact_quantiles
from ledgerlens.primitives.small import create_local_df
from ledgerlens.primitives.storage import materialize
from ledgerlens.sources.tables import load
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def largest_partition_share(df) -> float:
    size = table_size(df).first()
    return size.largest / size.rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 30_000, numPartitions=16).withColumn("key", key)


def test_table_size_counts_only_non_empty_partitions(spark):
    assert table_size(spark.range(12, numPartitions=4).where("id < 5")).first() == (
        5,
        2,
        3,
    )
    assert table_size(spark.range(0)).first() == (0, 0, None)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 20_000).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert_same_rows(
        collect_rows(lookup_join(skewed, lookup_df, ["key"], how)),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_lookup_spreads_hot_and_null_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(0, 20_000).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )
    assert (
        largest_partition_share(
            skewed.join(lookup_df, "key", "left").where("value IS NULL OR id >= 0")
        )
        > 1 / 3
    )
    assert (
        largest_partition_share(
            lookup_join(skewed, lookup_df, ["key"]).where("value IS NULL OR id >= 0")
        )
        < 0.3
    )


def test_lookup_respects_session_broadcast_threshold(spark, skewed, configure):
    lookup_df = spark.range(0, 20_000).select(F.col("id").alias("key"))
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup_df, ["key"], "inner")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "Broadcast" not in get_executed_plan(
        lookup_join(skewed, lookup_df, ["key"], "inner")
    )


def test_small_aggregate_fits_broadcast_after_materialization(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    channel_counts = (
        load(spark, sample_dir, "bank_transactions").groupBy("channel").count()
    )
    assert not fits_broadcast(channel_counts)
    assert fits_broadcast(materialize_for_size_estimate(channel_counts))


def test_repartition_small_input_skips_input_with_enough_files(
    spark, sample_dir, skewed
):
    assert (
        largest_partition_share(
            repartition_small_input(load(spark, sample_dir, "bank_transactions"))
        )
        < 0.2
    )
    multi_file_df = materialize(skewed)
    assert repartition_small_input(multi_file_df) is multi_file_df


@pytest.fixture
def events():
    rng = random.Random(1)
    groups = ["hot", "hot", "hot", None, None, "a", "b", "c"]
    return [
        (
            rng.choice(groups),
            position,
            rng.randrange(9),
            rng.choice([None, None, rng.randrange(position + 1)]),
        )
        for position in range(2000)
    ]


EVENT_SCHEMA = {"group": "string", "place": "int", "amount": "bigint", "mark": "int"}


@pytest.mark.parametrize("ranges", ["one", "many"])
def test_running_aggregates_match_sequential_reference(spark, events, request, ranges):
    if ranges == "many":
        request.getfixturevalue("as_if_large")
    totals = Counter()
    running_totals = Counter()
    seen_marks = defaultdict(list)
    counts = Counter()
    for group, _, amount, _ in events:
        totals[group] += amount
    expected_sums = []
    expected_maxima = []
    expected_row_numbers = []
    for event in reversed(events):
        group, _, amount, _ = event
        running_totals[group] += amount
        counts[group] += 1
        expected_sums.append((*event, running_totals[group], totals[group]))
        expected_row_numbers.append((*event, counts[group]))
    for event in events:
        seen_marks[event[0]] += [] if event[3] is None else [event[3]]
        expected_maxima.append((*event, max(seen_marks[event[0]], default=None)))

    df = create_local_df(spark, events, EVENT_SCHEMA)
    assert_same_rows(
        collect_rows(running_sums(df, ["group"], [-F.col("place")], ["amount"])),
        expected_sums,
    )
    assert_same_rows(
        collect_rows(with_row_number(df, ["group"], [-F.col("place")], "n")),
        expected_row_numbers,
    )
    assert_same_rows(
        collect_rows(running_max(df, ["group"], ["place"], "mark")), expected_maxima
    )


def test_running_sums_split_single_group_across_partitions(spark, as_if_large):
    single_group_df = spark.range(20_000).withColumn("group", F.lit("all"))
    assert (
        largest_partition_share(
            running_sums(single_group_df, ["group"], ["id"], ["id"]).where(
                "id_so_far >= 0"
            )
        )
        < 0.45
    )


def test_running_sums_shuffle_rows_once(spark, as_if_large, capsys):
    df = spark.range(1000).withColumns(
        {"group": F.col("id") % 3, "payload": F.col("id").cast("string")}
    )
    running_sums(df, ["group"], ["id"], ["id"]).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len([exchange for exchange in exchanges if "payload" in exchange]) == 1


def test_get_latest_records_preserves_nulls_in_latest_row(spark):
    rows = [("a", 1, 5, 9), ("a", 2, 4, None), ("a", 2, 3, 1), (None, 1, 1, 1)]
    latest_df = get_latest_records(
        create_local_df(spark, rows, EVENT_SCHEMA), ["group"], ["place", "amount"]
    )
    assert_same_rows(collect_rows(latest_df), [("a", 2, 4, None), (None, 1, 1, 1)])


@pytest.mark.parametrize("size", [1, 2, 11, 4_999, 60_000])
def test_quantiles_are_exact(spark, as_if_large, size):
    rng = random.Random(size)
    columns = {
        "smooth": [rng.lognormvariate(0, 3) for _ in range(size)],
        "tied": [
            rng.choice([-math.inf, 0.0, 0.0, 0.0, 7.0, rng.random()])
            for _ in range(size)
        ],
        "constant": [0.1] * size,
        "absent": [None] * size,
    }
    df = create_local_df(
        spark, zip(*columns.values(), strict=True), dict.fromkeys(columns, "double")
    ).repartition(5)
    probabilities = [Fraction(0), *DECILES, Fraction(1)]
    quantiles_by_column = exact_quantiles(
        df, {name: F.col(name) for name in columns}, probabilities
    )
    assert quantiles_by_column.pop("absent") == []
    for name, quantiles in quantiles_by_column.items():
        sorted_values = sorted(columns[name])
        assert quantiles == [
            sorted_values[max(1, math.ceil(probability * size)) - 1]
            for probability in probabilities
        ]


def test_burst_ends_when_gap_is_exceeded_by_one_microsecond(spark):
    start = datetime(2024, 12, 31, 23, 50, 0, 500_000)
    offsets = [0, 0, 600, 1200, 1800.000001, 1801, 9000]
    rows = [
        (1, start + timedelta(seconds=s), item)
        for s, item in zip(offsets, [5, 5, None, 6, 5, 5, 5], strict=True)
    ]
    df = create_local_df(
        spark,
        [*rows, (None, start, 1), (1, None, 1)],
        {"user": "int", "at": "timestamp_ntz", "item": "int"},
    )
    expected = [(1, rows[0][1], rows[3][1], 4, 2), (1, rows[4][1], rows[5][1], 2, 1)]
    assert_same_rows(
        collect_rows(
            detect_bursts(df, "user", "at", "item", gap_seconds=600, min_events=2)
        ),
        expected,
    )
