import hashlib
import json
import math
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm.mixing import MixConfig, mix, plan_mix, compute_source_targets
from ledgerlens.primitives.small import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_records, collect_rows

ROWS = [
    *(
        (n, generate_text(n, 5 + n % 11), "hot" if n % 3 else "ab"[n % 2])
        for n in range(100, 700)
    ),
    *((doc_id, text, None) for doc_id, text in make_edge_case_rows()[:-1]),
    (1000, None, "without words"),
]
RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def compute_targets(spark, sizes, config):
    sizes_df = create_local_df(
        spark, sizes.items(), {"source": "string", "source_size": "bigint"}
    )
    return {
        row["source"]: row["target"]
        for row in collect_records(compute_source_targets(sizes_df, config))
    }


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Z, a, é and null have weights 5, 2, 1 and 5. Z is capped immediately, null after one redistribution, a after two.
    sizes = {"é": 700, None: 200, "a": 150, "Z": 10}
    assert compute_targets(spark, sizes, RECIPE) == pytest.approx(
        {"Z": 20, "a": 300, "é": 870, None: 400}
    )
    per_source_config = MixConfig({"é": 3, None: 1}, budget=0.5)
    assert compute_targets(spark, sizes, per_source_config) == pytest.approx(
        {"Z": 0, "a": 0, "é": 397.5, None: 132.5}
    )


def test_sources_meet_targets_and_are_interleaved_proportionally(spark, as_if_large):
    docs = make_documents_df(spark, ROWS)
    plan = collect_records(plan_mix(docs, RECIPE))
    assert_same_rows(
        [(row["doc_id"], row["size"]) for row in plan],
        [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in ROWS],
    )
    budget = 1.5 * sum(row["size"] for row in plan)
    by_source = defaultdict(list)
    for row in plan:
        assert row["taken"] <= row["size"] * len(row["positions"]) <= 2 * row["size"]
        by_source[row["source"]].append(row)
    max_doc_size = max(row["size"] for row in plan)
    for rows in by_source.values():
        target = rows[0]["target"]
        assert sum(row["taken"] for row in rows) == math.floor(target)
        assert (
            sum(row["taken"] < row["size"] * len(row["positions"]) for row in rows) <= 1
        )
        first_half_size = sum(
            row["size"]
            for row in rows
            for position in row["positions"]
            if position < budget / 2
        )
        assert abs(first_half_size - target / 2) <= max_doc_size

    stream = sorted(
        (
            position,
            min(row["size"], row["taken"] - epoch * row["size"]),
            row["size"],
            row["doc_id"],
        )
        for row in plan
        for epoch, position in enumerate(row["positions"])
    )
    assert [position for position, *_ in stream] == [
        0,
        *(position + taken for position, taken, *_ in stream[:-1]),
    ]
    assert budget - len(by_source) < stream[-1][0] + stream[-1][1] <= budget

    mixed_rows = collect_rows(mix(docs.repartition(7), RECIPE))
    assert [row[0] for row in mixed_rows] == [
        doc_id for _, taken, size, doc_id in stream if 2 * taken >= size
    ]
    assert Counter(mixed_rows).keys() <= set(collect_rows(docs))


def simulate_fair_queue(rows, targets, epochs):
    """Return (doc_id, words taken, positions) per document by simulating fair queuing with one queue per source."""

    def shuffle_key(row):
        key_json = json.dumps(
            {"seed": 0, "doc_id": row[0], "col3": row[2]}, separators=(",", ":")
        )
        return hashlib.md5(
            (key_json + hashlib.md5(row[1].encode()).hexdigest()).encode()
        ).digest()

    entries = []
    for source, target in targets.items():
        cumulative_words = 0
        for row in (
            sorted((row for row in rows if row[2] == source), key=shuffle_key) * epochs
        ):
            if length := min(
                len(row[1].split()), math.floor(target) - cumulative_words
            ):
                cumulative_words += length
                entries.append(
                    (cumulative_words / target, shuffle_key(row), row[0], length)
                )
    taken, positions = Counter(), defaultdict(list)
    for *_, doc_id, length in sorted(entries):
        positions[doc_id].append(taken.total())
        taken[doc_id] += length
    return [(doc_id, taken[doc_id], positions[doc_id]) for doc_id, *_ in rows]


def test_plan_matches_reference_fair_queue_with_ties_and_long_document(spark):
    rows = [
        *((n, generate_text(n, 10), "ab"[n % 2]) for n in range(200)),
        (200, generate_text(200, 1000), "c"),
    ]
    plan = collect_records(
        plan_mix(
            make_documents_df(spark, rows),
            MixConfig({"a": 9, "b": 9, "c": 4}, budget=1.5, max_epochs=2),
        )
    )
    targets = {row["source"]: row["target"] for row in plan}
    assert targets == pytest.approx(
        {"a": 4500 * 9 / 22, "b": 4500 * 9 / 22, "c": 4500 * 4 / 22}
    )
    assert_same_rows(
        [(row["doc_id"], row["taken"], row["positions"]) for row in plan],
        simulate_fair_queue(rows, targets, 2),
    )
    assert [row["taken"] for row in plan if row["source"] == "c"] == [818]


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(mix(make_documents_df(spark, []), RECIPE))


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig(weights=(1, -1))
