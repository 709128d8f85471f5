"""Tests for passage-level and byte-level substring deduplication."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.arrays import RaggedArray
from ledgerlens.llm.run_index import TERMINATOR, RunIndex
from ledgerlens.llm.substring_dedup import remove_repeated_passages
from ledgerlens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_records

STRINGS = st.lists(
    st.lists(st.sampled_from([b"a", b"b", b"\x00", b"ab" * 9]), max_size=14).map(
        b"".join
    ),
    min_size=1,
)


def make_repetitive_rows() -> list[tuple]:
    """Build documents that share a passage, near-duplicates, and texts with a two-word vocabulary."""
    rng = random.Random(0)
    passage = generate_text(20, 45)
    original = generate_text(21, 150)
    return [
        *(
            (
                100 + n,
                f"{generate_text(30 + n, n % 9)} {passage} {generate_text(90 + n, n % 7)}",
            )
            for n in range(40)
        ),
        *((200 + n, apply_random_edits(original, n, n % 4)) for n in range(20)),
        *((300 + n, " ".join(rng.choices("ab", k=60))) for n in range(10)),
    ]


def build_run_index(strings: list[bytes]) -> tuple[list[bytes], RunIndex]:
    counts = Counter(strings)
    return list(counts), RunIndex.build(
        RaggedArray.from_binary(pa.array(list(counts))), np.array(list(counts.values()))
    )


@settings(deadline=None, database=None)
@given(STRINGS)
def test_runs_decode_to_burrows_wheeler_transform(strings):
    distinct, index = build_run_index(strings)
    suffixes = [
        (s[i:], distinct.index(s), s[i - 1] if i else TERMINATOR)
        for s in strings
        for i in range(len(s) + 1)
    ]
    assert np.repeat(index.heads, index.lengths).tolist() == [
        symbol for *_, symbol in sorted(suffixes)
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(STRINGS)
def test_matching_statistics_equal_longest_repeat_lengths(strings):
    distinct, index = build_run_index(strings)
    counts = Counter(
        s[start:end]
        for s in strings
        for start in range(len(s))
        for end in range(start + 1, len(s) + 1)
    )
    statistics = index.matching_statistics()
    for row, string in enumerate(distinct):
        expected = [
            sum(counts[string[i:end]] > 1 for end in range(i + 1, len(string) + 1))
            for i in range(len(string))
        ]
        assert statistics[row].tolist() == [*expected, 0]


def test_duplicates_do_not_increase_index_size():
    text = generate_text(0, 200).encode()
    assert (
        len(build_run_index([text] * 1000)[1].heads)
        == len(build_run_index([text])[1].heads)
        < len(text) / 2
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"window": 7, "block_bytes": 2000, "depth": 3},
        {"window": 1, "block_bytes": 5000, "counters_per_word": 0.001},
    ],
    ids=["defaults", "many blocks", "saturated sketch"],
)
def test_removes_repeated_passages_from_all_but_first_document(spark, options):
    rows = make_edge_case_rows() + make_repetitive_rows()
    records = collect_records(
        remove_repeated_passages(make_documents_df(spark, rows), **options)
    )
    actual = [
        (
            r["doc_id"],
            r["n_words"],
            r["n_removed"],
            b" ".join(r["text"].encode().split()),
        )
        for r in records
    ]
    assert_same_rows(
        actual, brute_force.remove_duplicate_passages(rows, options.get("window", 50))
    )


def test_preserves_whitespace_in_retained_text(spark):
    docs_df = make_documents_df(spark, [(1, "a b\nc"), (2, " x\t\ta  b c\n\ny z ")])
    actual = {
        row["doc_id"]: row
        for row in collect_records(remove_repeated_passages(docs_df, window=3))
    }
    assert (actual[1]["text"], actual[2]["text"]) == ("a b\nc", " x\t\ty z ")
    assert actual[2]["spans"] == [{"start": 4, "end": 12}]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"length": 41, "hot_count": 5, "block_bytes": 2000, "shard_bytes": 4000},
        {"length": 9, "hot_count": 1},
    ],
    ids=["defaults", "many blocks and shards", "all anchors hot"],
)
def test_removes_all_occurrences_of_repeated_bytes(spark, as_if_large, options):
    rows = make_edge_case_rows() + make_repetitive_rows()
    records = collect_records(
        remove_repeated_bytes(make_documents_df(spark, rows), **options)
    )
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            [(s["start"], s["end"]) for s in r["spans"]],
            r["kept"],
        )
        for r in records
    ]
    assert_same_rows(
        actual, brute_force.remove_repeated_byte_spans(rows, options.get("length", 200))
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_removes_no_spans_from_corpus_without_text(spark, remove, rows):
    assert [
        row["spans"] for row in collect_records(remove(make_documents_df(spark, rows)))
    ] == [[]] * len(rows)
