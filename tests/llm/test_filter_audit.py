import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm.filter_audit import (
    audit_filters,
    fewer_words_than,
    matches_pattern,
    count_survivors_by_subset,
)
from ledgerlens.llm.queries import FILTERS
from ledgerlens.primitives.small import create_local_df
from tests.llm.brute_force import id_order, split_words
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows


def make_numbered_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


# Boundary cases for each filter threshold, plus duplicates whose original is in another language group.
ROWS = [
    *(
        (doc_id, text, [None, "", "en"][i % 3])
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ),
    *(
        (
            100 + n,
            generate_text(n % 25, 150 + 5 * (n % 25)).lower() + " |"[n % 3 : 2],
            "de",
        )
        for n in range(60)
    ),
    (200, make_numbered_words(199), "fr"),
    (201, make_numbered_words(200), "fr"),
    (202, f"{make_numbered_words(100)} {make_numbered_words(100)}", "fr"),
    (203, f"{make_numbered_words(100)} {make_numbered_words(100)} w0", "fr"),
    (204, "ABC" + "😀" * 97, "fr"),
    (205, "ABC" + "😀" * 96, "fr"),
    (206, "É" * 10, "fr"),
    (207, make_numbered_words(200), "en"),
]
FLAG_ROWS = [
    (7, True, None),
    (7, False, True),
    (None, True, True),
    (999, True, True),
    (207, True, False),
]
FLAG_ROWS += [(100 + n, n % 2 == 0, n % 5 == 0) for n in range(40)]


def make_documents_with_lang(spark, rows):
    return make_documents_df(spark, rows).withColumns(
        {"lang": F.col("source"), "part": F.lit(1), "mask": F.lit(2)}
    )


def get_failed_filters(doc_id: int | None, text: str | None) -> set[str]:
    text, words = text or "", split_words(text)
    failed_by_filter = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            (other_text or "") == text and id_order(other_id) < id_order(doc_id)
            for other_id, other_text, _ in ROWS
        ),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def run_filter_permutations(group: str) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in FLAG_ROWS if row[i] and row[0] is not None} for i in (1, 2)
    )
    docs = [
        (doc_id, get_failed_filters(doc_id, text))
        for doc_id, text, lang in ROWS
        if (lang or "") == group
    ]
    steps, total_removed = [], Counter()
    for order in permutations("ABCDE"):
        remaining = docs
        for step, name in enumerate(order, 1):
            removed = [doc_id for doc_id, failed in remaining if name in failed]
            remaining = [
                (doc_id, failed) for doc_id, failed in remaining if name not in failed
            ]
            failing = [failed for _, failed in docs if name in failed]
            removed_by_flag = sum(doc_id in good_ids for doc_id in removed), sum(
                doc_id in toxic_ids for doc_id in removed
            )
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                failing.count({name}),
                *removed_by_flag,
            )
            steps.append((name, (group, "".join(order), step, *counts)))
            total_removed[name] += len(removed)
    return [(*row, total_removed[name]) for name, row in steps]


def test_audit_matches_running_every_filter_permutation(spark, as_if_large):
    flags_df = create_local_df(
        spark, FLAG_ROWS, {"doc_id": "bigint", "good": "boolean", "toxic": "boolean"}
    )
    actual = collect_rows(
        audit_filters(make_documents_with_lang(spark, ROWS), FILTERS, "E", flags_df)
    )
    assert_same_rows(
        actual,
        [
            row
            for group in ("", "en", "de", "fr")
            for row in run_filter_permutations(group)
        ],
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 6).flatmap(
        lambda n: st.lists(st.integers(0, 10**12), min_size=2**n, max_size=2**n)
    )
)
def test_subset_survivor_counts_match_brute_force(mask_counts):
    expected = [
        sum(count for mask, count in enumerate(mask_counts) if not mask & subset)
        for subset in range(len(mask_counts))
    ]
    assert (
        count_survivors_by_subset(np.array(mask_counts)[:, None])[:, 0].tolist()
        == expected
    )


def test_audits_custom_filters_without_deduplication_or_flags(spark):
    docs = make_documents_df(
        spark, [(1, "x", "web"), (2, "x y", "web"), (3, "y z", "web")]
    )
    assert sorted(
        collect_rows(
            audit_filters(
                docs, {"s": fewer_words_than(2), "x": matches_pattern("x")}, by="source"
            )
        )
    ) == [
        ("web", "sx", 1, 2, 1, 0, 0, 1),
        ("web", "sx", 2, 1, 1, 1, 1, 3),
        ("web", "xs", 1, 1, 2, 0, 1, 3),
        ("web", "xs", 2, 1, 0, 1, 0, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(
        audit_filters(make_documents_with_lang(spark, []), FILTERS, "E")
    )


@pytest.mark.parametrize("copies", ["A", "EE"])
def test_rejects_duplicate_or_multi_character_filter_names(spark, copies):
    with pytest.raises(ValueError, match="character of its own"):
        audit_filters(make_documents_with_lang(spark, []), FILTERS, copies)
