import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.llm.license_rules import RULES, LicenseRule
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.primitives.storage import materialize
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import get_executed_plan, collect_records

# Synthetic license notices, mapped to the labels expected after overlap suppression.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation, either version 3 of the "
    "License, or (at your option) any later version.": ["gpl-3-or-later"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2"],
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "CC BY-NC-ND 4.0; Copyright (c) 2019 Nobody. ALL RIGHTS RESERVED": [
        "all-rights-reserved",
        "cc-by-nc-nd",
        "copyright",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "submit license forms; er kam mit dem Zug; écc by nc": [],
    "apache license version 20": ["apache"],
}


def tokenize(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_all_matches(text: str | None) -> list[tuple[int, int, int]]:
    """Match every rule against the full text, without the keyword prefilter."""
    normalized = " ".join(tokenize(text))
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    )


def drop_suppressed_matches(
    matches: list[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Resolve overlaps by comparing all pairs of matches, first by containment and then by priority."""
    outermost = [
        m
        for m in matches
        if not any(o[0] <= m[0] and m[1] <= o[1] and o[:2] != m[:2] for o in matches)
    ]
    rank = {match: (RULES[match[2]].priority, -match[2]) for match in outermost}
    return [
        m
        for m in outermost
        if not any(o[0] < m[1] and m[0] < o[1] and rank[o] > rank[m] for o in outermost)
    ]


def scan(spark, texts, **options) -> list[dict]:
    records = collect_records(
        scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
    )
    return sorted(records, key=lambda row: row["doc_id"])


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_rule_match_contains_its_keyword(data):
    assert len(RULES) > 250
    for rule in RULES:
        assert rule.keyword in data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        ).split(" "), rule


def test_reports_most_specific_license(spark):
    actual = scan(spark, NOTICES)
    assert [row["labels"] for row in actual] == list(NOTICES.values())
    assert [row["score"] > 0 for row in actual] == [
        bool(labels) for labels in NOTICES.values()
    ]


def test_prefilter_and_overlap_suppression_match_brute_force(spark):
    texts = [
        *NOTICES,
        "\n".join(NOTICES),
        "-- cc_by_nc\tCC\x01BY\x02NC --",
        *(text for _, text in make_edge_case_rows()),
    ]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        assert row["n_words"] == len(tokenize(text))
        matches, detections = (
            [(m["start"], m["end"], m["rule"]) for m in row[column]]
            for column in ("matches", "detections")
        )
        assert matches == find_all_matches(
            text
        ) and detections == drop_suppressed_matches(matches)


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(spark):
    rules = [
        LicenseRule("inner", "b", "b", priority=9),
        LicenseRule("left", "b", "a b c", priority=1),
        LicenseRule("right", "c", "c d", priority=2),
        LicenseRule("twin", "c", "c d", priority=2),
    ]
    actual = scan(spark, ["a b c", "a b c d", "b"], rules=rules)
    assert [row["labels"] for row in actual] == [["left"], ["right"], ["inner"]]


def test_scales_to_many_notices_in_one_document(spark):
    (row,) = scan(spark, ["Released under the MIT License. " * 20_000])
    assert len(row["detections"]) == 20_000 and row["detections"][-1]["start"] == 99_995


def test_scans_edge_cases_and_empty_input_without_shuffle_or_python_udfs(spark):
    scanned_df = scan_licenses(
        materialize(make_documents_df(spark, make_edge_case_rows()))
    )
    assert len(scanned_df.collect()) == len(make_edge_case_rows()) and not scan(
        spark, []
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scanned_df))
