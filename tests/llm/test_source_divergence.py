import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm.count_trees import CountTrees
from ledgerlens.llm.source_divergence import TermCounts, audit_sources
from ledgerlens.primitives.small import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

# Each row is (doc_id, text, "lang/source").
ROWS = [
    *(
        (doc_id, text, [None, "/", "en/", "/é"][i % 4])
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ),
    *(
        (100 + n, generate_text(n, 60), "en/hot" if n % 2 else f"en/s{n % 14}")
        for n in range(90)
    ),
    *(
        (200 + n, "Tie_A tie-b Z9z ÉÉ éé K ＠ 😀", f"ties/{'aZ😀＠'[n % 4]}")
        for n in range(8)
    ),
    (208, "other other", "ties/other"),
    (300, "12 34 ...", "en/without terms"),
    (301, "rare words", "no vocabulary/a"),
    (302, None, "no vocabulary/b"),
    *((400 + n, generate_text(n, 30), "alone/only") for n in range(9)),
]


def make_documents_with_lang(spark, rows):
    lang, source = (F.get(F.split("source", "/"), i) for i in (0, 1))
    return make_documents_df(spark, rows).withColumns(
        {"lang": lang, "source": source, "term": F.lit(1), "count": F.lit(2)}
    )


def compute_smoothed_frequencies(
    counts: Counter, vocabulary: list[bytes]
) -> dict[bytes, int]:
    smoothed_total = sum(counts[term] + 2 for term in vocabulary)
    return {
        term: 1 + 10**9 * (counts[term] + 2) // smoothed_total for term in vocabulary
    }


def compute_divergence_term(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def compute_reference_divergence(rows, min_docs: int, top_k: int) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, group in rows:
        lang, source = (group or "/").split("/")
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    results = []
    for lang, sources in counts.items():
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= min_docs
        ]
        q = compute_smoothed_frequencies(sum(sources.values(), Counter()), vocabulary)
        by_source = {
            source: compute_smoothed_frequencies(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in by_source.items():
            others = {
                name.encode(): other
                for name, other in by_source.items()
                if name != source
            }
            pairs = {
                name: sum(compute_divergence_term(p[term], other[term]) for term in p)
                for name, other in others.items()
            }
            terms = {
                term: compute_divergence_term(p[term], q[term])
                for term in p
                if sources[source][term] and p[term] > q[term]
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, top_k)):
                ranked = enumerate(
                    sorted((-value, item) for item, value in values.items())[:limit], 1
                )
                results += [
                    (lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in ranked
                ]
    return results


def test_audit_matches_reference_implementation(spark):
    assert_same_rows(
        collect_rows(audit_sources(make_documents_with_lang(spark, ROWS), 3, 4)),
        compute_reference_divergence(ROWS, 3, 4),
    )


def test_sharding_and_tiling_do_not_change_divergences(spark, as_if_large):
    actual_df = TermCounts.of(make_documents_with_lang(spark, ROWS), 3).divergences(
        shard_terms=25, tile_sources=3
    )
    expected = [
        (lang, source, *rest)
        for lang, source, part, *rest in compute_reference_divergence(ROWS, 3, 4)
        if part == "pair"
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_divergences_are_exact_for_very_large_counts(spark):
    counts = {"a": Counter(x=7 * 10**13 + 1, y=3), "b": Counter(x=10**13, y=10**14 + 9)}
    lang_counts = counts["a"] + counts["b"]
    key_schema = {"lang": "string", "source": "string"}
    terms = [
        ("en", source, term, count, lang_counts[term])
        for source, counter in counts.items()
        for term, count in counter.items()
    ]
    lang_stats_schema = {
        "lang": "string",
        **dict.fromkeys(["lang_total", "vocabulary", "sources"], "bigint"),
    }
    term_counts = TermCounts(
        create_local_df(
            spark,
            terms,
            {**key_schema, "term": "string", "count": "bigint", "lang_count": "bigint"},
        ),
        create_local_df(
            spark,
            [("en", name, counter.total()) for name, counter in counts.items()],
            {**key_schema, "total": "bigint"},
        ),
        create_local_df(spark, [("en", lang_counts.total(), 2, 2)], lang_stats_schema),
    )
    a, b, q = (
        compute_smoothed_frequencies(counter, ["x", "y"])
        for counter in (*counts.values(), lang_counts)
    )
    assert {row[3] for row in collect_rows(term_counts.divergences())} == {
        compute_divergence_term(a["x"], b["x"])
        + compute_divergence_term(a["y"], b["y"])
    }
    assert {row[2:4] for row in collect_rows(term_counts.telling_terms())} == {
        ("x", compute_divergence_term(a["x"], q["x"])),
        ("y", compute_divergence_term(b["y"], q["y"])),
    }


def test_audit_of_empty_table_returns_no_rows(spark):
    assert not collect_rows(audit_sources(make_documents_with_lang(spark, [])))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 3)] * 3), min_size=1, max_size=70))
def test_tree_traversal_evaluates_each_distinct_count_pair_once(columns):
    counts, evaluated_pairs = np.array(columns).T, []

    def compute_cost(left_counts: np.ndarray, right_counts: np.ndarray) -> np.ndarray:
        evaluated_pairs.extend(
            zip(left_counts.tolist(), right_counts.tolist(), strict=True)
        )
        return 10 * left_counts + right_counts + 1

    assert (
        CountTrees.of(counts).total(2, 0, compute_cost)
        == (10 * counts[2] + counts[0] + 1).sum()
    )
    assert sorted(evaluated_pairs) == sorted(
        {(third, first) for first, _, third in columns}
    )


def test_identical_subtrees_are_deduplicated():
    counts = np.zeros((40, 1024), np.int64)
    counts[::2, 5] = 1
    trees = CountTrees.of(counts)
    assert trees.n_nodes == 2 * 11 and len(set(trees.roots)) == 2
