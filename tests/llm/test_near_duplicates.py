"""Tests for near-duplicate clustering of texts and embeddings."""

import math
import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import embedding_dedup, jaccard_join
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.embedding_dedup import find_near_duplicate_groups, plan_passes
from ledgerlens.llm.jaccard_join import (
    drop_near_duplicates,
    is_similar,
    find_similarity_groups,
)
from ledgerlens.primitives.small import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def test_connected_components_span_partitions_and_chunks(spark, as_if_large):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(60, 99)),
        (100, 100),
        (101, 102),
        (102, 101),
    ]
    edges_df = create_local_df(
        spark, edges, {"a": "bigint", "b": "bigint"}
    ).repartition(4)
    roots = brute_force.find_connected_components(103, edges)
    assert_same_rows(
        collect_rows(connected_components(edges_df, 8)),
        [(n, root) for n, root in enumerate(roots) if n != root],
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    *[st.sets(st.integers(0, 60), max_size=12)] * 2,
    st.sets(st.integers(0, 60), min_size=1),
    st.integers(1, 100),
)
def test_suffix_filter_has_no_false_negatives(only_x, only_y, shared, percent):
    x, y = only_x | shared, only_y | shared
    assert is_similar(np.array(sorted(x)), np.array(sorted(y)), percent) == (
        100 * len(x & y) >= percent * len(x | y)
    )


def make_near_duplicate_rows() -> list[tuple]:
    original = generate_text(40, 160)
    words = [f"w{i}" for i in range(54)]
    edit_chain = [generate_text(41, 100)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    return [
        *make_edge_case_rows(),
        *((100 + n, apply_random_edits(original, n, n % 6)) for n in range(60)),
        *((300 - n, text) for n, text in enumerate(edit_chain)),
        # These have 50, 40 and 39 shingles; the first two have a Jaccard similarity of exactly 80%.
        (400, " ".join(words)),
        (401, " ".join(words[:44])),
        (402, " ".join(words[11:])),
        *(
            (500 + n, f"{generate_text(42, 60)} {generate_text(50 + n, 12)}")
            for n in range(15)
        ),
    ]


def test_similarity_groups_match_brute_force(spark, as_if_large):
    rows = make_near_duplicate_rows()
    actual = collect_rows(
        find_similarity_groups(make_documents_df(spark, rows), block_bytes=8000)
    )
    assert_same_rows(
        [row[:3] for row in actual], brute_force.cluster_similar_texts(rows)
    )
    assert all(
        doc_id == component_id for doc_id, _, component_id, is_kept in actual if is_kept
    )


def test_finds_all_edges_in_dense_graph_of_short_texts(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(3, 10))))
        for n in range(250)
    ]
    actual = collect_rows(
        find_similarity_groups(
            make_documents_df(spark, rows), shingle_words=1, percent=55
        )
    )
    assert_same_rows(
        [row[:3] for row in actual], brute_force.cluster_similar_texts(rows, 55, 1)
    )


def test_prunes_candidates_with_shared_sentences_before_verification(
    spark, monkeypatch
):
    rng = random.Random(2)
    sentences = [generate_text(n, 25) for n in range(40)]
    candidate_counts = []
    rows = [(n, " ".join(rng.sample(sentences, 8))) for n in range(500)]
    rows += [(500 + n, apply_random_edits(rows[n][1], n, 2)) for n in range(20)]

    def count_and_verify(pairs, sets, percent, original_verify=jaccard_join._verified):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, sets, percent)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    actual = collect_rows(find_similarity_groups(make_documents_df(spark, rows)))
    assert_same_rows(
        [row[:3] for row in actual], brute_force.cluster_similar_texts(rows)
    )
    assert 20 <= sum(candidate_counts) < 100


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(collect_rows(deduped_df)) <= set(
        collect_rows(docs)
    )
    expected_ids = [1, 2, 3, 4, -6, 7, None, None, 8, 8, 10, 11, 12, 2**63 - 2]
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id")),
        [(doc_id,) for doc_id in expected_ids],
    )


def make_vectors_df(spark, rows):
    df = create_local_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
    )
    return df.selectExpr("*", "1 AS unit", "2 AS root", "3 AS address").repartition(3)


def sample_nearby_vector(
    centre: np.ndarray, noise_scale: float, rng: np.random.Generator
) -> list[float]:
    return (
        centre / np.linalg.norm(centre)
        + rng.normal(scale=noise_scale, size=len(centre))
    ).tolist()


def test_edge_counts_are_exact_for_dense_clusters_and_invalid_vectors(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    centre, other = rng.normal(size=(2, 16))
    labelled_vectors = [
        *((sample_nearby_vector(centre, 0.02, rng), 1) for _ in range(70)),
        *((sample_nearby_vector(centre, 0.06, rng), 1) for _ in range(50)),
        *((sample_nearby_vector(centre, 0.01, rng), 2) for _ in range(3)),
        *((rng.normal(size=16).tolist(), 1) for _ in range(100)),
        *[(other.tolist(), 1)] * 30,
        ((4 * other).tolist(), 1),
        (sample_nearby_vector(other, 0.02, rng), 1),
        *[
            (other.tolist(), None),
            (other[:8].tolist(), 1),
            ([0.0] * 16, 1),
            ([], 1),
            (None, 1),
        ]
        * 2,
        *[([invalid, *other[1:]], 1) for invalid in (None, math.nan, math.inf)] * 2,
    ]
    rows = [(n, vector, label) for n, (vector, label) in enumerate(labelled_vectors)]
    rows += [(None, centre.tolist(), 1), (None, other.tolist(), 3), rows[0]]
    actual = collect_rows(
        find_near_duplicate_groups(make_vectors_df(spark, rows), window=8, tile=32)
    )
    assert_same_rows(
        [row[:3] for row in actual], brute_force.cluster_similar_vectors(rows, 0.93)
    )


def make_weakly_linked_clusters() -> list[tuple]:
    """Build two dense clusters joined by a few edges, plus outliers that each link to a small part of the first."""
    rng = np.random.default_rng(2)
    axes = np.eye(64)
    noise = rng.normal(scale=0.01, size=(2, 400, 64))

    def rotate_towards(axis: int, angle: float) -> np.ndarray:
        return math.cos(angle) * axes[0] + math.sin(angle) * axes[axis]

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    first_cluster = normalize(axes[0] + noise[0])
    candidate_clusters = (
        normalize(rotate_towards(1, angle) + noise[1])
        for angle in np.arange(0.5, 0.3, -0.001)
    )
    second_cluster = next(
        cluster
        for cluster in candidate_clusters
        if (first_cluster @ cluster.T >= 0.93).sum() >= 2
    )
    outliers = [rotate_towards(axis, 0.385) for axis in range(2, 12)]
    return [
        (n, vector.tolist(), 1)
        for n, vector in enumerate([*first_cluster, *second_cluster, *outliers])
    ]


@pytest.mark.parametrize("tile", [64, 1024])
def test_merges_weakly_linked_clusters_and_counts_all_edges(spark, tile):
    rows = make_weakly_linked_clusters()
    actual = collect_rows(
        find_near_duplicate_groups(make_vectors_df(spark, rows), tile=tile)
    )
    assert_same_rows(
        [row[:3] for row in actual], brute_force.cluster_similar_vectors(rows, 0.93)
    )
    assert [vec_id for vec_id, *_, is_kept in actual if is_kept] == [0]


@pytest.mark.parametrize(
    "margin", [1e-3, 1e-6], ids=["beyond rounding", "within rounding"]
)
def test_finds_pairs_just_above_threshold_and_rejects_those_below(spark, margin):
    rng = np.random.default_rng(1)
    base, orthogonal = rng.normal(size=(2, 2000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.where(np.arange(2000) < 1000, 0.93 + margin, 0.93 - margin)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    actual = collect_rows(
        find_near_duplicate_groups(
            make_vectors_df(
                spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
            )
        )
    )
    linked_pair_ids = [vec_id % 2000 for vec_id, n_links, *_ in actual if n_links]
    assert len(linked_pair_ids) >= 0.99 * 2000 and max(linked_pair_ids) < 1000


def make_correlated_vectors(
    count: int, background_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate unit vectors with a shared direction and pairwise cosine similarity of about ``background_cosine``."""
    residuals = rng.normal(size=(count, 127))
    residuals *= math.sqrt(1 - background_cosine) / np.linalg.norm(
        residuals, axis=1, keepdims=True
    )
    return np.column_stack([np.full(count, math.sqrt(background_cosine)), residuals])


def make_correlated_pairs() -> np.ndarray:
    """Generate 8,000 vectors with background cosine 0.87, plus a near-duplicate at 0.931 for each of the first 500."""
    rng = np.random.default_rng(3)
    base = make_correlated_vectors(8000, 0.87, rng)
    orthogonal = make_correlated_vectors(500, 0.87, rng)[:, 1:]
    residuals = base[:500, 1:]
    orthogonal -= residuals * (residuals * orthogonal).sum(axis=1, keepdims=True) / 0.13
    orthogonal *= math.sqrt(0.13) / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    residual_cosine = (0.931 - 0.87) / 0.13
    near_duplicates = np.column_stack(
        [
            base[:500, 0],
            residual_cosine * residuals
            + math.sqrt(1 - residual_cosine**2) * orthogonal,
        ]
    )
    return np.concatenate([base, near_duplicates])


def test_finds_pairs_among_many_correlated_vectors_with_same_label(spark):
    vectors = make_correlated_pairs()
    expected_degrees = np.concatenate(
        [
            (block @ vectors.T >= 0.93).sum(axis=1) - 1
            for block in np.array_split(vectors, 10)
        ]
    )
    actual = collect_rows(
        find_near_duplicate_groups(
            make_vectors_df(
                spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
            )
        )
    )
    assert expected_degrees.sum() >= 1000
    assert_same_rows(
        [row[:2] for row in actual], list(enumerate(expected_degrees.tolist()))
    )


def test_search_passes_alone_meet_recall_target_on_clustered_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(
        embedding_dedup,
        "_crowd_links",
        Mock(side_effect=AssertionError("there is no crowd")),
    )
    rng = np.random.default_rng(5)
    base = np.concatenate(
        [np.roll(make_correlated_vectors(1000, 0.7, rng), axis, 1) for axis in range(3)]
    )
    orthogonal = rng.normal(size=base.shape)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = np.concatenate(
        [base, 0.931 * base + math.sqrt(1 - 0.931**2) * orthogonal]
    )
    groups_df = find_near_duplicate_groups(
        make_vectors_df(
            spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
        )
    )
    actual_degrees = np.array(
        collect_rows(
            groups_df.where("vec_id % 20 = 0").orderBy("vec_id").select("n_links")
        )
    )[:, 0]
    expected_degrees = (vectors[::20] @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.99 * expected_degrees.sum() > 290


def test_search_plan_centre_is_mean_of_all_vectors_in_label(spark):
    vectors = make_correlated_vectors(3000, 0.3, np.random.default_rng(6))
    rows = [("0", n.to_bytes(2), vector.tobytes()) for n, vector in enumerate(vectors)]
    points_df = create_local_df(
        spark, rows, {"space": "string", "digest": "binary", "unit": "binary"}
    )
    (plan,) = embedding_dedup._build_search_plans(
        points_df, 0.93, 32, 0.9999, 1024
    ).collect()
    assert np.array(plan.centre, float) == pytest.approx(vectors.mean(axis=0), abs=1e-7)


@pytest.mark.parametrize("background", [0, 0.3, 0.7])
def test_planner_widens_window_before_adding_passes(background):
    sample = make_correlated_vectors(300, background, np.random.default_rng(4))
    small, medium, large, huge = (
        plan_passes(sample, size, 0.93, 32, 0.9999)
        for size in (300, 20_000, 80_000, 10**7)
    )
    assert small.window < large.window <= huge.window == 1024 and small.recall >= 0.9999
    assert max(medium.passes, large.passes) <= 24 and large.recall >= 0.98
    assert huge.passes < 128 and huge.recall >= 0.95


def test_planner_needs_few_passes_for_billion_uniform_vectors():
    plan = plan_passes(
        make_correlated_vectors(300, 0, np.random.default_rng(4)),
        10**9,
        0.93,
        32,
        0.9999,
    )
    assert plan.passes < 64 and plan.recall >= 0.95


@pytest.mark.parametrize(
    "group",
    [
        lambda spark: find_similarity_groups(make_documents_df(spark, [])),
        lambda spark: find_near_duplicate_groups(make_vectors_df(spark, [])),
    ],
)
def test_empty_input_returns_no_groups(spark, group):
    assert not collect_rows(group(spark))
