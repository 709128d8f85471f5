import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.centroids import CentroidGraph, fit_balanced_centroids
from ledgerlens.llm.posting_index import IndexSettings, PostingIndex, nearest_neighbours
from ledgerlens.primitives.small import create_local_df
from tests.support import collect_rows
from tests.test_lost_executors import simulate_executor_loss


def make_vectors_df(spark, rows):
    df = create_local_df(spark, rows, {"vec_id": "bigint", "embedding": "array<float>"})
    return df.selectExpr(
        "*", "1 AS vector", "2 AS point", "3 AS score", "4 AS `a.b`"
    ).repartition(3)


def brute_force_knn(rows, is_query, k: int) -> list[tuple]:
    """Return each query's exact top-k neighbours by inner product, as (query_id, rank, vec_id, score)."""
    valid_rows = {
        (vec_id, tuple(np.float32(vector).tolist()))
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    neighbours = []
    for dim in {len(vector) for _, vector in valid_rows}:
        same_dim_rows = [row for row in valid_rows if len(row[1]) == dim]
        ids, matrix = np.array([vec_id for vec_id, _ in same_dim_rows]), np.array(
            [vector for _, vector in same_dim_rows]
        )
        for query_index in (i for i, vec_id in enumerate(ids) if is_query(vec_id)):
            scores = np.cumsum(matrix * matrix[query_index], axis=1)[:, -1]
            top_k = [
                i for i in np.lexsort([ids, -scores])[: k + 1] if i != query_index
            ][:k]
            neighbours += [
                (ids[query_index], rank, ids[i], scores[i])
                for rank, i in enumerate(top_k, 1)
            ]
    return neighbours


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in expected)
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate vectors with varying norms in 60 clusters, with about a third of them in the first cluster."""
    centres = rng.normal(size=(60, 24))
    scales = rng.uniform(0.7, 1.3, (count, 1))
    cluster_ids = np.where(np.arange(count) % 3, rng.integers(60, size=count), 0)
    return scales * (centres[cluster_ids] + rng.normal(scale=0.3, size=(count, 24)))


def test_query_meets_recall_target_after_executor_loss(
    spark, large_sample_dir, as_if_large
):
    table = pq.read_table(Path(large_sample_dir, "embeddings.parquet"))
    rows = list(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    result_df = queries.nearest_embeddings(spark, large_sample_dir)
    actual = sorted(result_df.collect())
    assert simulate_executor_loss(spark) and sorted(result_df.collect()) == actual
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert (
        compute_recall(
            actual, brute_force_knn(rows, lambda vec_id: vec_id % 20 == 0, 20)
        )
        >= 0.95
    )


def test_index_fitted_on_sample_covers_all_rows_and_probes_few_lists(spark):
    rows = list(
        enumerate(make_clustered_vectors(9000, np.random.default_rng(0)).tolist())
    )
    vectors_df = make_vectors_df(spark, rows)
    index = PostingIndex.build(
        vectors_df, 24, IndexSettings(sample_vectors=3000, shelf_numbers=24 * 2000)
    )
    assert index.residents.sum() == 9000 < index.sizes.sum() <= 4 * 9000
    assert index.residents.max() <= 4 * index.residents.mean()

    prepared_queries = index.prepare(vectors_df.where("vec_id % 20 = 0"))
    calibration = index.calibrate(prepared_queries, 10, 0.95, sample_queries=150)
    actual = collect_rows(index.search(prepared_queries, 10, calibration.ratio))
    recall = compute_recall(
        actual, brute_force_knn(rows, lambda vec_id: vec_id % 20 == 0, 10)
    )
    assert recall >= 0.9 and recall == pytest.approx(calibration.recall, abs=0.04)
    assert calibration.share_of_lists < 0.2


def test_exhaustive_search_is_exact_when_posting_lists_are_split(spark, as_if_large):
    rows = list(
        enumerate(make_clustered_vectors(700, np.random.default_rng(1)).tolist())
    )
    vectors_df = make_vectors_df(spark, rows)
    index = PostingIndex.build(
        vectors_df, 24, IndexSettings(sample_vectors=40, shelf_numbers=24 * 64)
    )
    assert index.sizes.max() > 2 * 64
    actual = collect_rows(
        index.search(index.prepare(vectors_df.where("vec_id % 10 = 0")), 5, math.inf)
    )
    assert sorted(actual) == sorted(
        brute_force_knn(rows, lambda vec_id: vec_id % 10 == 0, 5)
    )


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [
        (n, vector)
        for n, vector in enumerate(rng.integers(-1, 2, (300, 4)).astype(float).tolist())
    ]
    rows += [(-n, [2.0, 2.0, 0.0, 1.0]) for n in range(1, 150)]
    rows += [
        (400 + n, invalid)
        for n, invalid in enumerate(
            [None, [], [None, 1.0] * 2, [math.nan] * 4, [math.inf] * 4]
        )
    ]
    rows += [
        (None, [9.0] * 4),
        rows[0],
        (0, [3e38, 1e-40, 0.0, 0.0]),
        (500, [1.0]),
        (501, [-2.0]),
        (600, [1.0] * 7),
    ]
    vectors_df = make_vectors_df(spark, rows)
    actual = collect_rows(
        nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 2 = 0"),
            7,
            1.0,
            IndexSettings(list_size=1000),
        )
    )
    assert sorted(actual) == sorted(
        brute_force_knn(rows, lambda vec_id: vec_id % 2 == 0, 7)
    )


def test_search_probes_more_lists_until_k_neighbours_are_found(spark):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(200, 8)).tolist())
    )
    index = PostingIndex.build(vectors_df, 8, IndexSettings(list_size=8, replicas=1))
    unindexed_df = make_vectors_df(spark, [(1000, [1.0] * 8), (1001, [-1.0] * 8)])
    assert Counter(
        row[0]
        for row in collect_rows(index.search(index.prepare(unindexed_df), 90, 1.0))
    ) == {1000: 90, 1001: 90}


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    assert not collect_rows(
        nearest_neighbours(empty_df, single_row_df)
    ) and not collect_rows(nearest_neighbours(single_row_df, empty_df))


def test_graph_search_finds_centroids_within_distance_ratio():
    rng = np.random.default_rng(4)
    sample = make_clustered_vectors(6000, rng)
    centroids = fit_balanced_centroids(sample, 500, rng)
    distances = np.linalg.norm(sample[:300, None] - centroids, axis=2)
    within_ratio = distances <= 1.2 * distances.min(axis=1, keepdims=True)
    neighbours = CentroidGraph.of(centroids).near(sample[:300], 1.2)
    assert (
        within_ratio[neighbours.rows(), neighbours.values].sum()
        >= 0.98 * within_ratio.sum()
    )
    assert (
        np.mean(neighbours.values[neighbours.offsets[:-1]] == distances.argmin(axis=1))
        >= 0.98
    )


def test_graph_search_reaches_isolated_cluster_without_entry_point():
    rng = np.random.default_rng(5)
    centroids = rng.normal(scale=0.05, size=(2500, 64))
    # Each cluster is far from all other centroids, and its indices fall between two graph entry points.
    cluster_starts = np.arange(1, 2500, 100)
    for start in cluster_starts:
        centroids[start : start + 20] = rng.normal(scale=0.125, size=64) + rng.normal(
            scale=0.002, size=(20, 64)
        )
    neighbours = CentroidGraph.of(centroids).near(centroids[cluster_starts + 9], 1.1)
    assert neighbours.values.tolist() == (cluster_starts + 9).tolist()
