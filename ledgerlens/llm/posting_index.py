"""Approximate maximum inner product search (MIPS) using balanced posting lists (Chen et al., NeurIPS 2021).

Centroids are fitted on a bounded sample to produce posting lists of similar size. Each vector is assigned to
its nearest centroid, and boundary vectors are replicated to the next closest. Tasks look up centroids by
traversing an in-memory graph. A query probes the lists whose centroids are within a given ratio of the distance
to its nearest few centroids. That ratio is calibrated by measuring recall against brute-force search.

Distances are computed after lifting the vectors onto a sphere with one extra dimension, which reduces MIPS to
nearest neighbour search (Bachrach et al., RecSys 2014). Scores are computed from the original vectors.

Only the centroids are broadcast. Lists are packed into shards of bounded size (the ``shelf`` column). To limit
skew, oversized lists are split across shards, and heavily queried shards are searched by multiple tasks.
Duplicate vectors are indexed only once.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm import tasks
from ledgerlens.llm.arrays import (
    RaggedArray,
    changes,
    positions_within_runs,
    concat_ranges,
)
from ledgerlens.llm.centroids import CentroidGraph, fit_balanced_centroids
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.small import create_local_df
from ledgerlens.primitives.storage import materialize

log = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}

_CANDIDATES_SCHEMA = (
    "query bigint, points array<bigint>, ids array<bigint>, scores array<double>"
)
# Limits the number of elements in one block of inner products.
_BLOCK_CELLS = 1 << 21
# The ratio applies to a query's distance from the centroid of this rank, as the nearest may be at distance zero.
_ANCHOR = 4
# Exponent range and iteration count for the binary search over ratios from 1 + 2 ** -40 to 1 + 2 ** 8.
_EXPONENTS, _HALVINGS = (-40.0, 8.0), 9


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a :class:`PostingIndex`.

    Centroids are fitted on a sample of at most ``sample_vectors`` vectors and ``sample_numbers`` total components.
    There is one posting list per ``list_size`` vectors, capped at one list per eight sampled vectors; beyond the
    cap, lists get longer. Each vector is assigned to up to ``replicas`` lists whose centroids are within
    ``boundary_ratio`` of the distance to its nearest centroid. A task holds about ``shelf_numbers`` components
    of indexed vectors, and a quarter as many of query vectors.
    """

    list_size: int = 48
    replicas: int = 4
    boundary_ratio: float = 1.1
    sample_vectors: int = 1 << 16
    sample_numbers: int = 1 << 23
    shelf_numbers: int = 1 << 21
    seed: int = 0


class Calibration(NamedTuple):
    """A distance ratio with its measured recall and the mean fraction of posting lists probed."""

    ratio: float
    recall: float
    share_of_lists: float


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``. Each query gets ``k`` rows, or all candidates if there are fewer. Ties go to
    the smaller id, and a row with the same id and vector as the query is excluded. Probing is calibrated so that
    a sample of the queries reaches ``target_recall`` against an exact search.

    Rows are skipped if the id or vector is null, or if the squared norm is null, zero or not finite. Rows are
    deduplicated on id and vector, so one id with two different vectors counts as two rows. Only vectors of the
    same dimension are compared. The result is empty if there are no queries or no candidates.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "a search needs at least one neighbour, and a recall above 0 and up to 1"
        )
    result_dfs = [create_local_df(vectors_df.sparkSession, [], NEIGHBOURS_SCHEMA)]
    for (dimensions,) in (
        _select_valid_vectors(queries_df).select(F.size("vector")).distinct().collect()
    ):
        if index := PostingIndex.build(vectors_df, dimensions, settings):
            prepared_df = index.prepare(queries_df)
            calibration = index.calibrate(prepared_df, k, target_recall)
            log.info("searching vectors of length %d at %s", dimensions, calibration)
            result_dfs.append(index.search(prepared_df, k, calibration.ratio))
    return reduce(DataFrame.unionByName, result_dfs)


@dataclass(frozen=True)
class PostingListRouter:
    """Routes vectors and queries to posting lists within a task. ``radius`` is the maximum vector norm."""

    graph: CentroidGraph
    radius: float

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, radius: float, seed: int) -> Self:
        centroids = fit_balanced_centroids(
            _lift_to_unit_sphere(sample, radius), n_lists, np.random.default_rng(seed)
        )
        return cls(CentroidGraph.of(centroids), radius)

    def post(self, vectors: np.ndarray, ratio: float, replicas: int) -> RaggedArray:
        nearest = self.graph.near(_lift_to_unit_sphere(vectors, self.radius), ratio)
        return RaggedArray.from_lengths(
            nearest.values[positions_within_runs(nearest.rows()) < replicas],
            np.minimum(nearest.lengths, replicas),
        )

    def probe(
        self,
        queries: np.ndarray,
        ratio: float,
        primary_counts: np.ndarray,
        min_candidates: int,
    ) -> RaggedArray:
        """Return the posting lists to probe for each query.

        The search is widened until the lists' ``primary_counts`` sum to at least ``min_candidates``,
        or cover every point.
        """
        directions = np.column_stack(
            [queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))]
        )
        query_indices = []
        list_ids = []
        pending = np.arange(len(queries))
        anchor = _ANCHOR
        while len(pending):
            nearest = self.graph.near(directions[pending], ratio, anchor)
            has_enough = RaggedArray(
                primary_counts[nearest.values], nearest.offsets
            ).sums() >= min(min_candidates, primary_counts.sum())
            query_indices.append(pending[nearest.rows()][has_enough[nearest.rows()]])
            list_ids.append(nearest.values[has_enough[nearest.rows()]])
            pending, anchor = pending[~has_enough], 2 * anchor
        query_indices = np.concatenate(query_indices)
        list_ids = np.concatenate(list_ids)
        return RaggedArray.from_lengths(
            list_ids[np.argsort(query_indices, kind="stable")],
            np.bincount(query_indices),
        )


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index over all vectors of a given dimension, materialized in shared storage.

    ``points`` has one row per distinct ``vector``, with its surrogate key ``point``, its smallest ``vec_id`` and
    its posting ``lists``. ``members`` holds every ``vec_id`` of points that have more than one. ``sizes`` counts
    the postings in each list, and ``residents`` counts only primary postings, for which that list is the nearest.
    """

    router: PostingListRouter
    points: DataFrame
    members: DataFrame
    sizes: np.ndarray
    residents: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        dimensions: int,
        settings: IndexSettings = IndexSettings(),
    ) -> Self | None:
        """Index all valid vectors of the given dimension, or return None if there are none."""
        valid_df = _with_digests(vectors_df, dimensions)
        id_aggs = F.min("vec_id").alias("vec_id"), (
            F.min("vec_id") < F.max("vec_id")
        ).alias("shared")
        distinct_df = valid_df.groupBy("digest").agg(
            *id_aggs, *(F.first(name).alias(name) for name in ("vector", "square"))
        )
        distinct_df = materialize(
            distinct_df.withColumn("point", F.monotonically_increasing_id())
        )
        n_points, max_squared_norm = distinct_df.agg(
            F.count("*"), F.max("square")
        ).first()
        if not n_points:
            return None

        sample_size = max(
            1, min(settings.sample_vectors, settings.sample_numbers // dimensions)
        )
        sample = _to_matrix(
            _sample_by_hash(distinct_df, n_points, sample_size, settings.seed)["vector"]
        )
        n_lists = min(
            math.ceil(n_points / settings.list_size), math.ceil(len(sample) / 8)
        )
        router = PostingListRouter.fit(
            sample, n_lists, math.sqrt(max_squared_norm), settings.seed
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            for batch in _slice_batches(batches, len(router.graph.centroids)):
                lists = router.post(
                    _to_matrix(batch["vector"]),
                    settings.boundary_ratio,
                    settings.replicas,
                )
                yield {
                    "lists": lists,
                    **{name: batch[name] for name in batch.schema.names},
                }

        partitioned_df = distinct_df.select(
            "point", "vec_id", "digest", "vector"
        ).repartition(tasks.choose_task_count(valid_df), "point")
        schema = StructType(
            [*partitioned_df.schema, *StructType.fromDDL("lists array<int>")]
        )
        points_df = materialize(
            tasks.map_partitions(partitioned_df, assign_lists, schema)
        )
        duplicates_df = materialize(
            distinct_df.where("shared").select("digest", "point")
        )
        members_df = lookup_join(
            valid_df.select("digest", "vec_id"), duplicates_df, ["digest"], "inner"
        ).select("point", "vec_id")

        postings_df = points_df.select(F.posexplode("lists").alias("place", "list"))
        list_sizes, primary_counts = np.zeros((2, n_lists), np.int64)
        for list_id, *counts in (
            postings_df.groupBy("list")
            .agg(F.count("*"), F.count_if(F.col("place") == 0))
            .collect()
        ):
            list_sizes[list_id], primary_counts[list_id] = counts
        return cls(
            router,
            points_df,
            materialize(members_df.distinct()),
            list_sizes,
            primary_counts,
            settings,
        )

    @property
    def dimensions(self) -> int:
        return self.router.graph.centroids.shape[1] - 1

    def prepare(self, queries_df: DataFrame) -> DataFrame:
        """Prepare queries for :meth:`calibrate` and :meth:`search`.

        Valid queries of this index's dimension are deduplicated, given a surrogate key and materialized.
        """
        distinct_df = (
            _with_digests(queries_df, self.dimensions)
            .drop("square")
            .dropDuplicates(["vec_id", "digest"])
        )
        return materialize(
            distinct_df.withColumn("query", F.monotonically_increasing_id())
        )

    def calibrate(
        self,
        queries_df: DataFrame,
        k: int,
        target_recall: float,
        sample_queries: int = 400,
    ) -> Calibration:
        """Find the smallest ratio at which a sample of the prepared queries reaches ``target_recall`` at ``k``.

        Ground truth comes from one brute-force scan of all points. If no finite ratio reaches the target,
        the ratio is infinite and every list is probed.
        """
        sample = _sample_by_hash(
            queries_df, queries_df.count(), sample_queries, self.settings.seed
        )
        query_vectors = _to_matrix(sample["vector"])

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            top_k = _TopKAccumulator(query_vectors, k + 1)
            for batch in batches:
                top_k.offer(
                    np.arange(len(query_vectors)),
                    _to_matrix(batch["vector"]),
                    *_numbers(batch, "point", "vec_id"),
                )
            yield top_k.columns(np.arange(len(query_vectors)))

        exact_df = _merge_top_k(
            tasks.map_partitions(
                self.points.select("point", "vec_id", "vector"),
                scan_partition,
                _CANDIDATES_SCHEMA,
            ),
            k + 1,
        )
        ground_truth = (
            self.points.select("point", "digest", "lists")
            .join(F.broadcast(exact_df), "point")
            .toArrow()
        )
        ground_truth = ground_truth.filter(
            pc.not_equal(
                ground_truth["digest"], sample["digest"].take(ground_truth["query"])
            )
        )
        neighbour_lists = _to_ragged_array(ground_truth["lists"])
        query_indices = ground_truth["query"].to_numpy()

        def evaluate_ratio(ratio: float) -> Calibration:
            lists = self.router.probe(query_vectors, ratio, self.residents, k + 1)
            is_probed = np.zeros((len(query_vectors), len(self.sizes)), bool)
            is_probed[lists.rows(), lists.values] = True
            hits = (
                RaggedArray(
                    is_probed[
                        query_indices[neighbour_lists.rows()], neighbour_lists.values
                    ],
                    neighbour_lists.offsets,
                ).sums()
                > 0
            )
            return Calibration(
                ratio, float(hits.mean()) if len(hits) else 1.0, float(is_probed.mean())
            )

        (low, high), best = _EXPONENTS, Calibration(math.inf, 1.0, 1.0)
        for _ in range(_HALVINGS):
            middle = (low + high) / 2
            if (candidate := evaluate_ratio(1 + 2**middle)).recall >= target_recall:
                high, best = middle, candidate
            else:
                low = middle
        return best

    def search(self, queries_df: DataFrame, k: int, ratio: float) -> DataFrame:
        """Search the lists within ``ratio`` for each prepared query. An infinite ratio gives exact results.

        See :func:`nearest_neighbours` for the output format.
        """
        query_points_df = queries_df.select(
            "query", F.col("vec_id").alias("query_id"), "digest"
        )
        query_points_df = lookup_join(
            query_points_df,
            self.points.select("digest", F.col("point").alias("own_point")),
            ["digest"],
        )
        # The top k + 1 rows of any ranking are among the k + 1 smallest ids of each of its top k + 1 points.
        id_rank = F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))
        top_members_df = self.members.withColumn("place", id_rank).where(
            F.col("place") <= k + 1
        )
        duplicates_df = materialize(
            top_members_df.groupBy("point").agg(F.collect_list("vec_id").alias("twins"))
        )

        nearest_df = lookup_join(
            materialize(
                _merge_top_k(self._scan_shelves(queries_df, k + 1, ratio), k + 1)
            ),
            duplicates_df,
            ["point"],
        )
        candidates_df = nearest_df.withColumn(
            "vec_id", F.explode(F.coalesce("twins", F.array("vec_id")))
        ).join(query_points_df, "query")
        neighbours_df = candidates_df.where(
            ~(
                F.col("point").eqNullSafe(F.col("own_point"))
                & (F.col("vec_id") == F.col("query_id"))
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        return (
            neighbours_df.withColumn("rank", rank)
            .where(F.col("rank") <= k)
            .select(*NEIGHBOURS_SCHEMA)
        )

    def _scan_shelves(self, queries_df: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return each query's top ``k`` points from every shard that contains one of its probed lists."""
        shard_size = max(1, self.settings.shelf_numbers // self.dimensions)
        router = self.router
        primary_counts = self.residents
        shard_layout = _ShardLayout.of(self.sizes, shard_size)

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            for batch in _slice_batches(batches, int(shard_layout.ways.sum())):
                yield from shard_layout.dealt(
                    batch,
                    router.probe(_to_matrix(batch["vector"]), ratio, primary_counts, k),
                )

        def shard_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            for batch in batches:
                yield from shard_layout.dealt(
                    batch, _to_ragged_array(batch["lists"]), batch["salt"].to_numpy()
                )

        def scan_shard(postings: pa.Table, queries: pa.Table) -> tasks.Columns:
            top_k = _TopKAccumulator(_to_matrix(queries["vector"]), k)
            vectors = _to_matrix(postings["vector"])
            (points, ids), postings_by_list = _numbers(
                postings, "point", "vec_id"
            ), _group_rows_by_list(postings)
            for list_id, query_indices in _group_rows_by_list(queries).items():
                if (rows := postings_by_list.get(list_id)) is not None:
                    top_k.offer(query_indices, vectors[rows], points[rows], ids[rows])
            return top_k.columns(queries["query"].to_numpy())

        def build_sharded_schema(df: DataFrame, *column_names: str) -> StructType:
            return StructType(
                [
                    *df.select(*column_names).schema,
                    *StructType.fromDDL("shelf bigint, lists array<int>"),
                ]
            )

        partitioned_df = queries_df.select("query", "vector").repartition(
            tasks.choose_task_count(queries_df), "query"
        )
        routed_df = materialize(
            tasks.map_partitions(
                partitioned_df,
                route_queries,
                build_sharded_schema(queries_df, "query", "vector"),
            )
        )
        replica_counts_df = materialize(
            routed_df.groupBy("shelf").agg(
                F.ceil(4 * F.count("*") / shard_size).alias("turns")
            )
        )
        salted_points_df = self.points.withColumn("salt", F.xxhash64("digest")).drop(
            "digest"
        )
        postings_df = tasks.map_partitions(
            salted_points_df,
            shard_postings,
            build_sharded_schema(salted_points_df, "point", "vec_id", "vector"),
        )
        postings_df = postings_df.join(replica_counts_df, "shelf").withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
        )
        salted_queries_df = lookup_join(
            routed_df, replica_counts_df, ["shelf"], "inner"
        ).withColumn("turn", F.pmod(F.xxhash64("query"), "turns"))
        task_key = F.concat_ws(":", "shelf", "turn")
        n_partitions = tasks.choose_task_count(queries_df)
        keyed_dfs = (
            df.withColumn("task", task_key).drop("shelf", "turn", "turns")
            for df in (postings_df, salted_queries_df)
        )
        return tasks.map_cogroups(
            *(df.repartition(n_partitions, "task") for df in keyed_dfs),
            "task",
            scan_shard,
            _CANDIDATES_SCHEMA,
        )


class _ShardLayout(NamedTuple):
    """Maps each posting list to ``ways`` consecutive shards from ``first``. Adjacent short lists share a shard."""

    first: np.ndarray
    ways: np.ndarray

    @classmethod
    def of(cls, list_sizes: np.ndarray, shard_size: int) -> Self:
        shard_counts = np.maximum(-(-list_sizes // shard_size), 1)
        first_shards = np.empty_like(list_sizes)
        shard_id = 0
        current_size = 0
        for list_id, size in enumerate(list_sizes):
            if current_size + size > shard_size:
                shard_id, current_size = shard_id + 1, 0
            first_shards[list_id] = shard_id
            shard_id = shard_id + shard_counts[list_id] - 1
            current_size = current_size + size
        return cls(first_shards, shard_counts)

    def dealt(
        self, batch: pa.RecordBatch, lists: RaggedArray, salts: np.ndarray | None = None
    ) -> Iterator[tasks.Columns]:
        """Replicate each row to every shard that holds one of its lists, along with its list ids on that shard.

        If ``salts`` is given, a row's salt selects a single shard for each list.
        """
        rows, list_ids = lists.rows(), lists.values
        if salts is None:
            shard_ids = concat_ranges(self.first[list_ids], self.ways[list_ids])
            rows, list_ids = np.repeat(rows, self.ways[list_ids]), np.repeat(
                list_ids, self.ways[list_ids]
            )
        else:
            shard_ids = self.first[list_ids] + salts[rows] % self.ways[list_ids]
        order = np.lexsort([shard_ids, rows])
        rows, shard_ids = rows[order], shard_ids[order]
        group_starts = np.flatnonzero(changes(rows, shard_ids))
        shard_lists = RaggedArray(
            list_ids[order], np.append(group_starts, len(rows))
        ).to_list()
        batch_size = max(1, _BLOCK_CELLS // len(batch["vector"][0]))
        for start in range(0, len(group_starts), batch_size):
            copies = {
                name: batch[name].take(rows[group_starts[start : start + batch_size]])
                for name in batch.schema.names
            }
            yield {
                **copies,
                "shelf": shard_ids[group_starts[start : start + batch_size]],
                "lists": shard_lists[start : start + batch_size],
            }


class _TopKAccumulator:
    """Tracks the running top ``k`` points for each query in a batch.

    Candidates are selected by matrix multiplication, then rescored by summing terms in a fixed order. This
    makes a pair's score independent of the block it was processed in, so ties are consistent.
    """

    def __init__(self, queries: np.ndarray, k: int) -> None:
        self.queries = queries
        self.k = k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.floor = np.full(len(queries), -np.inf)
        self.found = [(*np.empty((3, 0), np.int64), np.empty(0))]
        self.pending = 0

    def offer(
        self,
        query_indices: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        error_bound = (
            4 * vectors.shape[1] * np.finfo(float).eps * np.linalg.norm(vectors, axis=1)
        )
        block_size = max(1, _BLOCK_CELLS // 4 // len(vectors))
        for block in (
            query_indices[start : start + block_size]
            for start in range(0, len(query_indices), block_size)
        ):
            products = self.queries[block] @ vectors.T
            tolerance = np.outer(self.lengths[block], error_bound)
            thresholds = self.floor[block]
            if len(vectors) > self.k and np.isinf(thresholds).any():
                thresholds = np.maximum(
                    thresholds,
                    np.partition(products - tolerance, -self.k, axis=1)[:, -self.k],
                )
            query_rows, vector_rows = np.nonzero(
                products + tolerance >= thresholds[:, None]
            )
            self.found.append(
                (
                    block[query_rows],
                    points[vector_rows],
                    ids[vector_rows],
                    self._scores(block[query_rows], vectors, vector_rows),
                )
            )
            self.pending += len(vector_rows)
            if self.pending > self.k * len(self.queries):
                self._settle()

    def columns(self, query_keys: np.ndarray) -> tasks.Columns:
        self._settle()
        query_indices, *rest = self.found[0]
        return _group_results_by_query(query_keys[query_indices], *rest)

    def _scores(
        self, query_indices: np.ndarray, vectors: np.ndarray, vector_rows: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(vector_rows))
        for query_component, vector_component in zip(
            self.queries.T, vectors.T, strict=True
        ):
            scores += query_component[query_indices] * vector_component[vector_rows]
        return scores

    def _settle(self) -> None:
        query_indices, _, _, scores = top_k = _first(
            self.k, *map(np.concatenate, zip(*self.found, strict=True))
        )
        is_kth = positions_within_runs(query_indices) == self.k - 1
        self.floor[query_indices[is_kth]] = scores[is_kth]
        self.found, self.pending = [top_k], 0


def _first(
    k: int,
    query_keys: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` distinct points for each query, sorted by query and descending score."""
    order = np.lexsort([points, ids, -scores, query_keys])
    order = order[changes(query_keys[order], points[order])]
    order = order[positions_within_runs(query_keys[order]) < k]
    return query_keys[order], points[order], ids[order], scores[order]


def _group_results_by_query(
    query_keys: np.ndarray, points: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tasks.Columns:
    offsets = np.append(np.flatnonzero(changes(query_keys)), len(query_keys))
    flat_columns = {"points": points, "ids": ids, "scores": scores}
    return {
        "query": query_keys[offsets[:-1]],
        **{name: RaggedArray(values, offsets) for name, values in flat_columns.items()},
    }


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge any number of partial results into the top ``k`` per query in a streaming pass.

    Returns ``query``, ``point``, ``vec_id`` and ``score``.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        carryover = (*np.empty((3, 0), np.int64), np.empty(0))
        for batch in batches:
            array_columns = [
                _to_ragged_array(batch[name]) for name in ("points", "ids", "scores")
            ]
            candidates = batch["query"].to_numpy()[array_columns[0].rows()], *(
                column.values for column in array_columns
            )
            top_k = _first(
                k, *map(np.concatenate, zip(carryover, candidates, strict=True))
            )
            # Carry over the last query, since its candidates may continue in the next batch.
            is_complete = top_k[0] < batch["query"][-1].as_py()
            yield _group_results_by_query(*(column[is_complete] for column in top_k))
            carryover = tuple(column[~is_complete] for column in top_k)
        yield _group_results_by_query(*carryover)

    merged_df = tasks.map_partitions(
        candidates_df.repartition("query").sortWithinPartitions("query"),
        merge_partition,
        _CANDIDATES_SCHEMA,
    )
    return merged_df.select(
        "query",
        F.inline(F.arrays_zip("points", "ids", "scores")).alias(
            "point", "vec_id", "score"
        ),
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its squared norm ``square`` for each valid row.

    Float vectors are not widened to double, which halves the shuffle size.
    """
    vector_type = (
        "array<float>"
        if df.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    typed_df = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    squared_norm = F.aggregate(
        _vector_as_doubles(), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norm_df = typed_df.where(F.col("vec_id").isNotNull()).withColumn(
        "square", squared_norm
    )
    return with_norm_df.where((F.col("square") > 0) & (F.col("square") < math.inf))


def _with_digests(df: DataFrame, dimensions: int) -> DataFrame:
    """Return the valid rows of the given dimension, with a 128-bit hash of the vector as ``digest``."""
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), _vector_as_doubles())), 16, "0")
        for seed in (0, 1)
    ]
    return (
        _select_valid_vectors(df)
        .where(F.size("vector") == dimensions)
        .withColumn("digest", F.unhex(F.concat(*hashes)))
    )


def _vector_as_doubles() -> Column:
    return F.col("vector").cast("array<double>")


def _sample_by_hash(
    df: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect the ``sample_size`` rows with the smallest seeded hashes, prefiltering to avoid sorting most rows."""
    row_hash = F.pmod(F.xxhash64(F.lit(seed), "vec_id", "digest"), F.lit(1 << 62))
    candidates_df = df.where(
        row_hash <= min(1 << 62, (2 * sample_size + 64 << 62) // row_count)
    )
    return (
        candidates_df.orderBy(row_hash)
        .limit(sample_size)
        .select("digest", "vector")
        .toArrow()
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], lists_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound memory use when each row may be assigned up to ``lists_per_row`` lists."""
    batch_size = max(1, _BLOCK_CELLS // lists_per_row)
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = _to_ragged_array(table["lists"])
    order = np.argsort(lists.values, kind="stable")
    list_ids, group_starts = np.unique(lists.values[order], return_index=True)
    return dict(
        zip(
            list_ids.tolist(),
            np.split(lists.rows()[order], group_starts[1:]),
            strict=False,
        )
    )


def _to_ragged_array(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    return RaggedArray.from_lengths(
        pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(column), -1 if len(column) else 0)
    )


def _numbers(table: pa.Table | pa.RecordBatch, *column_names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in column_names]
