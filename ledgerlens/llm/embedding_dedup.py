"""Near-duplicate detection for embeddings using sorted random projections (Charikar, STOC 2002).

Each pass computes a random-hyperplane LSH signature for every vector, sorts by label and signature, and
compares vectors within a sliding window. Verified pairs (links) are unioned across passes. The sort is
range-partitioned and comparisons run in tiles, so a dominant label or signature does not cause skew.
The hyperplanes pass through each label's mean, so signatures stay discriminative even for anisotropic
embeddings. A label's window size and pass count depend on the angles between its vectors: they are split
into hash buckets of a few hundred, each bucket is planned separately, and the largest settings are used.

A window cannot cover every link in a dense cluster of near duplicates. A vector with many links in its window
therefore gets a cluster edge (kind ``tie``) to every nearby vector in that window. These edges define the dense
clusters (column ``crowd``), whose internal links are counted exactly without materializing the pairs. This step
skips vectors outside dense clusters and never compares across clusters.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tasks
from ledgerlens.llm.arrays import RaggedArray, concat_ranges
from ledgerlens.llm.components import (
    connected_components,
    compute_star_edges,
    with_component_ids,
)
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.ordered import with_row_number
from ledgerlens.primitives.storage import materialize

log = logging.getLogger(__name__)

TILE_VECTORS = 1024
# Widen the window before exceeding USUAL_PASSES. Extra passes are only added to reach LEAST_RECALL.
USUAL_PASSES = 24
MAX_PASSES = 256
LEAST_RECALL = 0.95

_SIGNATURE_BITS = 64
_QUANTIZATION_SCALE = np.iinfo(np.int16).max
_ROWS_PER_PARTITION_BITS = 33
_PLAN_SAMPLE_VECTORS = 512
_FIXED_POINT_SCALE = 2**24
_BLOCK_VECTORS = 128
# Maximum angle of a cluster edge, as a multiple of the threshold angle.
_TIE_ANGLE = 1.25
_PAIRS_SCHEMA = "a bigint, b bigint, a_copies bigint, b_copies bigint"
_PAIR_KINDS = ("sure", "doubtful", "tie")


class SearchPlan(NamedTuple):
    """Search parameters for one label, and the expected recall for pairs exactly at the threshold."""

    window: int
    passes: int
    recall: float


def find_near_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    window: int = 32,
    recall: float = 0.9999,
    seed: int = 0,
    tile: int = TILE_VECTORS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Reads ``vec_id``, ``embedding`` and ``label``, and returns ``vec_id``, ``n_links``, ``component_id`` and
    ``kept`` for every input row.

    Two rows can only be linked if their labels match and their double-precision cosine similarity is at least
    ``threshold``. :func:`plan_passes` aims to find a pair exactly at the threshold with probability ``recall``,
    and a warning is logged if a label's expected recall is below both that target and ``LEAST_RECALL``.
    ``component_id`` is the smallest id in the component, and exactly one row per component is ``kept``.

    A row has no links if its label is null, or its vector is null, empty or zero, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows link to each other.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1 or not 1 <= window <= tile:
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the window must fit into a tile"
        )
    normalised = _normalise_vectors(vectors)
    # Deduplicate identical unit vectors into one point that represents all their rows.
    valid_rows = normalised.where(F.col("unit").isNotNull())
    point_aggs = (
        F.min("address").alias("node"),
        F.count("*").alias("copies"),
        F.first("unit").alias("unit"),
    )
    points = materialize(valid_rows.groupBy("space", "digest").agg(*point_aggs))

    ranked = _rank_points_per_pass(
        points, _build_search_plans(points, threshold, window, recall, tile), seed
    )
    pairs, cluster_edges = _find_window_pairs(
        ranked, points, threshold, window / 2, tile
    )
    components = _assign_components(points, pairs, cluster_edges, threshold, tile)

    members = lookup_join(
        normalised.select("address", "vec_id", "space", "digest"),
        components,
        ["space", "digest"],
    )
    singleton_defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "root": F.coalesce("root", "address"),
    }
    return with_component_ids(
        members.withColumns(singleton_defaults).drop("space", "digest"), "vec_id"
    ).drop("address")


def plan_passes(
    share: np.ndarray,
    n_vectors: int,
    threshold: float,
    window: int,
    recall: float,
    max_window: int = TILE_VECTORS,
) -> SearchPlan:
    """Plan a search, doubling ``window`` up to ``max_window`` until ``recall`` needs at most ``USUAL_PASSES``.

    ``share`` is a uniform sample of the ``n_vectors`` vectors. The probability that two vectors agree on a
    signature bit depends on their angle after mean-centring. For each sampled vector, this gives the prefix length
    at which its non-matching collisions fit in one window, and the probability that a match at the threshold
    shares that prefix. Vectors in dense clusters are excluded because their links are counted exactly.
    """
    centred = share - share.mean(axis=0)
    scale = (n_vectors - 1) / max(len(share) - 1, 1)
    norms = np.maximum(np.linalg.norm(centred, axis=1), np.finfo(float).eps)
    is_match = share @ share.T >= threshold
    is_sparse = (is_match.sum(axis=1) - 2) * scale < window
    angles = np.arccos(
        np.clip(
            centred[is_sparse] @ centred.T / np.outer(norms[is_sparse], norms), -1, 1
        )
    )
    nonmatch_bit_prob = np.where(is_match[is_sparse], 0, 1 - angles / np.pi)
    match_bit_prob = (
        1
        - np.arccos(np.maximum(1 - (1 - threshold) / norms[is_sparse] ** 2, 0)) / np.pi
    )

    pair_weights = scale * nonmatch_bit_prob
    collisions = []
    while len(collisions) < _SIGNATURE_BITS - 1 and (
        not collisions or (collisions[-1] > window).any()
    ):
        collisions.append(pair_weights.sum(axis=1))
        pair_weights *= nonmatch_bit_prob
    while True:
        prefix_bits = 1 + (np.array(collisions) > window).sum(axis=0)
        # If all points are in a dense cluster, each pass connects a point to it with probability at least 0.5.
        miss_prob = (
            1 - match_bit_prob ** prefix_bits if is_sparse.any() else np.array([0.5])
        )
        recall_by_passes = 1 - (
            miss_prob ** np.arange(1, MAX_PASSES + 1)[:, None]
        ).mean(axis=1)
        target_passes, min_passes = 1 + np.searchsorted(
            recall_by_passes, [recall, min(recall, LEAST_RECALL)]
        )
        if target_passes <= USUAL_PASSES or window == max_window:
            passes = int(
                min(max(min(target_passes, USUAL_PASSES), min_passes), MAX_PASSES)
            )
            return SearchPlan(window, passes, float(recall_by_passes[passes - 1]))
        window = min(2 * window, max_window)


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``address``, a ``unit`` vector (null if invalid) and a ``space`` blocking key."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        next_address = TaskContext.get().partitionId() << _ROWS_PER_PARTITION_BITS
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
            raw = RaggedArray.from_lengths(
                batch["embedding"].flatten().to_numpy(zero_copy_only=False), lengths
            )
            scale = np.zeros(len(raw))
            with np.errstate(all="ignore"):
                # Divide by the largest absolute value first to avoid overflow or underflow when squaring.
                np.maximum.at(scale, raw.rows(), np.abs(raw.values))
                scaled = raw.values / scale[raw.rows()]
                norms = np.sqrt(RaggedArray(scaled * scaled, raw.offsets).sums())
                unit_vectors = RaggedArray(scaled / norms[raw.rows()], raw.offsets)
            is_valid = pc.and_(pa.array(norms > 0), batch["label"].is_valid())
            yield {
                "address": next_address + np.arange(len(raw)),
                "vec_id": batch["vec_id"],
                "label": batch["label"],
                "unit": pc.if_else(is_valid, unit_vectors.to_binary(), None),
            }
            next_address += len(raw)

    input_df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("string"),
        F.col("embedding").cast("array<double>"),
    )
    normalised = tasks.map_partitions(
        input_df, normalise, "address bigint, vec_id bigint, label string, unit binary"
    )
    blocking_key = F.concat_ws(":", F.length("unit"), "label")
    return materialize(
        normalised.withColumns(
            {"space": blocking_key, "digest": F.unhex(F.md5("unit"))}
        ).drop("label")
    )


def _to_matrix(
    packed_vectors: pa.Array | pa.ChunkedArray, dtype=np.float64
) -> np.ndarray:
    return RaggedArray.from_binary(packed_vectors, dtype).values.reshape(
        len(packed_vectors), -1
    )


def _build_search_plans(
    points: DataFrame, threshold: float, window: int, recall: float, tile: int
) -> DataFrame:
    """Compute ``centre``, ``window`` and ``passes`` for each ``space`` from all of its points."""

    def plan_bucket(table: pa.Table) -> tasks.Columns:
        vectors = _to_matrix(table.sort_by("digest")["unit"])
        plan = plan_passes(
            vectors, table["size"][0].as_py(), threshold, window, recall, tile
        )
        plan_columns = {name: [value] for name, value in plan._asdict().items()}
        # Fixed-point sums are independent of aggregation order, so reruns get the same hyperplanes.
        sums = np.rint(vectors.sum(axis=0) * _FIXED_POINT_SCALE).astype(np.int64)
        return {
            "space": table["space"][:1],
            "size": table["size"][:1],
            "sums": [sums],
            **plan_columns,
        }

    sizes = materialize(points.groupBy("space").agg(F.count("*").alias("size")))
    bucket = F.concat_ws(
        ":",
        F.pmod(F.xxhash64("digest"), F.ceil(F.col("size") / _PLAN_SAMPLE_VECTORS)),
        "space",
    )
    bucketed = lookup_join(points, sizes, ["space"], "inner").select(
        "space", "size", "digest", "unit", bucket.alias("share")
    )
    schema = "space string, size bigint, sums array<bigint>, window int, passes int, recall double"
    partials = tasks.map_groups(bucketed, "share", plan_bucket, schema).select(
        "*", F.posexplode("sums").alias("place", "part")
    )

    plan_aggs = (
        F.max("window").alias("window"),
        F.max("passes").alias("passes"),
        F.min("recall").alias("recall"),
    )
    mean = (F.sum("part") / _FIXED_POINT_SCALE / F.max("size")).alias("mean")
    centre = F.array_sort(F.collect_list(F.struct("place", "mean")))["mean"].alias(
        "centre"
    )
    plans = materialize(
        partials.groupBy("space", "place")
        .agg(mean, *plan_aggs)
        .groupBy("space")
        .agg(centre, *plan_aggs)
    )
    if (
        worst := plans.where(F.col("recall") < min(recall, LEAST_RECALL))
        .orderBy("recall")
        .first()
    ):
        log.warning(
            "label %s may miss %.0f%% of its pairs",
            worst.space.partition(":")[2],
            100 - 100 * worst.recall,
        )
    return plans.drop("recall")


def _rank_points_per_pass(points: DataFrame, plans: DataFrame, seed: int) -> DataFrame:
    """Return each point's ``window`` and 0-based global ``rank`` per pass, ordered by pass, space and signature."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for batch in batches:
            for byte_length in pc.unique(pc.binary_length(batch["unit"])):
                dim_batch = batch.filter(
                    pc.equal(pc.binary_length(batch["unit"]), byte_length)
                )
                centres = (
                    dim_batch["centre"].flatten().to_numpy().reshape(len(dim_batch), -1)
                )
                centred, passes = (
                    _to_matrix(dim_batch["unit"]) - centres,
                    dim_batch["passes"].to_numpy(),
                )
                for pass_id in range(passes.max()):
                    planes = np.random.default_rng([seed, pass_id]).normal(
                        size=(centred.shape[1], _SIGNATURE_BITS)
                    )
                    bits = np.packbits(centred[passes > pass_id] @ planes > 0, axis=1)
                    yield {
                        "turn": np.full(len(bits), pass_id, np.int32),
                        "signature": bits.view(">i8").ravel().astype(np.int64),
                        **{
                            name: dim_batch[name].filter(passes > pass_id)
                            for name in ("space", "node", "window")
                        },
                    }

    schema = "turn int, space string, signature bigint, node bigint, window int"
    with_plans = lookup_join(
        points.select("node", "space", "unit"), plans, ["space"], "inner"
    )
    ranked = with_row_number(
        tasks.map_partitions(with_plans, compute_signatures, schema),
        [],
        ["turn", "space", "signature", "node"],
        "rank",
    )
    return ranked.select("node", "turn", "window", (F.col("rank") - 1).alias("rank"))


def _tile_id(rank: Column, tile: int) -> Column:
    return F.call_function("div", rank, F.lit(tile))


def _find_window_pairs(
    ranked: DataFrame,
    points: DataFrame,
    threshold: float,
    min_dense_links: float,
    tile: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct similar pairs within a window, and cluster edges that replace them for high-degree points.

    Every pass shuffles every point, so vectors are quantized to 16 bits. The few pairs within the
    quantization error of the threshold are then verified in double precision.
    """
    cluster_threshold = math.cos(_TIE_ANGLE * math.acos(threshold))

    def find_tile_pairs(table: pa.Table) -> tasks.Columns:
        table, pairs_by_kind = table.sort_by("rank"), {kind: [] for kind in _PAIR_KINDS}
        nodes, copies, windows = (
            table[name].to_numpy() for name in ("node", "copies", "window")
        )
        runs = pc.run_end_encode(
            pc.binary_join_element_wise(
                table["turn"].cast("string"), table["space"], ":"
            )
        )
        run_ends = runs.combine_chunks().run_ends.to_numpy()
        for start, end in zip([0, *run_ends[:-1]], run_ends, strict=True):
            quantized = _to_matrix(table["rounded"][start:end], np.int16).astype(
                np.float64
            )
            # Quantization error is at most half a step per dimension; cosine error is under three times its norm.
            tolerance = 1.5 * math.sqrt(quantized.shape[1]) / _QUANTIZATION_SCALE
            pairs, cosines = _find_similar_in_window(
                quantized, windows[start], min(cluster_threshold, threshold - tolerance)
            )
            is_certain = cosines >= threshold + tolerance
            is_dense = (
                np.bincount(pairs[:, is_certain].ravel(), minlength=len(quantized))
                >= min_dense_links
            )[pairs].any(axis=0)
            pairs_by_kind["sure"].append(start + pairs[:, is_certain & ~is_dense])
            pairs_by_kind["doubtful"].append(
                start
                + pairs[:, (cosines >= threshold - tolerance) & ~is_certain & ~is_dense]
            )
            pairs_by_kind["tie"].append(start + compute_star_edges(pairs[:, is_dense]))
        pair_arrays = [np.hstack(parts) for parts in pairs_by_kind.values()]
        kinds = np.repeat(list(pairs_by_kind), [part.shape[1] for part in pair_arrays])
        pairs = np.hstack(pair_arrays)
        a, b = np.where(nodes[pairs[0]] < nodes[pairs[1]], pairs, pairs[::-1])
        return {
            "a": nodes[a],
            "b": nodes[b],
            "a_copies": copies[a],
            "b_copies": copies[b],
            "kind": kinds,
        }

    # Each tile overlaps the next by one window to catch pairs that span the boundary.
    rank = F.col("rank")
    tile_ids = F.array(
        _tile_id(rank, tile),
        _tile_id(F.greatest(rank - F.col("window"), F.lit(0)), tile),
    )
    tiled = ranked.join(_quantize_vectors(points), "node").withColumn(
        "tile", F.explode(F.array_distinct(tile_ids))
    )
    candidates = materialize(
        tasks.map_groups(
            tiled, "tile", find_tile_pairs, f"{_PAIRS_SCHEMA}, kind string"
        ).distinct()
    )
    matches, borderline, cluster_edges = (
        candidates.where(F.col("kind") == kind).drop("kind") for kind in _PAIR_KINDS
    )
    return (
        matches
        if borderline.isEmpty()
        else matches.union(_verified(borderline, points, threshold))
    ), cluster_edges.select("a", "b")


def _find_similar_in_window(
    steps: np.ndarray, window: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs at most ``window`` apart with similarity of at least ``min_cosine``, and their cosines."""
    pairs, cosines = [], []
    for start in range(0, len(steps), _BLOCK_VECTORS):
        end = start + _BLOCK_VECTORS
        # Dot products of quantized vectors are exact, so a pair gets the same score in every tile.
        similarities = (
            steps[start:end] @ steps[start : end + window].T / _QUANTIZATION_SCALE**2
        )
        matches = np.array(np.nonzero(similarities >= min_cosine))
        matches = matches[
            :, (matches[0] < matches[1]) & (matches[1] <= matches[0] + window)
        ]
        pairs.append(start + matches)
        cosines.append(similarities[*matches])
    return np.hstack(pairs), np.concatenate(cosines)


def _quantize_vectors(points: DataFrame) -> DataFrame:
    """Quantize each point's unit vector to int16, returned in the ``rounded`` column."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            vectors = RaggedArray.from_binary(batch["unit"], np.float64)
            quantized = RaggedArray(
                np.rint(vectors.values * _QUANTIZATION_SCALE).astype(np.int16),
                vectors.offsets,
            )
            yield {
                "node": batch["node"],
                "space": batch["space"],
                "copies": batch["copies"],
                "rounded": quantized,
            }

    schema = "node bigint, space string, copies bigint, rounded binary"
    return tasks.map_partitions(points.drop("digest"), quantize, schema)


def _verified(pairs: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Keep pairs whose cosine meets the threshold. Windows bound the pairs per point, so neither join is skewed."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            a, b = (
                RaggedArray.from_binary(batch[name], np.float64)
                for name in ("a_unit", "b_unit")
            )
            yield batch.filter(
                RaggedArray(a.values * b.values, a.offsets).sums() >= threshold
            )

    for side in ("a", "b"):
        pairs = pairs.join(
            points.select(
                F.col("node").alias(side), F.col("unit").alias(f"{side}_unit")
            ),
            side,
        )
    return materialize(tasks.map_partitions(pairs, verify, _PAIRS_SCHEMA))


def _assign_components(
    points: DataFrame,
    pairs: DataFrame,
    cluster_edges: DataFrame,
    threshold: float,
    tile: int,
) -> DataFrame:
    """Return each point's component ``root`` and ``n_links``, keyed by ``space`` and ``digest``."""
    link_counts = points.select("node", (F.col("copies") - 1).alias("links"))
    edges = pairs.select("a", "b")
    if not cluster_edges.isEmpty():
        non_roots = connected_components(cluster_edges)
        clusters = materialize(
            non_roots.union(non_roots.select("root", "root").distinct()).toDF(
                "node", "crowd"
            )
        )
        intra_counts, intra_edges = _crowd_links(
            points.drop("space", "digest").join(clusters, "node"), threshold, tile
        )
        link_counts = link_counts.union(intra_counts)
        edges = edges.union(intra_edges)
        # Drop intra-cluster pairs, which the exact counts already include.
        for side in ("a", "b"):
            pairs = pairs.join(clusters.toDF(side, f"{side}_crowd"), side, "left")
        pairs = pairs.where(
            F.coalesce(F.col("a_crowd") != F.col("b_crowd"), F.lit(True))
        )
    pair_counts = pairs.select(F.stack(F.lit(2), "a", "b_copies", "b", "a_copies"))
    link_totals = (
        link_counts.union(pair_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    with_roots = points.join(link_totals, "node").join(
        connected_components(edges), "node", "left"
    )
    return materialize(
        with_roots.select(
            "space", "digest", F.coalesce("root", "node").alias("root"), "n_links"
        )
    )


def _crowd_links(
    members: DataFrame, threshold: float, tile: int
) -> tuple[DataFrame, DataFrame]:
    """Return partial link counts within each dense cluster, and edges with the same connectivity as those links.

    Summing ``links`` by ``node`` gives a point's intra-cluster link count. Core points all link to each
    other, so core tiles only need to be compared with non-core tiles.
    """
    ranked = with_row_number(
        _with_core_flag(materialize(members), threshold),
        ["crowd"],
        [~F.col("core"), "node"],
        "rank",
    )
    tiled = materialize(
        ranked.withColumn("place", _tile_id(F.col("rank") - 1, tile)).drop("rank")
    )
    tile_aggs = (
        F.min("core").alias("core"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("first"),
    )
    tiles = materialize(tiled.groupBy("crowd", "place").agg(*tile_aggs))

    core_aggs = (
        F.count("*").alias("core_tiles"),
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
    )
    core_points = lookup_join(
        tiled,
        materialize(tiles.where("core").groupBy("crowd").agg(*core_aggs)),
        ["crowd"],
        "inner",
    )
    core_points = core_points.where(F.col("place") < F.col("core_tiles"))

    def compare_tiles(table: pa.Table) -> tasks.Columns:
        vectors, (nodes, copies, tile_ids) = _to_matrix(table["unit"]), (
            table[name].to_numpy() for name in point_cols
        )
        in_left = tile_ids == tile_ids.min()
        in_right = tile_ids == tile_ids.max()
        adjacency = vectors[in_left] @ vectors[in_right].T >= threshold
        if in_left.all():
            adjacency = np.triu(adjacency, 1)
        n_links = np.zeros(len(nodes), np.int64)
        n_links[in_left] += adjacency @ copies[in_right]
        n_links[in_right] += copies[in_left] @ adjacency
        return {
            "node": nodes[n_links > 0],
            "hub": nodes[_find_local_roots(adjacency, in_left, in_right)][n_links > 0],
            "links": n_links[n_links > 0],
        }

    non_core_tiles = tiles.where("NOT core").repartition(
        tasks.choose_task_count(tiles), "crowd", "place"
    )
    tile_pairs = non_core_tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), "place"))
    )
    tile_id = F.explode(F.array_distinct(F.array("place", "other"))).alias("place")
    pair_sides = tile_pairs.select(
        "crowd", F.concat_ws(":", "crowd", "place", "other").alias("meeting"), tile_id
    )
    point_cols = ("node", "copies", "place")
    repartitioned = tiled.repartition(tasks.choose_task_count(tiled), "crowd", "place")
    pair_points = repartitioned.join(pair_sides, ["crowd", "place"]).select(
        "meeting", "unit", *point_cols
    )
    matches = materialize(
        tasks.map_groups(
            pair_points,
            "meeting",
            compare_tiles,
            "node bigint, hub bigint, links bigint",
        )
    )
    link_counts = matches.select("node", "links").union(
        core_points.select("node", F.col("rows") - F.col("copies"))
    )
    return link_counts, matches.select("node", "hub").union(
        core_points.select("node", "first")
    )


def _find_local_roots(
    adjacency: np.ndarray, in_left: np.ndarray, in_right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within a tile pair."""
    roots = np.arange(len(in_left))
    while True:
        previous_roots = roots.copy()
        roots[in_left] = (
            np.where(adjacency, roots[in_right], roots[in_left, None])
            .min(axis=1)
            .clip(max=roots[in_left])
        )
        roots[in_right] = (
            np.where(adjacency, roots[in_left, None], roots[in_right])
            .min(axis=0)
            .clip(max=roots[in_right])
        )
        roots = roots[roots]
        if (roots == previous_roots).all():
            return roots


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add a ``core`` flag for points within half the threshold angle of their cluster's mean direction."""
    core_cosine = math.cos(math.acos(threshold) / 2 * (1 - 1e-6))

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            vectors = RaggedArray.from_binary(batch["unit"], np.float64)
            dims = concat_ranges(np.zeros(len(vectors), np.int64), vectors.lengths)
            exploded = pa.table(
                {
                    "crowd": batch["crowd"].take(vectors.rows()),
                    "place": dims,
                    "part": vectors.values,
                }
            )
            batch_sums = exploded.group_by(["crowd", "place"]).aggregate(
                [("part", "sum")]
            )
            yield {name: batch_sums[name] for name in batch_sums.column_names}

    def flag_core_points(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            vectors, centres = (
                RaggedArray.from_binary(batch["unit"], np.float64),
                batch["centre"].flatten().to_numpy(),
            )
            dots, squared_norms = (
                RaggedArray(centres * other, vectors.offsets).sums()
                for other in (vectors.values, centres)
            )
            yield {
                "core": dots > core_cosine * np.sqrt(squared_norms),
                **{name: batch[name] for name in member_cols},
            }

    partial_sums = tasks.map_partitions(
        members.select("crowd", "unit"),
        sum_vectors,
        "crowd bigint, place bigint, part_sum double",
    )
    dim_totals = partial_sums.groupBy("crowd", "place").agg(
        F.sum("part_sum").alias("total")
    )
    centre = F.array_sort(F.collect_list(F.struct("place", "total")))["total"].alias(
        "centre"
    )
    with_centres = lookup_join(
        members,
        materialize(dim_totals.groupBy("crowd").agg(centre)),
        ["crowd"],
        "inner",
    )
    member_cols = members.columns
    schema = "node bigint, crowd bigint, copies bigint, unit binary, core boolean"
    return tasks.map_partitions(with_centres, flag_core_points, schema)
