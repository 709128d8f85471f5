"""Brute-force, single-machine reference implementations of the corpus operators. Rows are (id, text) pairs."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

Rows = Sequence[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def id_order(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def remove_duplicate_passages(rows: Rows, window: int) -> list[tuple]:
    """Return (id, word count, removed word count, remaining words joined by spaces) for each row."""
    min_id_by_passage = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        words = split_words(text)
        for start in range(len(words) - window + 1):
            passage = b" ".join(words[start : start + window])
            min_id_by_passage[passage] = min(
                min_id_by_passage[passage], id_order(doc_id)
            )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removal_mask = np.zeros(len(words), bool)
        for start in range(len(words) - window + 1):
            if min_id_by_passage[b" ".join(words[start : start + window])] < id_order(
                doc_id
            ):
                removal_mask[start : start + window] = True
        remaining_text = b" ".join(
            word
            for word, removed in zip(words, removal_mask, strict=True)
            if not removed
        )
        results.append((doc_id, len(words), int(removal_mask.sum()), remaining_text))
    return results


def remove_repeated_byte_spans(rows: Rows, length: int) -> list[tuple]:
    """Return (id, byte count, removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    span_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if span_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, removed in zip(text, removal_mask, strict=True)
                    if not removed
                ),
            )
        )
    return results


def get_shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node in the connected component of each node in ``0 .. n_nodes - 1``."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def get_component_min_ids(
    ids: Sequence[int | None], roots: Sequence[int]
) -> list[int | None]:
    members = defaultdict(list)
    for member, root in zip(ids, roots, strict=True):
        members[root].append(member)
    min_id_by_root = {root: min(group, key=id_order) for root, group in members.items()}
    return [min_id_by_root[root] for root in roots]


def cluster_similar_texts(
    rows: Rows, threshold_pct: int = 80, width: int = 5
) -> list[tuple]:
    """Return (id, shingle count, component id) for each row, using all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            get_component_min_ids(ids, find_connected_components(len(rows), edges)),
            strict=True,
        )
    )


def cluster_similar_vectors(rows: Sequence[tuple], threshold: float) -> list[tuple]:
    """Return (id, degree, component id) for each (id, vector, label) row, using all-pairs cosine similarity per label."""
    unit_vectors = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            unit_vectors[index] = np.array(vector, np.float32).astype(float)
            unit_vectors[index] /= np.linalg.norm(unit_vectors[index])
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = Counter(index for edge in edges for index in edge)
    ids = [row[0] for row in rows]
    component_ids = get_component_min_ids(
        ids, find_connected_components(len(rows), edges)
    )
    return [
        (ids[index], degrees[index], component_ids[index]) for index in range(len(rows))
    ]
