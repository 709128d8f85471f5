import math
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.quality_classifier import QualityClassifier, TrainingConfig
from ledgerlens.primitives.small import create_local_df
from ledgerlens.sources.tables import table_path
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

FAST_TRAINING = TrainingConfig(steps=2000)


def text_of(number: int) -> str:
    """Generate synthetic text, corrupting every fourth document with symbols or repeated words."""
    words = generate_text(number, 40).split()
    corrupted = (
        [f"{word}$$$" for word in words]
        if number % 8
        else [word for word in words[:8] for _ in range(5)]
    )
    return " ".join(words if number % 4 else corrupted)


def labels(spark, rows):
    return create_local_df(spark, rows, {"doc_id": "bigint", "label": "int"})


@pytest.fixture(scope="module")
def corpus(spark):
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(100, 300)),
        (None, 0),
        (1, None),
        (2, 7),
        (7, 1),
        (7, 0),
        (5000, 1),
    ]
    return make_documents_df(
        spark, [*((n, text_of(n)) for n in range(100, 500)), *make_edge_case_rows()]
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(corpus):
    return QualityClassifier.fit(*corpus, FAST_TRAINING)


def test_classifies_unlabelled_documents_accurately(corpus, model):
    scores = collect_rows(model.score(corpus[0]))
    assert len(scores) == 400 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == (n % 4 > 0)
                for n, score in scores
                if n in range(300, 500)
            ]
        )
        >= 0.98
    )


def mix_hashes(first: int, second: int) -> int:
    value = (first * 0x9E3779B97F4A7C15 + second) % 2**64
    value = (value ^ value >> 32) * 0xBF58476D1CE4E5B9 % 2**64
    return value ^ value >> 29


def hash_ngram(ngram: bytes) -> int:
    return (
        mix_hashes(*ngram)
        if len(ngram) == 2
        else mix_hashes(hash_ngram(ngram[:2]), hash_ngram(ngram[-2:]))
    )


def compute_reference_score(model: QualityClassifier, text: str | None) -> float:
    """Compute the softmax score from the text's mean feature embedding, hashing one feature at a time."""
    words, feature_hashes = (text or "").encode().split(), []
    for word in words:
        padded = b"<" + word + b">"
        feature_hashes += [
            mix_hashes(hash_ngram(padded[i : i + n]), n)
            for n in (2, 3, 4)
            for i in range(len(padded) - n + 1)
        ]
        feature_hashes.append(mix_hashes(xxhash.xxh3_64_intdigest(word), 0))
    for first, second in pairwise(map(xxhash.xxh3_64_intdigest, words)):
        feature_hashes += (
            [mix_hashes(0, 1)] * 16
            if first == second
            else [mix_hashes(mix_hashes(first, second), 1)]
        )
    vectors = model.embeddings[
        [value % model.features.buckets for value in feature_hashes]
    ].astype(float)
    logits = (
        vectors.sum(axis=0) / max(len(feature_hashes), 1) @ model.output + model.bias
    )
    return math.exp(logits[1]) / (math.exp(logits[0]) + math.exp(logits[1]))


def test_scores_match_reference_implementation(spark, model):
    texts = [
        *map(text_of, range(300, 320)),
        *(text for _, text in make_edge_case_rows()),
    ]
    scores = [
        score
        for _, score in sorted(
            collect_rows(model.score(make_documents_df(spark, enumerate(texts))))
        )
    ]
    assert scores == pytest.approx(
        [compute_reference_score(model, text) for text in texts], abs=1e-5
    )


def test_held_out_labels_do_not_affect_scores(spark, corpus, tmp_path):
    true_label = (F.col("doc_id") % 4 > 0).cast("int")
    results = []
    for name, quality in {
        "true": true_label,
        "flipped": F.when(queries.is_held_out(), 1 - true_label).otherwise(true_label),
    }.items():
        corpus[0].write.parquet(table_path(str(tmp_path / name), "documents"))
        corpus[0].select("doc_id", quality.alias("quality")).write.parquet(
            table_path(str(tmp_path / name), "labels")
        )
        results.append(
            collect_rows(queries.quality_scores(spark, str(tmp_path / name)))
        )
    assert_same_rows(*results)


def test_sampling_continues_past_documents_that_exceed_byte_budget(spark):
    rows = [(n, "long " * 300 if n % 2 else f"word{n}") for n in range(40)]
    labels_df = labels(spark, [(n, n % 4 // 2) for n in range(40)])
    classifier = QualityClassifier.fit(
        make_documents_df(spark, rows),
        labels_df,
        TrainingConfig(steps=200, max_bytes=2000),
    )
    word_hashes = [xxhash.xxh3_64_intdigest(text.encode()) for _, text in rows[::2]]
    assert all(
        classifier.embeddings[
            mix_hashes(word_hash, 0) % classifier.features.buckets
        ].any()
        for word_hash in word_hashes
    )


def test_filters_by_score_threshold_and_preserves_columns(corpus, model):
    docs = corpus[0]
    filtered_df = model.keep(corpus[0], 0.3)
    assert filtered_df.columns == docs.columns and set(
        collect_rows(filtered_df)
    ) <= set(collect_rows(docs))
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id")),
        [(n,) for n, score in collect_rows(model.score(docs)) if score >= 0.3],
    )


def test_model_is_unchanged_by_repartitioning_and_save_load_round_trip(
    spark, corpus, model, tmp_path
):
    QualityClassifier.fit(corpus[0].repartition(7), corpus[1], FAST_TRAINING).save(
        spark, str(tmp_path / "model.npz")
    )
    loaded_model = QualityClassifier.load(spark, str(tmp_path / "model.npz"))
    assert loaded_model.features == model.features and np.array_equal(
        loaded_model.embeddings, model.embeddings
    )


@pytest.mark.parametrize("bound", [{"max_documents": 5}, {"max_bytes": 2000}])
def test_training_sample_respects_size_limits(corpus, model, bound):
    small_sample_model = QualityClassifier.fit(
        *corpus, TrainingConfig(steps=50, **bound)
    )
    assert (
        0
        < np.count_nonzero(small_sample_model.embeddings[:, 0])
        < np.count_nonzero(model.embeddings[:, 0]) / 5
    )


def test_scores_default_to_one_half_without_labels(spark, corpus):
    untrained_model = QualityClassifier.fit(corpus[0], labels(spark, []))
    assert {score for _, score in collect_rows(untrained_model.score(corpus[0]))} == {
        0.5
    }
    assert not collect_rows(untrained_model.score(make_documents_df(spark, [])))
