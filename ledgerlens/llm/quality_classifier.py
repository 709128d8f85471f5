"""A text classifier on learned subword embeddings (Joulin et al., "Bag of Tricks", EACL 2017).

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams.
A softmax layer maps that mean to class probabilities. The embeddings are trained by stochastic gradient
descent on a bounded sample of labelled documents. Scoring is one pass over all texts, without a shuffle.
"""

import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import columns, tasks
from ledgerlens.llm.arrays import (
    RaggedArray,
    TokenizedTexts,
    changes,
    combine,
    hash_rows,
    reduce_sliding_windows,
)
from ledgerlens.primitives import storage
from ledgerlens.primitives.layout import repartition_small_input
from ledgerlens.primitives.shipping import ship_package
from ledgerlens.primitives.small import create_local_df

_SLICE_BYTES = 2 << 20
# Weight a repeated word about as heavily as all of a word's character n-grams combined.
_REPETITION_WEIGHT = 16


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings. Character n-grams are taken over a word's bytes, wrapped in ``<`` and ``>``."""

    buckets: int = 1 << 18
    shortest: int = 2
    longest: int = 4

    def of(self, texts: RaggedArray) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Return the word ids per text, the subword buckets per word id, and the bigram buckets per text."""
        words = TokenizedTexts.of(texts)
        hashes = hash_rows(words.vocabulary)
        word_ids = RaggedArray(words.codes, words.starts.offsets)
        return (
            word_ids,
            self._subwords(words.vocabulary, hashes),
            self._pairs(words, hashes),
        )

    def _subwords(self, vocabulary: RaggedArray, hashes: np.ndarray) -> RaggedArray:
        """Return each word's character n-gram buckets, followed by its whole-word bucket."""
        markers = np.tile(np.frombuffer(b"<>", np.uint8), len(vocabulary))
        boundaries = np.column_stack(
            [vocabulary.offsets[:-1], vocabulary.offsets[1:]]
        ).ravel()
        wrapped = RaggedArray.from_lengths(
            np.insert(vocabulary.values, boundaries, markers), vocabulary.lengths + 2
        )
        word_ids = wrapped.rows()
        sizes = range(self.shortest, self.longest + 1)
        remaining_bytes = wrapped.offsets[1:][word_ids] - np.arange(len(word_ids))
        symbols = np.concatenate(
            [wrapped.values, np.zeros(self.longest, np.uint8)]
        ).astype(np.uint64)
        ngrams = np.empty((len(word_ids), len(sizes) + 1), np.int32)
        is_valid = np.column_stack(
            [*(remaining_bytes >= size for size in sizes), remaining_bytes == 1]
        )
        for column, size in enumerate(sizes):
            ngrams[:, column] = self._bucket(
                reduce_sliding_windows(symbols, size)[: len(word_ids)], size
            )
        ngrams[:, -1] = self._bucket(hashes, 0)[word_ids]
        return RaggedArray.from_lengths(
            ngrams[is_valid], RaggedArray(is_valid.sum(axis=1), wrapped.offsets).sums()
        )

    def _pairs(self, words: TokenizedTexts, hashes: np.ndarray) -> RaggedArray:
        starts = words.windows(2)
        first = hashes[words.codes[starts]]
        second = hashes[words.codes[starts + 1]]
        # All repeated-word bigrams share one bucket, so repetition is detected for out-of-vocabulary words too.
        bigrams = np.where(first == second, np.uint64(0), combine(first, second))
        bigram_counts = np.maximum(words.starts.lengths - 1, 0)
        weights = RaggedArray.from_lengths(
            np.where(first == second, _REPETITION_WEIGHT, 1), bigram_counts
        )
        return RaggedArray.from_lengths(
            np.repeat(self._bucket(bigrams, 1), weights.values), weights.sums()
        )

    def _bucket(self, hashes: np.ndarray, feature_type: int) -> np.ndarray:
        return (
            combine(hashes, np.uint64(feature_type)) % np.uint64(self.buckets)
        ).astype(np.int32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_documents`` and ``max_bytes`` cap the sample, drawn by a seeded hash of the ids.

    Training runs ``steps`` single-document updates over shuffled epochs, so a small sample gets just as many updates.
    """

    max_documents: int = 5000
    max_bytes: int = 24 << 20
    dimensions: int = 8
    steps: int = 16_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    features: FeatureConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        features: FeatureConfig = FeatureConfig(),
    ) -> Self:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``), using only text features.

        Other labels and null ids are ignored, and conflicting labels for an id resolve to 1. The model does
        not depend on row order or partitioning. With no labelled documents, every text scores 0.5.
        """
        weights = _train_classifier(
            _sample_training_docs(docs, labels, training), features, training
        )
        tasks.release_memory()
        return cls(features, *weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row.

        Null or blank texts are scored on the bias alone. Each text must fit in task memory at about 40 times its size.
        """
        texts_df = repartition_small_input(
            docs.select(columns.doc_id().alias("doc_id"), columns.text().alias("text"))
        )
        return texts_df.select("doc_id", self._scored(docs.sparkSession).alias("score"))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return repartition_small_input(docs).where(
            self._scored(docs.sparkSession) >= threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            embeddings=self.embeddings,
            output=self.output,
            bias=self.bias,
            **asdict(self.features),
        )
        storage.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = np.load(io.BytesIO(storage.read_bytes(spark, path)))
        features = FeatureConfig(
            *(int(saved[name]) for name in asdict(FeatureConfig()))
        )
        return cls(features, saved["embeddings"], saved["output"], saved["bias"])

    def _scored(self, spark: SparkSession) -> Column:
        """Build the score column. Pooling and the output layer are linear, so tasks need only per-bucket logit margins."""
        ship_package(spark)
        features = self.features
        bias = float(self.bias[1] - self.bias[0])
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            batches = tasks.split_batch_by_bytes(
                pa.record_batch({"text": texts}), "text", _SLICE_BYTES
            )
            means = [
                _mean_margins(features, margins, RaggedArray.from_binary(batch["text"]))
                for batch in batches
            ]
            return pa.array(
                0.5 + 0.5 * np.tanh((np.concatenate([np.empty(0), *means]) + bias) / 2)
            )

        return predict_probability(columns.text())


def _mean_margins(
    features: FeatureConfig, margins: np.ndarray, texts: RaggedArray
) -> np.ndarray:
    words, subwords, bigrams = features.of(texts)
    word_margins = RaggedArray(margins[subwords.values], subwords.offsets).sums()
    total = (
        RaggedArray(word_margins[words.values], words.offsets).sums()
        + RaggedArray(margins[bigrams.values], bigrams.offsets).sums()
    )
    count = (
        RaggedArray(subwords.lengths[words.values], words.offsets).sums()
        + bigrams.lengths
    )
    return total / np.maximum(count, 1)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Collect ``text`` and ``label`` for the first labelled ids in hash order, skipping any over the remaining byte budget."""
    doc_labels = labels.where(F.col("label").isin(0, 1)).groupBy(
        columns.doc_id().alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.max("label").cast("int").alias("label"))
    texts_df = docs.select(
        columns.doc_id().alias("doc_id"), columns.text().alias("text")
    )
    sizes_df = texts_df.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    candidates_df = sizes_df.where(F.col("size") <= training.max_bytes).join(
        doc_labels, "doc_id"
    )
    shuffled_df = candidates_df.orderBy(
        F.xxhash64("doc_id", F.lit(training.seed)), "doc_id"
    )
    selected, remaining_bytes = [], training.max_bytes
    for row in shuffled_df.limit(training.max_documents).collect():
        if row.size <= remaining_bytes:
            selected.append((row.doc_id, row.label))
            remaining_bytes -= row.size
    selected_df = create_local_df(
        docs.sparkSession, selected, {"doc_id": "bigint", "label": "int"}
    )
    sample = texts_df.join(F.broadcast(selected_df), "doc_id").distinct().toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _train_classifier(
    sample: pa.Table, features: FeatureConfig, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    examples = [
        example
        for batch in sample.to_batches()
        for chunk in tasks.split_batch_by_bytes(batch, "text", _SLICE_BYTES // 4)
        for example in _featurize_texts(
            features, RaggedArray.from_binary(chunk["text"])
        )
    ]
    return _run_sgd(examples, sample["label"].to_numpy(), features.buckets, training)


def _featurize_texts(
    features: FeatureConfig, texts: RaggedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct bucket ids and their feature counts, with counts in the smallest dtype that fits."""
    words, subwords, bigrams = features.of(texts)
    token_buckets = subwords.take(words.values)
    text_buckets = RaggedArray(
        token_buckets.values, token_buckets.offsets[words.offsets]
    )
    for row in range(len(texts)):
        bucket_ids = np.sort(np.concatenate([text_buckets[row], bigrams[row]]))
        run_starts = np.flatnonzero(changes(bucket_ids))
        counts = np.diff(run_starts, append=len(bucket_ids))
        yield bucket_ids[run_starts], counts.astype(
            np.min_scalar_type(counts.max(initial=0))
        )


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return (counts / max(int(counts.sum()), 1)).astype(np.float32)


def _run_sgd(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_buckets: int,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy one document at a time, with a learning rate that decays linearly to zero.

    Embeddings are initialised to zero, so features unseen in training contribute no signal.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((num_buckets, training.dimensions), np.float32)
    output = rng.normal(size=(training.dimensions, 2)).astype(np.float32)
    output /= np.linalg.norm(output[:, 1] - output[:, 0])
    bias = np.zeros(2, np.float32)
    one_hot = np.eye(2, dtype=np.float32)
    # Normalised feature weights are small, so an update barely moves the mean embedding. Scale it to compensate.
    nonempty_weights = (
        _normalise_counts(counts) for _, counts in examples if len(counts)
    )
    max_scale = 1 / float(
        np.median([weights @ weights for weights in nonempty_weights] or [1])
    )

    epochs = -(-training.steps // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])[
        : training.steps
    ]
    for step, example_idx in enumerate(order):
        (bucket_ids, counts), lr = examples[example_idx], training.learning_rate * (
            1 - step / len(order)
        )
        vectors, weights = embeddings.take(bucket_ids, axis=0), _normalise_counts(
            counts
        )
        mean_embedding = weights @ vectors
        logits = mean_embedding @ output + bias
        exp_logits = np.exp(logits - logits.max())
        error = exp_logits / exp_logits.sum() - one_hot[labels[example_idx]]
        scale = min(max_scale, 1 / float(weights @ weights)) if len(weights) else 0
        embeddings[bucket_ids] = vectors - np.outer(
            weights, lr * scale * (output @ error)
        )
        output -= 0.01 * lr * np.outer(mean_embedding, error)
        bias -= 0.1 * lr * error
    return embeddings, output, bias
