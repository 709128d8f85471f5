"""Encode text as token ids using a ``tokenizers`` definition file."""

import functools
import json
import os
import threading
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerlens.llm import tasks
from ledgerlens.llm.arrays import RaggedArray, hash_rows
from ledgerlens.primitives import storage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_TEXTS_PER_CALL = 8192
# Limits each worker's word cache to about 50 MB.
_CACHED_WORDS = 1_200_000
_CACHED_WORD_BYTES = 32
# Workers cache the tokenizer for the next task in the stage and release it after this idle timeout.
_IDLE_SECONDS = 2


@dataclass(frozen=True)
class TextEncoder:
    """A text encoder configured with a tokenizer's JSON definition and an end-of-document token id.

    The definition is serialized with the tasks, so executors do not need the file. Special tokens are not added
    automatically, but any that appear literally in the text map to their ids. Truncation and padding are disabled.
    """

    definition: str
    end_id: int = 0

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None, end_id: int = 0
    ) -> Self:
        """Load a tokenizer from ``folder``, a local path or Spark-readable URI that defaults to ``$TOKENIZER_DIR``."""
        if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
            raise ValueError(
                f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = storage.join(folder, name)
        return cls(
            (
                storage.read_text(spark, path)
                if ":/" in path
                else Path(path).read_text("utf-8")
            ),
            end_id,
        )

    @property
    def id_limit(self) -> int:
        """The exclusive upper bound on token ids."""
        return (
            max(
                self.end_id,
                *_get_worker_tokenizer(self.definition).tokenizer.get_vocab().values(),
            )
            + 1
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's token ids followed by ``end_id``. Invalid UTF-8 is replaced with U+FFFD."""
        ids = _get_worker_tokenizer(self.definition).encode(texts)
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield a partition's ``doc_id`` values and encoded ``text`` in chunks of a few megabytes."""
        _get_worker_tokenizer(self.definition).expiry.cancel()
        for batch in batches:
            for chunk in tasks.split_batch_by_bytes(batch, "text", _SLICE_BYTES):
                yield chunk["doc_id"], self.encode(
                    RaggedArray.from_binary(chunk["text"])
                )
        _get_worker_tokenizer(self.definition).expire_soon()


class _WorkerTokenizer:
    """A per-worker tokenizer that encodes each distinct word only once, provided tokens cannot span words."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut_bytes = _find_safe_split_bytes(json.loads(definition))
        self.known = _WordCache()
        self.expiry = threading.Timer(_IDLE_SECONDS, _release_worker_tokenizer)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        split_offsets = (
            texts.offsets
            if self.cut_bytes is None
            else _find_split_offsets(texts, self.cut_bytes)
        )
        pieces, inverse_indices = RaggedArray(texts.values, split_offsets).distinct()
        hashes = hash_rows(pieces)
        is_cached, cached_ids = self.known.find(pieces, hashes)
        cache_misses = pieces.take(np.flatnonzero(~is_cached))
        new_ids = self._tokenize(cache_misses.to_bytes())
        self.known.add(cache_misses, hashes[~is_cached], new_ids)
        positions = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        ids = RaggedArray.from_binary(
            pa.concat_arrays([cached_ids, new_ids]).take(positions[inverse_indices]),
            ID_TYPE,
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(split_offsets, texts.offsets)]
        )

    def expire_soon(self) -> None:
        self.expiry = threading.Timer(_IDLE_SECONDS, _release_worker_tokenizer)
        self.expiry.daemon = True
        self.expiry.start()

    def _tokenize(self, pieces: list[bytes]) -> pa.Array:
        encoded_pieces = []
        for start in range(0, len(pieces), _TEXTS_PER_CALL):
            texts = [
                piece.decode(errors="replace")
                for piece in pieces[start : start + _TEXTS_PER_CALL]
            ]
            encodings = self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            encoded_pieces += [
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            ]
        return pa.array(encoded_pieces, pa.binary())


class _WordCache:
    """A token id cache for short words. Flat arrays use a third of the memory of a dict and can be fully released."""

    def __init__(self) -> None:
        self.words = self.ids = pa.array([], pa.binary())
        self.hashes = np.empty(0, np.uint64)
        self.entries = np.empty(0, np.int32)

    def find(
        self, words: RaggedArray, hashes: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask for ``words`` and the token ids of the hits."""
        if not len(self.words):
            return np.zeros(len(words), bool), self.ids
        entries = self.entries.take(np.searchsorted(self.hashes, hashes), mode="clip")
        is_cached = pc.equal(
            self.words.take(entries), words.to_binary().cast(pa.binary())
        ).to_numpy(zero_copy_only=False)
        return is_cached, self.ids.take(entries[is_cached])

    def add(self, words: RaggedArray, hashes: np.ndarray, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(words.lengths <= _CACHED_WORD_BYTES)
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        if len(self.words) + len(cacheable) > _CACHED_WORDS:
            # Evict the newer half, since frequent words tend to be cached first.
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.words) // 2],
            )
            is_retained = self.entries < len(self.words)
            self.hashes, self.entries = (
                self.hashes[is_retained],
                self.entries[is_retained],
            )
        insert_positions = np.searchsorted(self.hashes, hashes[cacheable])
        self.hashes = np.insert(self.hashes, insert_positions, hashes[cacheable])
        self.entries = np.insert(
            self.entries, insert_positions, len(self.words) + np.arange(len(cacheable))
        )
        self.words = pa.concat_arrays(
            [self.words, words.to_binary().cast(pa.binary()).take(cacheable)]
        )
        self.ids = pa.concat_arrays([self.ids, ids.take(cacheable)])


@functools.lru_cache(maxsize=2)
def _get_worker_tokenizer(definition: str) -> _WorkerTokenizer:
    return _WorkerTokenizer(definition)


def _release_worker_tokenizer() -> None:
    _get_worker_tokenizer.cache_clear()
    tasks.release_memory()


def _find_safe_split_bytes(definition: dict) -> np.ndarray | None:
    """Return a mask of byte values safe to split before (those in no added token), or None if splitting is unsafe.

    Only byte-level BPE with the default regex is known to separate words, numbers, punctuation and whitespace.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    if not is_splittable:
        return None
    allowed = np.ones(256, bool)
    allowed[list("".join(token["content"] for token in added_tokens).encode())] = False
    return allowed


def _find_split_offsets(texts: RaggedArray, allowed: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus offsets where the regex starts a new token regardless of the preceding text."""
    data = texts.values
    is_graphic = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_non_space = is_graphic.copy()
    # These lead bytes start the two-byte characters U+00C0 to U+07FF, none of which are whitespace.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >= 0x80)
    is_split = np.zeros(len(data) + 1, bool)
    # Split before whitespace that follows non-whitespace, and before digits or punctuation that follow a letter.
    is_split[1:-1] = (
        is_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
        | is_letter[:-1] & is_graphic[1:] & ~is_letter[1:]
    )
    is_split[:-1] &= allowed[data]
    # Also split after a newline with no adjacent whitespace.
    is_split[1:-1] |= is_split[:-2] & (data[:-1] == 0x0A) & is_graphic[1:]
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)
