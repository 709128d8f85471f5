"""Tests for tokenization and both sequence packing strategies."""

import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import queries, tokenizing
from ledgerlens.llm.arrays import RaggedArray
from ledgerlens.llm.packing import pack_documents, assemble_sequences
from ledgerlens.llm.token_matrices import (
    best_fit_decreasing,
    load_array,
    read_segments,
    write_matrices,
)
from ledgerlens.llm.tokenizing import TextEncoder
from ledgerlens.sources.tables import table_path
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_records, collect_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    " ",
    "a",
    "é",
    "×",
    "字",
    "7",
    "'s",
    "'",
    ".",
    "\x1c",
    "<|endoftext|>",
]
ROWS = [
    *make_edge_case_rows(),
    *((100 + n, generate_text(n, 7 * n)) for n in range(60)),
]


@pytest.fixture(scope="module")
def encoder(spark):
    return queries.load_encoder(spark)


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode(RaggedArray.from_binary(pa.array(texts)))
    assert [encoded[row].tolist() for row in range(len(texts))] == [
        plain_ids(text) for text in texts
    ]


def test_token_ids_are_correct_when_word_cache_overflows(
    encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 300)
    for text in (generate_text(seed, 200) for seed in range(20)):
        assert encoder.encode(RaggedArray.from_binary(pa.array([text])))[
            0
        ].tolist() == plain_ids(text)


def test_idle_worker_evicts_cached_tokenizer(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_IDLE_SECONDS", 0.1)
    worker_tokenizer = tokenizing._get_worker_tokenizer(encoder.definition)
    assert list(
        encoder.encode_batches(
            [pa.record_batch({"doc_id": [1], "text": ["a few words"]})]
        )
    )
    worker_tokenizer.expiry.join()
    assert not tokenizing._get_worker_tokenizer.cache_info().currsize


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding(encoder):
    definition = json.loads(encoder.definition)
    definition["normalizer"] = {
        "type": "Strip",
        "strip_left": True,
        "strip_right": True,
    }
    strip_encoder = TextEncoder(json.dumps(definition), end_id=9)
    expected = Tokenizer.from_str(strip_encoder.definition).encode(" one two ").ids
    assert strip_encoder.encode(RaggedArray.from_binary(pa.array([" one two "])))[
        0
    ].tolist() == [*expected, 9]


def test_packing_fills_all_but_last_sequence_and_preserves_tokens(
    spark, encoder, plain_ids
):
    pieces_df = pack_documents(make_documents_df(spark, ROWS), encoder, 128)
    ids_by_doc = defaultdict(list)
    for piece in sorted(collect_records(pieces_df), key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[
            piece["doc_id"], piece["doc_position"], piece["doc_tokens"]
        ]
        assert (
            piece["start"] == len(token_ids)
            and piece["length"] == len(piece["ids"]) // 4 > 0
        )
        assert (
            piece["sequence_id"] * 128 + piece["offset"]
            == piece["doc_position"] + piece["start"]
        )
        token_ids += unpack_token_ids(piece["ids"])
    expected = [
        (doc_id, len(ids), ids) for doc_id, text in ROWS for ids in [plain_ids(text)]
    ]
    assert_same_rows(
        [(doc_id, size, ids) for (doc_id, _, size), ids in ids_by_doc.items()], expected
    )

    sequences = sorted(
        collect_records(assemble_sequences(pieces_df)),
        key=lambda row: row["sequence_id"],
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {len(row["ids"]) for row in sequences[:-1]} == {4 * 128}
    token_stream = [
        token
        for key in sorted(ids_by_doc, key=lambda key: key[1])
        for token in ids_by_doc[key]
    ]
    assert unpack_token_ids(b"".join(row["ids"] for row in sequences)) == token_stream


def test_packing_is_independent_of_input_partitioning(spark, tmp_path):
    results = []
    for n_files in (1, 7):
        make_documents_df(spark, ROWS).repartition(n_files).write.parquet(
            table_path(str(tmp_path / str(n_files)), "documents")
        )
        results.append(
            collect_rows(
                queries.packed_pieces(spark, str(tmp_path / str(n_files))).orderBy(
                    "sequence_id", "offset"
                )
            )
        )
    assert results[0] == results[1]
    non_null_ids = [doc_id for doc_id, *_ in results[0] if doc_id is not None]
    assert non_null_ids == sorted(non_null_ids)


@pytest.mark.parametrize(
    "query",
    [queries.packed_pieces, queries.packed_matrices],
    ids=["pieces", "matrices"],
)
def test_checksums_match_reference_token_ids(spark, plain_ids, tmp_path, query):
    texts = dict(ROWS)
    make_documents_df(spark, texts.items()).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    encoded = {
        doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts.items()
    }
    pieces = collect_records(query(spark, str(tmp_path)))
    assert sum(piece["length"] for piece in pieces) == sum(map(len, encoded.values()))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            encoded[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )


def test_packing_preserves_input_order_by_default(spark, encoder, configure, tmp_path):
    # File sizes increase, so Spark scans the last file first. Each file is read in several splits.
    ordered_df = make_documents_df(
        spark, [(-n, generate_text(n, n)) for n in range(900)]
    ).repartitionByRange(4, -F.col("doc_id"))
    ordered_df = ordered_df.sortWithinPartitions(-F.col("doc_id"))
    ordered_df.write.option("parquet.block.size", 50_000).parquet(
        str(tmp_path / "docs")
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    stored_df = spark.read.parquet(str(tmp_path / "docs"))
    joined_df = stored_df.join(stored_df.select("doc_id"), "doc_id").orderBy(
        -F.col("doc_id")
    )
    for docs_df in (stored_df, ordered_df, joined_df):
        first_pieces_df = (
            pack_documents(docs_df, encoder).where("start = 0").orderBy("doc_position")
        )
        assert [row[0] for row in collect_rows(first_pieces_df.select("doc_id"))] == [
            -n for n in range(900)
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 37)))
def test_best_fit_decreasing_selects_fullest_row_with_capacity(sizes):
    rows, offsets = best_fit_decreasing(np.array(sizes, np.int64), 37)
    row_lengths = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        assert offsets[item] == max(
            (used for used in row_lengths if used + sizes[item] <= 37), default=0
        )
        row_lengths += [0] * int(rows[item] == len(row_lengths))
        assert row_lengths[rows[item]] == offsets[item]
        row_lengths[rows[item]] += sizes[item]


def test_matrices_store_each_token_once_with_segment_boundaries(
    spark, encoder, plain_ids, tmp_path
):
    matrices_df = write_matrices(
        make_documents_df(spark, ROWS),
        encoder,
        str(tmp_path / "out"),
        128,
        pad_id=7,
        matrix_rows=50,
    )
    actual = [
        (s["doc_id"], s["start"], s["doc_tokens"], unpack_token_ids(s["ids"]))
        for s in collect_records(read_segments(matrices_df))
    ]
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in ROWS]
    expected = [
        (doc_id, i, len(ids), ids[i : i + 128])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 128)
    ]
    assert_same_rows(actual, expected)

    matrices = collect_records(matrices_df)
    assert len({matrix["matrix_id"] for matrix in matrices}) == len(matrices)
    assert sum(matrix["n_tokens"] for matrix in matrices) > 0.99 * 128 * sum(
        matrix["n_rows"] for matrix in matrices
    )
    for matrix in matrices:
        ids, positions, cu_seqlens = (
            load_array(matrix[name])
            for name in ("input_ids", "position_ids", "cu_seqlens")
        )
        assert ids.dtype == np.uint16 and ids.shape == positions.shape == (
            matrix["n_rows"],
            128,
        )
        assert positions.ravel().tolist() == [
            position for size in np.diff(cu_seqlens) for position in range(size)
        ]
        assert not positions[:, 0].any()
        token_mask = np.zeros(ids.shape, bool)
        for segment in matrix["segments"]:
            span = np.s_[
                segment["row"],
                segment["offset"] : segment["offset"] + segment["length"],
            ]
            assert (
                positions[span].tolist() == list(range(segment["length"]))
                and not token_mask[span].any()
            )
            token_mask[span] = True
        assert (ids[~token_mask] == 7).all()


def test_packing_empty_table_returns_no_rows(spark, encoder, tmp_path):
    assert not collect_records(pack_documents(make_documents_df(spark, []), encoder))
    assert not collect_records(
        read_segments(
            write_matrices(make_documents_df(spark, []), encoder, str(tmp_path / "out"))
        )
    )
