"""Tests for the built-in queries and the corpus pipeline on sample and edge-case tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerlens.llm import queries, queries_sql
from ledgerlens.llm.mixing import mix
from ledgerlens.primitives.small import create_local_df
from ledgerlens.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows, collect_records, collect_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.fixture(scope="module")
def sample(sample_dir):
    table = pq.read_table(Path(sample_dir, "documents.parquet"))
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
        (queries.source_divergence, queries_sql.SOURCE_DIVERGENCES_SQL),
        (queries.filter_interactions, queries_sql.FILTER_INTERACTIONS_SQL),
    ],
    ids=[
        "exact_duplicates",
        "repeated_passages",
        "source_divergence",
        "filter_interactions",
    ],
)
def test_query_matches_sql_after_executor_loss(
    spark, sample_dir, as_if_large, query, statement
):
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(sample_dir, name)}')"
        )
    expected = connection.sql(statement)
    result_df = query(spark, sample_dir)
    assert (
        result_df.columns == list(expected.columns)
        and result_df.collect()
        and simulate_executor_loss(spark)
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_repeated_bytes_counts_and_hashes_match_brute_force(spark, sample_dir, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.remove_repeated_byte_spans(
            sample, 200
        )
    ]
    assert_same_rows(collect_rows(queries.repeated_bytes(spark, sample_dir)), expected)


def test_license_findings_include_base_phrases_when_longer_rule_matches(
    spark, tmp_path
):
    # The license notices are synthetic.
    rows = [
        (1, "See CC-BY-NC-SA 4.0, and under\nthe MIT  license; cc by nc"),
        (2, None),
    ]
    make_documents_df(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    assert sorted(collect_rows(queries.license_findings(spark, str(tmp_path)))) == [
        (1, 15, 3, 1, 12, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 0.9),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_quality_predictions_are_accurate_on_holdout_set(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(Path(sample_dir, "labels.parquet")).to_pylist()
    }
    scores = collect_records(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scores
    )
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in scores
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 50


def test_packing_strategies_produce_same_token_counts(spark, sample_dir, sample):
    totals = []
    for query in (queries.packed_pieces, queries.packed_matrices):
        totals.append(Counter())
        for piece in collect_records(query(spark, sample_dir)):
            totals[-1][piece["doc_id"], piece["doc_tokens"]] += piece["length"]
    assert totals[0] == totals[1] and len(totals[0]) == len(sample)
    assert all(
        doc_tokens == packed_tokens
        for (_, doc_tokens), packed_tokens in totals[0].items()
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, as_if_large, tmp_path
):
    docs_df = queries.read(spark, sample_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        assert name == "pack" or result_df.dtypes == docs_df.dtypes
        docs_df, outputs[name] = result_df, collect_records(result_df)

    texts = {
        name: [(row["doc_id"], row["text"]) for row in rows]
        for name, rows in outputs.items()
        if name != "pack"
    }
    assert 700 < len(texts["quality"]) < 950 and all(
        text.count("$$$") < 9 for _, text in texts["quality"]
    )
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts["quality"], reverse=True)
    }
    assert sorted(texts["exact_dedup"]) == sorted(
        (doc_id, text) for text, doc_id in min_id_by_text.items()
    )
    canonical_ids = {
        component
        for *_, component in brute_force.cluster_similar_texts(texts["exact_dedup"])
    }
    assert sorted(doc_id for doc_id, _ in texts["near_dedup"]) == sorted(canonical_ids)
    assert len(canonical_ids) < len(texts["exact_dedup"])
    doc_counts = Counter(doc_id for doc_id, _ in texts["mix"])
    assert doc_counts.keys() < canonical_ids and set(doc_counts.values()) == {1, 2}
    packed = sorted(
        (piece["doc_position"], piece["doc_id"])
        for piece in outputs["pack"]
        if piece["start"] == 0
    )
    mixed_df = mix(spark.read.parquet(str(tmp_path / "near_dedup")), queries.MIX_CONFIG)
    assert [doc_id for _, doc_id in packed] == [
        row[0] for row in collect_rows(mixed_df)
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    labels_df = create_local_df(
        spark, [(None, 1), (4, None)], {"doc_id": "bigint", "quality": "int"}
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    pieces = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    assert {piece["doc_id"] for piece in pieces} == (
        {4, -6, 7, None, 8, 10, 11, 12, 2**63 - 2} if rows else set()
    )
