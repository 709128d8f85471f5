import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_digest,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows, collect_rows

HASHES = {"md5": md5_digest, "colliding": lambda content: F.length(content) % 3}


def compute_expected_flags(rows, choose) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    flags = []
    for doc_id, text in rows:
        ids = ids_by_text[text or ""]
        keep_id = choose(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        flags.append(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256((text or "").encode()).hexdigest(),
            )
        )
    return flags


@pytest.mark.parametrize("content_hash", HASHES.values(), ids=HASHES)
@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_deduplicates_by_content_despite_hash_collisions(
    spark, as_if_large, keep, choose, content_hash
):
    docs = make_documents_df(spark, make_edge_case_rows())
    expected = compute_expected_flags(make_edge_case_rows(), choose)
    assert_same_rows(
        collect_rows(mark_exact_duplicates(docs, keep, content_hash)), expected
    )

    deduped_df = drop_exact_duplicates(docs, keep, content_hash)
    assert deduped_df.columns == docs.columns and set(collect_rows(deduped_df)) <= set(
        collect_rows(docs)
    )
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id")),
        [(keep_id,) for keep_id, _ in {(row[1], row[4]) for row in expected}],
    )


def test_heavily_skewed_text_forms_one_duplicate_group(spark, as_if_large):
    rows = [
        (doc_id, "the same" if doc_id % 10 else f"text {doc_id}")
        for doc_id in range(4000)
    ]
    assert_same_rows(
        collect_rows(mark_exact_duplicates(make_documents_df(spark, rows))),
        compute_expected_flags(rows, min),
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(mark_exact_duplicates(make_documents_df(spark, [])))
    assert not collect_rows(drop_exact_duplicates(make_documents_df(spark, [])))
