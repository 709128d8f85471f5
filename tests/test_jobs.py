"""Lifecycle and audit trail tests for keys, exports and models. All keys are dummy test values."""

import json

import pytest

from ledgerlens import cli
from ledgerlens.ml.models import boosted_trees
from ledgerlens.ml.split import prepare_labelled_rows
from ledgerlens.operators.access import grants_table
from ledgerlens.plans import auditing, modelling
from ledgerlens.primitives import storage
from ledgerlens.queries import models
from ledgerlens.queries.protection import sample_archive_keys
from ledgerlens.schema import SENSITIVE_COLUMNS, TRANSACTION_SCHEMA
from ledgerlens.sources.tables import load, table_path
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_records,
    collect_rows,
)


@pytest.fixture
def few_trees(monkeypatch):
    for module in (modelling, models):
        monkeypatch.setattr(module, "boosted_trees", lambda: boosted_trees(2, 3))


def test_rerun_writes_only_incomplete_exports(spark, rough_dir, tmp_path):
    def run_exports(grants):
        source_paths = table_path(rough_dir, "access_requests"), table_path(
            rough_dir, "encrypted_archive"
        )
        output_paths = str(tmp_path / "export"), str(tmp_path / "log")
        return collect_rows(
            auditing.serve_exports(
                spark,
                *source_paths,
                grants_table(spark, grants),
                sample_archive_keys(),
                *output_paths
            )
        )

    first_run_rows = run_exports(
        {"admin": ["export", "decrypt"], "analyst": ["export"]}
    )
    log_mtimes = get_file_mtimes(tmp_path / "log")
    (tmp_path / "export" / "clear" / "commit=0" / "_SUCCESS").unlink()
    assert_same_rows(run_exports({"viewer": ["export", "decrypt"]}), first_run_rows)
    assert get_file_mtimes(tmp_path / "log") == log_mtimes


def test_completed_job_cleans_up_intermediate_files(
    spark, rough_dir, few_trees, tmp_path, monkeypatch
):
    storage.shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    mtimes_before = get_file_mtimes(checkpoint_dir)
    transactions_path = table_path(rough_dir, "bank_transactions")
    cli.main(["train", transactions_path, str(tmp_path / "model"), "--role", "admin"])
    cli.main(
        [
            "quarantine",
            transactions_path,
            str(tmp_path / "clean"),
            str(tmp_path / "bad"),
            "--role",
            "admin",
        ]
    )
    assert (
        not list((tmp_path / "shared").iterdir())
        and get_file_mtimes(checkpoint_dir).keys() <= mtimes_before.keys()
    )
