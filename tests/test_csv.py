"""Tests for parity between CSV files and their line archive, and for the ingestion and monitoring jobs."""

import json
from datetime import datetime

import pytest

from ledgerlens.plans import landing, monitoring
from ledgerlens.queries import deliveries, deliveries_sql
from ledgerlens.schema import TRANSACTION_SCHEMA
from ledgerlens.sources import csv
from ledgerlens.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
    run_sql,
    fetch_sql_records,
    write_csv_files,
)


@pytest.fixture
def rough_files(rough_tables, tmp_path, configure):
    """Write the dirty deliveries as CSV files and use small input splits to simulate large files."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    return write_csv_files(
        rough_tables["export_lines"], tmp_path / "landing", line_break="\r\n"
    )


def strip_directories(rows):
    return [(row[0].rsplit("/", 1)[-1], *row[1:]) for row in rows]


def test_csv_ingestion_matches_archive_and_is_idempotent(
    spark, rough_files, rough_dir, tmp_path
):
    for _ in range(2):
        df = landing.ingest_csv(spark, rough_files, str(tmp_path / "table"))
    assert_matches_sql(df, deliveries_sql.TYPED_RECORDS, rough_dir)


def test_lines_are_numbered_across_splits(spark, rough_files, rough_tables):
    expected = [tuple(row.values()) for row in rough_tables["export_lines"]]
    assert_same_rows(
        strip_directories(collect_rows(csv.read_lines(spark, rough_files))), expected
    )


def test_schema_inference_on_files_matches_sql(spark, rough_files, rough_dir):
    _, expected = run_sql(deliveries_sql.INFERRED_SCHEMAS, rough_dir)
    assert_same_rows(
        strip_directories(collect_rows(csv.infer_schemas(spark, rough_files))), expected
    )


def test_strict_load_accepts_or_rejects_entire_files(
    spark, rough_files, rough_dir, tmp_path
):
    output_path = str(tmp_path / "table")
    rejections_path = str(tmp_path / "rejections")
    file_results = strip_directories(
        collect_rows(
            landing.load_strict(spark, rough_files, output_path, rejections_path)
        )
    )
    assert_same_rows(
        file_results, run_sql(deliveries_sql.STRICT_FILE_RESULTS, rough_dir)[1]
    )

    accepted_files = {result[0] for result in file_results if result[-1]}
    assert accepted_files == {
        "clean.csv",
        "late header.csv",
        "quoted+header.csv",
        "header_only.csv",
    }
    _, records = run_sql(deliveries_sql.TYPED_RECORDS, rough_dir)
    assert_same_rows(
        collect_rows(spark.read.parquet(output_path)),
        [row for row in records if row[0] in accepted_files],
    )

    reasons = dict(strip_directories(collect_rows(spark.read.parquet(rejections_path))))
    assert reasons.keys() == {result[0] for result in file_results} - accepted_files
    assert (reasons["blank.csv"], reasons["renamed.csv"]) == (
        "no header",
        "unexpected header",
    )
    assert "malformed records, the first on line" in reasons["large.csv"]


def test_read_inferred_merges_files_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,amount,day,un.used\n1,2,2024-01-01,\n2,NA,2024-01-02,\n"
    )
    (tmp_path / "b.csv").write_text('amount,id,note\n2.5,3,"x,y"\n')
    df = csv.read_inferred(spark, str(tmp_path))
    expected_types = {
        "id": "bigint",
        "amount": "double",
        "day": "string",
        "note": "string",
        "un.used": "string",
    }
    assert dict(df.dtypes) == expected_types | {"unparsed": "map<string,string>"}
    assert_same_rows(
        [tuple(row[name] for name in expected_types) for row in collect_records(df)],
        [
            (1, 2.0, "2024-01-01", None, None),
            (2, None, "2024-01-02", None, None),
            (3, 2.5, None, "x,y", None),
        ],
    )


def test_read_by_name_handles_duplicate_and_empty_header_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,,ID,_metadata,id\n1,2,3,4,5\n")
    assert collect_rows(
        csv.read_by_name(spark, str(tmp_path), ["id", "_metadata", "absent"])
    ) == [("1", "4", None)]


def test_read_inferred_preserves_unparsed_values_and_drops_repeated_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [
                "id,amount",
                *(f"{n},{n}" for n in range(8)),
                "id,amount",
                '8,"1,5"',
                "9.0,9",
            ]
        )
    )
    df = csv.read_inferred(spark, str(tmp_path), tolerance=0.1)
    assert dict(df.dtypes) == {
        "id": "bigint",
        "amount": "bigint",
        "unparsed": "map<string,string>",
    }
    malformed_rows = [(8, None, [("amount", "1,5")]), (None, 9, [("id", "9.0")])]
    assert_same_rows(
        collect_rows(df), [*((n, n, []) for n in range(8)), *malformed_rows]
    )
    assert dict(
        csv.read_inferred(spark, str(tmp_path), tolerance=0).drop("unparsed").dtypes
    ) == {"id": "double", "amount": "string"}


def test_inferred_load_detects_types_and_preserves_all_values(spark, sample_dir):
    column_stats = fetch_sql_records(deliveries_sql.INFERRED_SCHEMAS, sample_dir)
    df = deliveries.csv_inferred_load(spark, sample_dir)
    assert {
        name: dtype.replace("int", "bigint")
        for name, dtype in TRANSACTION_SCHEMA.items()
    }.items() <= dict(df.dtypes).items()

    rows = collect_records(df)
    lines_sql = "SELECT * FROM export_lines WHERE trim(line) <> ''"
    repeated_headers = fetch_sql_records(
        f"SELECT file_name, count(*) - 1 AS n FROM ({lines_sql}) WHERE line LIKE '%transaction_id%' GROUP BY 1",
        sample_dir,
    )
    repeated_headers = {row["file_name"]: row["n"] for row in repeated_headers}
    assert len(rows) == sum(
        c["records"] - repeated_headers[c["file_name"]]
        for c in column_stats
        if c["position"] == 1
    )
    for name in {column["column_name"] for column in column_stats}:
        non_null_count = sum(
            c["records"] - c["missing"] - repeated_headers[c["file_name"]]
            for c in column_stats
            if c["column_name"] == name
        )
        assert (
            sum(row[name] is not None or name in dict(row["unparsed"]) for row in rows)
            == non_null_count
        )


def assert_report_metrics_match(report, data_dir):
    (expected,) = fetch_sql_records(deliveries_sql.MONITORING_METRICS, data_dir)
    failure_counts = [
        expected["missing_amounts"],
        expected["repeated_ids"],
        expected["amounts_out_of_range"],
    ]
    assert [check["failed"] for check in report["quality_checks"]] == failure_counts
    assert [check["passed"] for check in report["quality_checks"]] == [
        not failure_counts[0],
        not failure_counts[1],
        not (failure_counts[0] or failure_counts[2]),
    ]
    assert (report["total"], report["fraud"]) == (expected["total"], expected["fraud"])
    # The dirty deliveries contain extreme label values whose sum does not fit in 64 bits.
    assert report["normal"] == (
        None if expected["fraud"] is None else expected["total"] - expected["fraud"]
    )
    assert report["fraud_rate_pct"] == pytest.approx(expected["fraud_rate_pct"])


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir", "empty_dir"])
def test_monitoring_metrics_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (report,) = collect_records(deliveries.security_monitoring_job(spark, data_dir))
    assert_report_metrics_match(report, data_dir)
    assert report["user_roles"] == fetch_sql_records(
        "SELECT * FROM role_grants ORDER BY role_name", data_dir
    )


def test_monitoring_metrics_match_for_files_and_archive(
    spark, rough_files, rough_dir, as_if_large, tmp_path
):
    for source_path in (rough_files, table_path(rough_dir, "export_lines")):
        (report,) = collect_records(
            monitoring.monitor_csv(spark, source_path, str(tmp_path / "report.json"))
        )
        assert_report_metrics_match(report, rough_dir)


def test_fractional_labels_are_summed_before_truncation(spark, tmp_path):
    (tmp_path / "delivery.csv").write_text("is_fraud\n0.9\n1.0\n9e-1\nyes\nNaN\n")
    report = monitoring.monitor_csv(
        spark, str(tmp_path / "delivery.csv"), str(tmp_path / "report.json")
    ).first()
    assert (report.total, report.fraud, report.normal, report.fraud_rate_pct) == (
        5,
        2,
        3,
        pytest.approx(280 / 3),
    )


def test_monitoring_overwrites_report_with_single_json_document(spark, tmp_path):
    source_path = tmp_path / "delivery.csv"
    report_path = tmp_path / "out" / "report.json"
    report_path.parent.mkdir()
    report_path.write_text("an earlier and much longer report " * 100)
    source_path.write_text(
        "is_fraud,transaction_id,transaction_amount\n1,a,10000000\n0,b,NA\n,c,-10000000\n"
    )
    monitoring.monitor_csv(spark, str(source_path), str(report_path))

    document = json.loads(report_path.read_text())
    assert datetime.fromisoformat(document.pop("timestamp")) <= datetime.now()
    assert document == {
        "quality_checks": [
            {"rule_id": "R001_amount_not_null", "passed": False, "failed": 1},
            {"rule_id": "R002_txn_id_unique", "passed": True, "failed": 0},
            {"rule_id": "R003_amount_range", "passed": False, "failed": 0},
        ],
        "fraud_stats": {"total": 3, "fraud": 1, "normal": 2, "fraud_rate_pct": 50.0},
        "user_roles": {
            "admin": ["read", "write", "decrypt", "export"],
            "analyst": ["read", "decrypt", "export"],
            "viewer": ["read"],
        },
    }
