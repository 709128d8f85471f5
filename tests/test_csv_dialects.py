"""Tests for CSV dialects (delimiters, encodings and quoting) and type inference, including dates."""

import json
from datetime import date, datetime

import pytest

from ledgerlens import cli
from ledgerlens.sources import csv
from tests.support import assert_same_rows, collect_records, collect_rows

# Each case lists two values from one column and their expected common type.
TYPE_INFERENCE_CASES = [
    ("-1", "9223372036854775807", "bigint"),
    ("1", "9223372036854775808", "double"),
    ("NA", "1e3", "double"),
    ("2024-02-29", "2024-3-9", "date"),
    ("2024-03-10", "2024-03-10 02:30:00.000001", "timestamp"),
    ("2024-03-10T02:30", "null", "timestamp"),
    ("2024-02-29", "2023-02-29", "string"),
    ("2024", "2024-03-10", "string"),
    ("2024-03-10 02:30:00", "2024-03-10 02:30:00+07:00", "string"),
    ("2024-03-10 02:30:00", "2024-03-10 02:30:00.0000001", "string"),
    ("02:30:00", "12:00:00", "string"),
    ("1", " 2", "string"),
    ("", "N/A", "string"),
]


def test_infers_common_type_across_files(spark, tmp_path):
    header = "|".join(f"c{index}" for index in range(len(TYPE_INFERENCE_CASES)))
    for index in (0, 1):
        (tmp_path / f"{index}.csv").write_text(
            f"{header}\n{'|'.join(case[index] for case in TYPE_INFERENCE_CASES)}\n"
        )
    df = csv.read_inferred(spark, str(tmp_path), 0, csv.Dialect("|"), dates=True)
    assert list(csv.get_type_names(df).values()) == [
        dtype for *_, dtype in TYPE_INFERENCE_CASES
    ]
    assert sorted(collect_rows(df.select("c3", "c4"))) == [
        (date(2024, 2, 29), datetime(2024, 3, 10)),
        (date(2024, 3, 9), datetime(2024, 3, 10, 2, 30, 0, 1)),
    ]


def test_large_file_with_single_byte_encoding_is_read_in_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    lines = ["transaction_id\tcustomer_id", *(f"T{n}\tcafé" for n in range(900))]
    (tmp_path / "a.tsv").write_bytes("\n".join(lines).encode("latin-1"))
    dialect = csv.Dialect("\t", "ISO-8859-1")
    expected = [(f"T{n}", "café") for n in range(900)]
    positional_df = csv.read_transactions(spark, str(tmp_path), dialect).select(
        "transaction_id", "customer_id"
    )
    assert positional_df.rdd.getNumPartitions() > 3
    assert_same_rows(collect_rows(positional_df), expected)
    assert_same_rows(
        collect_rows(
            csv.read_by_name(spark, str(tmp_path), positional_df.columns, dialect)
        ),
        expected,
    )
    assert [
        column["records"]
        for column in collect_records(csv.infer_schemas(spark, str(tmp_path), dialect))
    ] == [900, 900]


def test_land_and_monitor_commands_support_custom_dialect(spark, tmp_path):
    source_path, output_path, report_path = (
        tmp_path / name for name in ("delivery.csv", "table", "report.json")
    )
    source_path.write_text('transaction_id;is_fraud\n"a;\nb";1\nc;0\n', "utf-16")
    options = ["--separator", ";", "--encoding", "UTF-16", "--role", "admin"]
    cli.main(["land", str(source_path), str(output_path), *options])
    cli.main(["monitor", str(source_path), str(report_path), *options])
    assert sorted(
        collect_rows(spark.read.parquet(str(output_path)).select("transaction_id"))
    ) == [("a;\nb",), ("c",)]
    assert json.loads(report_path.read_text())["fraud_stats"] == {
        "total": 2,
        "fraud": 1,
        "normal": 1,
        "fraud_rate_pct": 50,
    }


def test_line_archive_rejects_custom_dialect(spark):
    with pytest.raises(ValueError, match="plain CSV"):
        csv.read_inferred(spark, "lines.parquet", dialect=csv.Dialect(";"))
