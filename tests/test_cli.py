import json

import pytest
from pyspark.sql import functions as F

from ledgerlens import cli
from ledgerlens.queries import analytics_sql, streams_sql
from ledgerlens.queries.protection import sample_key
from ledgerlens.schema import SENSITIVE_COLUMNS, TABLE_SCHEMAS
from ledgerlens.sources.tables import load, table_path
from ledgerlens.streaming.monitors import DetectionRates
from tests.support import assert_matches_sql

ADMIN_ARGS = ("--role", "admin")


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert (
        exc_info.value.code == 0
        and cli.JOBS[job].__doc__.split()[0] in capsys.readouterr().out
    )


def test_query_writes_all_rows(spark, rough_dir, tmp_path):
    cli.main(["query", "daily_fraud_trend", rough_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), analytics_sql.DAILY_FRAUD_TREND, rough_dir
    )


def test_query_prints_all_rows(spark, rough_dir, capsys):
    cli.main(["query", "fraud_rate_weekday_hour", rough_dir])
    assert (
        len([json.loads(line) for line in capsys.readouterr().out.splitlines()])
        == 7 * 24
    )


def test_rejects_table_with_missing_columns(spark, rough_dir, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns transaction_date string"):
        cli.main(
            [
                "analyse",
                table_path(rough_dir, "score_log"),
                str(tmp_path / "report"),
                "--role",
                "viewer",
            ]
        )


def test_verify_reports_tampered_records_without_sensitive_values(
    spark, rough_dir, tmp_path, capsys
):
    sealed_path, quarantine_path, tampered_path, keys_path = (
        str(tmp_path / name) for name in ("sealed", "aside", "altered", "keys.json")
    )
    (tmp_path / "keys.json").write_text(
        json.dumps({version: sample_key(version).hex() for version in (1, 2, 3)})
    )
    cli.main(
        [
            "seal",
            table_path(rough_dir, "encrypted_archive"),
            sealed_path,
            quarantine_path,
            keys_path,
            "3",
            *ADMIN_ARGS,
        ]
    )
    sealed_df = spark.read.parquet(sealed_path)
    sealed_df.union(
        sealed_df.dropna().limit(1).withColumn("record_id", F.lit(-99))
    ).write.parquet(tampered_path)
    cli.main(["verify", tampered_path, keys_path, "--role", "analyst"])
    (record,) = map(json.loads, capsys.readouterr().out.splitlines())
    assert (record["record_id"], record["tampered"]) == (
        -99,
        list(SENSITIVE_COLUMNS),
    ) and not record.keys() & SENSITIVE_COLUMNS


@pytest.mark.parametrize(
    "command",
    [
        "land export_lines out",
        "strict-load export_lines out other",
        "monitor export_lines out --grants role_grants",
        "analyse bank_transactions out",
        "quarantine bank_transactions out other",
        "publish-predictions score_log out --max-files 1",
        "merge-feed bank_transactions transaction_feed out",
        "update-rates bank_transactions transaction_feed other out",
        "audit-requests access_requests role_grants out",
        "watch-versions transaction_feed out",
        "watch-rates transaction_feed out",
        "watch-quality transaction_feed out",
        "watch-bursts transaction_feed out",
        "watch-labels score_log transaction_feed out",
        "watch-requests access_requests role_grants out",
    ],
    ids=lambda command: command.split()[0],
)
def test_job_runs_from_cli_and_writes_output(spark, rough_dir, tmp_path, command):
    paths = {name: table_path(rough_dir, name) for name in TABLE_SCHEMAS} | {
        n: str(tmp_path / n) for n in ("out", "other")
    }
    cli.main([*(paths.get(arg, arg) for arg in command.split()), *ADMIN_ARGS])
    assert (tmp_path / "out").is_file() or any(
        (tmp_path / "out").rglob("part-*.parquet")
    )


def test_stream_without_trigger_interval_processes_available_data_and_stops(
    spark, rough_dir, tmp_path
):
    output = str(tmp_path / "rates")
    cli.main(
        ["watch-detection", table_path(rough_dir, "score_log"), output, *ADMIN_ARGS]
    )
    assert_matches_sql(
        DetectionRates(spark, output).read(),
        streams_sql.WEEKLY_DETECTION_RATES,
        rough_dir,
    )
