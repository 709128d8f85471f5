"""Command-line interface: ``python -m ledgerlens <job> --help``.

Each job below is a subcommand. Required parameters become positional arguments; those with defaults become options.
Encryption keys are read from a JSON file mapping key versions to hex strings, so they never appear in a process list.
A job runs only if ``--role`` has the required permission in ``--grants`` (default: the standard grants).
Every attempt is logged to the audit trail at ``--trail`` (default: ``audit_trail`` next to the job's table or model).
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import fields
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schema
from ledgerlens.ml.models import random_forest, standard_classifiers
from ledgerlens.ml.stages import chain
from ledgerlens.operators.access import merge_grants
from ledgerlens.operators.protection import Scheme
from ledgerlens.plans import (
    auditing,
    chains,
    encryption,
    landing,
    modelling,
    monitoring,
    upkeep,
)
from ledgerlens.plans.end_to_end import run_end_to_end
from ledgerlens.plans.trail import AuditTrail
from ledgerlens.primitives.storage import (
    beside,
    join,
    read_text,
    short_lived_intermediates,
)
from ledgerlens.queries import (
    access,
    analytics,
    deliveries,
    features,
    models,
    protection,
    quality,
    scores,
    streams,
)
from ledgerlens.session import build_session
from ledgerlens.sources.csv import DEFAULT_DIALECT, Dialect
from ledgerlens.sources.streams import stream_table
from ledgerlens.sources.tables import publish, read_validated_table
from ledgerlens.streaming import alerts, audit, feedback, ingest, monitors


class Gate(NamedTuple):
    """The path argument that determines a job's default audit trail location, and the job's required permission."""

    path_argument: str
    permission: str


JOBS: dict[str, Callable] = {}
JOB_ACCESS_POLICIES: dict[str, Gate] = {}

QUERIES = {
    name: func
    for module in (
        access,
        analytics,
        deliveries,
        features,
        models,
        protection,
        quality,
        scores,
        streams,
    )
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(func).parameters) == ["spark", "data_dir"]
}


def job(
    path_argument: str | None, needs: str = "write"
) -> Callable[[Callable], Callable]:
    """Register a subcommand. Jobs that take ``trail`` authorize and audit themselves; others with a policy are wrapped."""

    def register(func: Callable) -> Callable:
        name = func.__name__.replace("_", "-")
        JOBS[name] = func
        if path_argument:
            JOB_ACCESS_POLICIES[name] = Gate(path_argument, needs)
        return func

    return register


@job("table")
def land(
    spark: SparkSession,
    source: str,
    table: str,
    trail: AuditTrail,
    dialect: Dialect = DEFAULT_DIALECT,
) -> None:
    """Ingest CSV files into a typed table; malformed values become null."""
    landing.ingest_job(spark, source, table, trail, dialect)


@job("table")
def strict_load(
    spark: SparkSession, source: str, table: str, rejections: str
) -> DataFrame:
    """Load only the CSV files that match the schema, and list each rejected file with the reason."""
    return landing.load_strict(spark, source, table, rejections)


@job("table")
def load_csv(
    spark: SparkSession,
    source: str,
    table: str,
    trail: AuditTrail,
    dialect: Dialect = DEFAULT_DIALECT,
) -> None:
    """Load CSV files with any columns and dialect, inferring the schema, including dates and timestamps."""
    landing.load_inferred(spark, source, table, trail, dialect)


@job("report", needs="read")
def monitor(
    spark: SparkSession,
    source: str,
    report: str,
    grants: str | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> None:
    """Validate CSV files, compute fraud totals and write the JSON monitoring report."""
    monitoring.monitor_csv(
        spark,
        source,
        report,
        _read_role_grants(spark, grants) if grants else None,
        dialect,
    )


@job("output_dir")
def model_job(spark: SparkSession, source: str, output_dir: str) -> None:
    """From CSV deliveries to channel rates, a comparison of both models, and test predictions."""
    modelling.run_fraud_model(spark, source, output_dir)


@job("run_dir")
def end_to_end(
    spark: SparkSession, source: str, run_dir: str, key_file: str, key_version: int
) -> None:
    """Ingest, train, score, encrypt, validate and publish in one resumable run."""
    run_end_to_end(spark, source, run_dir, _load_keys(spark, key_file)[key_version])


@job("report", needs="read")
def analyse(spark: SparkSession, transactions: str, report: str) -> DataFrame:
    """Write fraud totals and fraud rates by channel and by time of day."""
    return monitoring.publish_analysis(_transactions(spark, transactions), report)


@job("clean")
def quarantine(
    spark: SparkSession, transactions: str, clean: str, invalid: str
) -> None:
    """Separate rows that violate a data quality rule from valid rows."""
    monitoring.quarantine(_transactions(spark, transactions), clean, invalid)


@job("model")
def train(
    spark: SparkSession,
    transactions: str,
    model: str,
    trail: AuditTrail,
    forest: bool = False,
) -> None:
    """Train the boosted model, or the forest, on labelled transactions and put it in service."""
    modelling.train_job(
        spark, transactions, model, trail, random_forest() if forest else None
    )


@job("model")
def score(
    spark: SparkSession,
    transactions: str,
    model: str,
    predictions: str,
    trail: AuditTrail,
) -> None:
    """Score transactions with the deployed model."""
    modelling.score_job(spark, transactions, model, predictions, trail)


@job("model")
def explain(
    spark: SparkSession,
    transactions: str,
    model: str,
    explanations: str,
    trail: AuditTrail,
) -> None:
    """Write the feature contributions to each transaction's score from the deployed random forest."""
    modelling.explain_job(spark, transactions, model, explanations, trail)


@job("model")
def refresh(
    spark: SparkSession,
    history: str,
    feed: str,
    model: str,
    output_dir: str,
    trail: AuditTrail,
) -> None:
    """Retrain with the feed's labels, and replace the deployed model only if the new one performs better."""
    modelling.refresh_model(spark, history, feed, model, output_dir, trail)


@job("output_dir")
def fit_chains(
    spark: SparkSession, transactions: str, output_dir: str, trail: AuditTrail
) -> None:
    """Fit both ensembles as standard MLlib pipelines, save them, and write their test scores and AUCs."""
    pipelines = {
        name: chain(classifier) for name, classifier in standard_classifiers().items()
    }
    chains.fit_chains(spark, transactions, output_dir, pipelines, trail)


@job("table")
def publish_predictions(
    spark: SparkSession, score_log: str, table: str, max_files: int | None = None
) -> None:
    """Publish each model's latest logged prediction per transaction."""
    modelling.publish_predictions(
        read_validated_table(spark, score_log, schema.SCORE_LOG_SCHEMA),
        table,
        max_files,
    )


@job("store")
def merge_feed(
    spark: SparkSession, history: str, feed: str, store: str, trail: AuditTrail
) -> None:
    """Upsert new and corrected transactions into the stored table."""
    upkeep.merge_job(spark, history, feed, store, trail)


@job("store")
def update_rates(
    spark: SparkSession, history: str, feed: str, store: str, rates: str
) -> None:
    """Upsert the feed and update the stored daily fraud rates per channel."""
    upkeep.update_channel_rates(
        _transactions(spark, history),
        read_validated_table(spark, feed, schema.DELIVERY_SCHEMA),
        store,
        rates,
    )


@job("table")
def encrypt(
    spark: SparkSession,
    transactions: str,
    table: str,
    key_file: str,
    key_version: int,
    trail: AuditTrail,
    bound_to: str | None = None,
) -> None:
    """Publish transactions with sensitive columns encrypted. With --bound-to, use GCM with that column as associated data."""
    scheme = Scheme("GCM", bound_to) if bound_to else Scheme()
    key = _load_keys(spark, key_file)[key_version]
    encryption.encrypt_table(
        spark, transactions, table, key_version, key, trail, scheme
    )


@job("rotated")
def rotate_keys(
    spark: SparkSession,
    archive: str,
    rotated: str,
    key_file: str,
    new_version: int,
    trail: AuditTrail,
) -> None:
    """Re-encrypt the archive with the new key, decrypting with the other keys in the key file."""
    old_keys = _load_keys(spark, key_file)
    new_key = old_keys.pop(new_version)
    encryption.rotate_archive(
        spark, archive, rotated, old_keys, new_version, new_key, trail
    )


@job("sealed")
def seal(
    spark: SparkSession,
    archive: str,
    sealed: str,
    unreadable: str,
    key_file: str,
    new_version: int,
    trail: AuditTrail,
    bound_to: str = "record_id",
) -> None:
    """Migrate the archive to authenticated encryption that binds each value to its record and column."""
    keys = _load_keys(spark, key_file)
    encryption.seal_archive(
        spark,
        archive,
        sealed,
        unreadable,
        keys,
        new_version,
        keys[new_version],
        trail,
        bound_to,
    )


@job("sealed", needs="decrypt")
def verify(
    spark: SparkSession, sealed: str, key_file: str, trail: AuditTrail
) -> DataFrame:
    """List the records of a sealed table whose encrypted values were altered or moved, omitting sensitive columns."""
    decrypted_df = encryption.read_sealed(
        spark, sealed, _load_keys(spark, key_file), trail
    )
    return decrypted_df.where(F.size("tampered") > 0).drop(*schema.SENSITIVE_COLUMNS)


@job("table", needs="decrypt")
def decrypt(
    spark: SparkSession,
    table: str,
    restored: str,
    key_file: str,
    trail: AuditTrail,
    only_new: bool = False,
) -> None:
    """Decrypt an encrypted table. With --only-new, fail if the output path already contains a table."""
    encryption.decrypt_table(
        spark, table, restored, _load_keys(spark, key_file), trail, replace=not only_new
    )


@job(None)
def export(
    spark: SparkSession,
    requests: str,
    archive: str,
    grants: str,
    key_file: str,
    export_dir: str,
    log: str,
) -> None:
    """Serve export requests from the archive, authorizing each by its role. Plaintext also requires decrypt permission."""
    grants_df = merge_grants(
        *[_read_role_grants(spark, path) for path in grants.split(",")]
    )
    auditing.serve_exports(
        spark,
        requests,
        archive,
        grants_df,
        _load_keys(spark, key_file),
        export_dir,
        log,
    )


@job("log")
def audit_requests(spark: SparkSession, requests: str, grants: str, log: str) -> None:
    """Evaluate access requests, append them to the audit log and write a summary to its _summary subdirectory."""
    summary_df = auditing.audit_requests(
        read_validated_table(spark, requests, schema.ACCESS_REQUEST_SCHEMA),
        _read_role_grants(spark, grants),
        log,
    )
    publish(summary_df, join(log, "_summary"))
    logging.getLogger(__name__).info("the summary is in %s", join(log, "_summary"))


@job("table")
def watch_csv(
    spark: SparkSession, landing_dir: str, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append each CSV file that arrives in the landing directory to the typed table."""
    return ingest.ingest_csv(spark, landing_dir, table, interval=interval)


@job("output_dir")
def watch_versions(
    spark: SparkSession, feed: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the current version of each transaction in the feed."""
    return ingest.CurrentVersions(spark, output_dir).start(
        _read_delivery_stream(spark, feed), interval
    )


@job("table")
def watch_encrypt(
    spark: SparkSession,
    feed: str,
    table: str,
    key_file: str,
    key_version: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the feed into a table, encrypting sensitive columns on ingestion."""
    return ingest.encrypt_feed(
        _read_delivery_stream(spark, feed),
        table,
        key_version,
        _load_keys(spark, key_file)[key_version],
        interval,
    )


@job("output_dir")
def watch_rates(
    spark: SparkSession, feed: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly fraud rates per channel."""
    return monitors.ChannelRates(spark, output_dir).start(
        _read_delivery_stream(spark, feed), interval
    )


@job("output_dir")
def watch_quality(
    spark: SparkSession, feed: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain data quality rule results per arrival hour."""
    return monitors.QualityMonitor(spark, output_dir).start(
        _read_delivery_stream(spark, feed), interval
    )


@job("output_dir")
def watch_detection(
    spark: SparkSession, score_log: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each model's detection rate over a one-week sliding window."""
    score_stream = stream_table(spark, score_log, schema.SCORE_LOG_SCHEMA)
    return monitors.DetectionRates(spark, output_dir).start(score_stream, interval)


@job("output_dir")
def watch_labels(
    spark: SparkSession,
    score_log: str,
    feed: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update each logged score's outcome as labels arrive on the feed."""
    score_stream = stream_table(spark, score_log, schema.SCORE_LOG_SCHEMA)
    return feedback.LabelFeedback(spark, output_dir).start(
        score_stream, _read_delivery_stream(spark, feed), interval
    )


@job("labels_dir", needs="read")
def outcomes(spark: SparkSession, labels_dir: str) -> DataFrame:
    """Print each model's confusion matrix and detection rate from the watch-labels output directory."""
    return feedback.LabelFeedback(spark, labels_dir).report()


@job("output_dir")
def watch_scores(
    spark: SparkSession,
    feed: str,
    history: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score transactions as they arrive and raise alerts."""
    return alerts.StreamingScorer(spark, output_dir).start(
        _read_delivery_stream(spark, feed), _transactions(spark, history), interval
    )


@job("output_dir")
def watch_bursts(
    spark: SparkSession, feed: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Alert on customers who make several transactions within minutes."""
    return alerts.CustomerBursts(spark, output_dir).start(
        _read_delivery_stream(spark, feed), interval
    )


@job("output_dir")
def watch_requests(
    spark: SparkSession,
    requests: str,
    grants: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Evaluate and log access requests as they arrive, with daily counts per user."""
    request_stream = stream_table(spark, requests, schema.ACCESS_REQUEST_SCHEMA)
    return audit.StreamingAuditLog(spark, output_dir).start(
        request_stream, _read_role_grants(spark, grants), interval
    )


@job(None)
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query on a directory of tables, and print all result rows or write them as Parquet."""
    result_df = QUERIES[name](spark, data_dir)
    if not output:
        return result_df
    publish(result_df, output)
    return None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerlens", description="Fraud analytics for bank transactions on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, func in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        _add_arguments(subparser, func)
        if name in JOB_ACCESS_POLICIES:
            subparser.add_argument(
                "--role",
                metavar="role",
                help=f"your role, which needs {JOB_ACCESS_POLICIES[name].permission!r}",
            )
            subparser.add_argument("--trail", metavar="trail", help="the audit trail")
            if "grants" not in inspect.signature(func).parameters:
                subparser.add_argument(
                    "--grants",
                    metavar="grants",
                    help="a table of roles and their permissions",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    job_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    name = job_args.pop("job")
    if "dialect" in inspect.signature(JOBS[name]).parameters:
        job_args["dialect"] = Dialect(
            *(job_args.pop(field.name) for field in fields(Dialect))
        )
    spark = build_session(f"ledgerlens {name}")
    job_context, job_args = (
        _prepare_job_context(spark, name, **job_args)
        if name in JOB_ACCESS_POLICIES
        else (nullcontext(), job_args)
    )
    with job_context, short_lived_intermediates(spark):
        result = JOBS[name](spark, **job_args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            _print_json_lines(result)


def _add_arguments(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        option = f"--{name.replace('_', '-')}"
        arg_type = int if parameter.annotation in (int, int | None) else str
        if parameter.annotation is Dialect:
            _add_arguments(parser, Dialect)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                option, type=arg_type, default=parameter.default, metavar=name
            )
        elif parameter.annotation not in (SparkSession, AuditTrail):
            choices = sorted(QUERIES) if func is query and name == "name" else None
            parser.add_argument(name, type=arg_type, choices=choices, metavar=name)


def _prepare_job_context(
    spark: SparkSession, name: str, role: str | None, trail: str | None, **cli_args
) -> tuple[AbstractContextManager, dict]:
    """Return the context manager to run the job in, and the arguments that the job accepts."""
    policy = JOB_ACCESS_POLICIES[name]
    parameters = inspect.signature(JOBS[name]).parameters
    grants_df = (
        _read_role_grants(spark, cli_args["grants"]) if cli_args["grants"] else None
    )
    audit_trail = AuditTrail(
        spark,
        trail or beside(cli_args[policy.path_argument], "audit_trail"),
        role,
        grants_df,
    )
    job_args = {
        arg_name: value
        for arg_name, value in {**cli_args, "trail": audit_trail}.items()
        if arg_name in parameters
    }
    return (
        nullcontext()
        if "trail" in job_args
        else audit_trail.run(JOBS[name].__name__, policy.permission)
    ), job_args


def _print_json_lines(df: DataFrame) -> None:
    """Print each row as a line of JSON, fetching one partition at a time."""
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def _transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_validated_table(spark, path, schema.TRANSACTION_SCHEMA)


def _read_delivery_stream(spark: SparkSession, path: str) -> DataFrame:
    return stream_table(spark, path, schema.DELIVERY_SCHEMA)


def _read_role_grants(spark: SparkSession, path: str) -> DataFrame:
    return read_validated_table(spark, path, schema.ROLE_GRANT_SCHEMA)


def _load_keys(spark: SparkSession, path: str) -> dict[int, bytes]:
    return {
        int(version): bytes.fromhex(key)
        for version, key in json.loads(read_text(spark, path)).items()
    }
