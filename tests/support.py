"""Shared test helpers for building small tables and comparing results against reference SQL."""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from itertools import groupby
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens import schema
from ledgerlens.primitives.small import create_local_df


def to_arrow_table(rows: Iterable[Mapping], columns: schema.Columns) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema.to_ddl(columns)))
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all standard tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in schema.TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in schema.TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def fetch_sql_records(statement: str, data_dir: str) -> list[dict]:
    column_names, rows = run_sql(statement, data_dir)
    return [dict(zip(column_names, row, strict=True)) for row in rows]


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    column_names, expected = run_sql(statement, data_dir)
    assert df.columns == column_names
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a 1e-9 tolerance and NaN equals NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 3, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (
            (1,)
            if math.isnan(value)
            else (2, float(f"{value:.6g}") if abs(value) > 1e-9 else 0)
        )
    return 2, value


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def evaluate_expression(spark, data_type: str, values: Iterable, expression) -> list:
    """Evaluate an expression over column ``v`` and return the result for each input value."""
    df = create_local_df(spark, [(value,) for value in values], {"v": data_type})
    return [row[0] for row in collect_rows(df.select(expression))]


def pairwise_auc(scores: Iterable[float], labels: Iterable[float]) -> float:
    """Compute ROC AUC by brute force over all pairs of fraud and non-fraud rows."""
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    difference = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((difference > 0).mean() + (difference == 0).mean() / 2)


def is_held_out(transaction_id: str | None) -> bool:
    if transaction_id is None:
        return False
    return (
        int(hashlib.md5(f"42:{transaction_id}".encode()).hexdigest()[:8], 16) % 10_000
        >= 8_000
    )


def get_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def write_csv_files(
    lines: Iterable[Mapping], output_dir: Path, line_break: str = "\n"
) -> str:
    """Reconstruct CSV files from archived lines and return the output directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    sorted_lines = sorted(lines, key=lambda row: (row["file_name"], row["line_no"]))
    for name, rows in groupby(sorted_lines, key=lambda row: row["file_name"]):
        (output_dir / name).write_bytes(
            "".join(row["line"] + line_break for row in rows).encode()
        )
    return str(output_dir)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    """Run the action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
