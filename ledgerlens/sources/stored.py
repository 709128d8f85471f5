"""Parquet tables with atomic commits, for fault-tolerant jobs.

Each commit is written to a hidden staging directory and then published as ``commit=<n>``. An interrupted write
therefore leaves the previous version readable, and replaying a commit is idempotent. Appends use optimistic
concurrency: one writer gets each commit number and the others retry. A commit contains only changed rows, which
are merged on read. Compaction writes the merged table under ``_snapshots``; for a date-partitioned log, it
rewrites only the changed partitions. A ``_head`` file points to a recent commit to avoid listing them all.
"""

import io
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, suppress
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.primitives import storage
from ledgerlens.primitives.counts import write_with_counts
from ledgerlens.primitives.layout import estimated_bytes
from ledgerlens.primitives.ordered import get_latest_records
from ledgerlens.primitives.small import to_arrow_table, create_local_df
from ledgerlens.schema import Columns, to_ddl
from ledgerlens.sources.swaps import MARKER, quarantine_directory
from ledgerlens.sources.tables import writer_with_success_marker

# Merges newer changes, tagged with their ``commit`` number, into the existing rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

COMMIT_MARKER = "commit"
COMPACTION_CHECK_EVERY = 16
HEAD_FILE, DAYS_FILE = "_head", "_days.json"


def appending(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored.unionByName(changes.drop(COMMIT_MARKER))


def upserting(*keys: str) -> MergeFunction:
    """Return a merge function that upserts changes by key."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return get_latest_records(
            stored.withColumn(COMMIT_MARKER, F.lit(-1)).unionByName(changes),
            keys,
            [COMMIT_MARKER],
        )

    return merge


def adding(keys: Sequence[str], counts: Sequence[str]) -> MergeFunction:
    """Return a merge function that adds signed deltas to the stored counts and drops keys whose first count is 0."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        totals = (
            appending(stored, changes)
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in counts])
        )
        return totals.where(F.col(counts[0]) != 0)

    return merge


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table at ``path``, optionally partitioned by a ``day`` column and seeded with ``initial`` rows."""

    spark: SparkSession
    path: str
    columns: Columns
    fold: MergeFunction = appending
    day: str | None = None
    initial: DataFrame | None = None

    def read(self, until: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the version as of commit ``until``."""
        snapshot, pending = self._parts(until)
        if folders := self._snapshot_folders(snapshot):
            stored = self._scan(self._snapshots, folders).drop(COMMIT_MARKER)
        elif self.initial is not None:
            stored = self.initial
        else:
            stored = create_local_df(self.spark, [], self.columns)
        return (
            self.fold(stored, self._commits(pending)) if pending else stored
        ).select(*self.columns)

    def changes(self, number: int) -> DataFrame:
        """Return the rows written by a single commit."""
        return self._commits([number]).select(*self.columns)

    def last_commit(self) -> int:
        """Return the latest completed commit number, or -1 for a new table."""
        candidates = [self._newest(self.path), self._newest(self._snapshots)]
        return max((number for number in candidates if number is not None), default=-1)

    def commit(self, number: int, changes: DataFrame) -> None:
        """Write a commit unless an earlier attempt completed it. Commit numbers must be consecutive from 0."""
        last_commit = self.last_commit()
        if number <= last_commit:
            return
        if number > last_commit + 1:
            raise ValueError(
                f"{self.path} stands at commit {last_commit} and cannot take commit {number}"
            )
        if self._write(self.path, number, changes):
            self._after_commit(number)

    def append(self, changes: DataFrame | Callable[[int], DataFrame]) -> bool:
        """Write the changes as the next commit. For an existing table, skip an empty commit and return False.

        If the changes depend on the table's contents, pass a function of the last commit number.
        It is called again after a conflict with a concurrent writer.
        """
        while True:
            last_commit = self.last_commit()
            rows = self._laid_out(
                changes(last_commit) if callable(changes) else changes
            )
            with self._staging(self.path) as staging_dir:
                _, counts = write_with_counts(rows, partial(self._store, staging_dir))
                if last_commit >= 0 and not counts["rows"]:
                    return False
                if self._claim(staging_dir, self.path, last_commit + 1):
                    self._after_commit(last_commit + 1)
                    return True

    def append_new(self, rows: DataFrame, key: str) -> bool:
        """Append rows whose key is not already in the table. Keys must be unique within ``rows``.

        A duplicate has the same date as the original, so a date-partitioned table only needs to scan
        the partitions present in ``rows``.
        """

        def get_new_rows(last_commit: int) -> DataFrame:
            if last_commit < 0:
                return rows
            incoming, existing = rows, self.read(last_commit)
            if self.day:
                incoming = storage.checkpoint(rows)
                existing = existing.where(
                    build_day_partition_filter(incoming, self.day)
                )
            return incoming.join(existing.select(key), key, "anti")

        return self.append(get_new_rows)

    def append_few(self, rows: Iterable[Mapping]) -> None:
        """Append a few rows from the driver to an unpartitioned table. The write needs no Spark job or free executor."""
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(rows, self.columns), buffer)
        with self._staging(self.path) as staging_dir:
            storage.write_bytes(
                self.spark,
                storage.join(staging_dir, f"part-{uuid.uuid4()}.parquet"),
                buffer.getvalue(),
            )
            storage.write_text(self.spark, storage.join(staging_dir, MARKER), "")
            number = next(
                filter(
                    partial(self._claim, staging_dir, self.path),
                    count(self.last_commit() + 1),
                )
            )
        # The rows are already committed. If compaction fails on the cluster, a later writer will retry it.
        with suppress(Py4JJavaError):
            self._after_commit(number)

    def compact(self) -> None:
        """Write a snapshot of the merged table so that readers no longer need the existing commits."""
        snapshot, pending = self._parts(None)
        if not pending:
            return
        if not self._is_daily_log:
            self._write(self._snapshots, pending[-1], self.read(pending[-1]))
            return
        changed_days = self._changed_days(pending)
        rows = self._commits(pending)
        if snapshot_folders := self._snapshot_folders(snapshot, changed_days):
            rows = rows.unionByName(self._scan(self._snapshots, snapshot_folders))
        self._write(
            self._snapshots,
            pending[-1],
            rows,
            self._days(snapshot) | dict.fromkeys(changed_days, pending[-1]),
        )

    def compact_if_due(self) -> None:
        """Compact once pending changes reach half the size of the data to rewrite, which keeps the total cost linear."""
        snapshot, pending = self._parts(None)
        folders_to_rewrite = self._snapshot_folders(
            snapshot, self._changed_days(pending) if self._is_daily_log else None
        )
        stored_bytes = sum(
            storage.get_folder_size(self.spark, folder) for folder in folders_to_rewrite
        )
        if snapshot is None and self.initial is not None:
            stored_bytes = estimated_bytes(self.initial)
        # Sample evenly spaced commits so the cost of this check stays bounded however many are pending.
        sampled_commits = pending[:: len(pending) // COMPACTION_CHECK_EVERY + 1]
        sampled_bytes = sum(
            storage.get_folder_size(self.spark, self._folder(self.path, number))
            for number in sampled_commits
        )
        if 2 * sampled_bytes * len(pending) >= stored_bytes * len(sampled_commits):
            self.compact()

    def superseded(self) -> list[str]:
        """List folders that current readers no longer need. Deletion is left to the deployment's retention policy."""
        snapshot, _ = self._parts(None)
        if snapshot is None:
            return []
        commits = [
            self._folder(self.path, number)
            for number in self._numbers(self.path)
            if number <= snapshot
        ]
        old_snapshots = [
            self._folder(self._snapshots, n)
            for n in self._numbers(self._snapshots)
            if n < snapshot
        ]
        if self._is_daily_log:
            partitions = [
                storage.join(folder, day)
                for folder in old_snapshots
                for day in self._day_folders(folder)
            ]
            old_snapshots = sorted(
                set(partitions) - set(self._snapshot_folders(snapshot))
            )
        return commits + old_snapshots

    @property
    def _snapshots(self) -> str:
        return storage.join(self.path, "_snapshots")

    @property
    def _is_daily_log(self) -> bool:
        return self.day is not None and self.fold is appending and self.initial is None

    def _parts(self, until: int | None) -> tuple[int | None, range]:
        """Return the latest snapshot as of commit ``until`` and the range of commits that follow it."""
        last_commit = self.last_commit() if until is None else until
        snapshot = self._newest(self._snapshots, last_commit)
        return snapshot, range(0 if snapshot is None else snapshot + 1, last_commit + 1)

    def _newest(self, root: str, until: int | None = None) -> int | None:
        """Find the latest completed commit up to ``until``, searching forward from the head pointer.

        Falls back to listing commits only if the pointer is unreadable or its commit is incomplete or too new.
        """
        head_path, head_text = storage.join(root, HEAD_FILE), ""
        # A concurrent writer may be replacing the head file.
        with suppress(Py4JJavaError):
            head_text = (
                storage.read_text(self.spark, head_path)
                if storage.exists(self.spark, head_path)
                else ""
            )

        def is_visible(number: int) -> bool:
            return (until is None or number <= until) and storage.is_write_complete(
                self.spark, self._folder(root, number)
            )

        if (
            head_text.endswith("\n")
            and head_text[:-1].isdigit()
            and is_visible(int(head_text))
        ):
            return next(
                number for number in count(int(head_text)) if not is_visible(number + 1)
            )
        return next(filter(is_visible, reversed(self._numbers(root))), None)

    def _numbers(self, root: str) -> list[int]:
        names = storage.list_names(self.spark, root)
        return sorted(
            int(name.removeprefix(f"{COMMIT_MARKER}="))
            for name in names
            if name.startswith(f"{COMMIT_MARKER}=")
        )

    @staticmethod
    def _folder(root: str, number: int) -> str:
        return storage.join(root, f"{COMMIT_MARKER}={number}")

    def _day_folders(self, folder: str) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, folder)
            if name.startswith(f"{self.day}=")
        ]

    def _changed_days(self, pending: Sequence[int]) -> set[str]:
        return {
            day
            for number in pending
            for day in self._day_folders(self._folder(self.path, number))
        }

    def _days(self, snapshot: int | None) -> dict[str, int]:
        """Read the manifest that maps each date partition of a log to the snapshot containing it."""
        if snapshot is None:
            return {}
        manifest_path = storage.join(self._folder(self._snapshots, snapshot), DAYS_FILE)
        return json.loads(storage.read_text(self.spark, manifest_path))

    def _snapshot_folders(
        self, snapshot: int | None, only_days: set[str] | None = None
    ) -> list[str]:
        if not self._is_daily_log:
            return [] if snapshot is None else [self._folder(self._snapshots, snapshot)]
        partitions = [
            (day, number)
            for day, number in self._days(snapshot).items()
            if only_days is None or day in only_days
        ]
        return [
            storage.join(self._folder(self._snapshots, number), day)
            for day, number in partitions
        ]

    def _commits(self, numbers: Sequence[int]) -> DataFrame:
        for number in numbers:
            if not storage.exists(self.spark, self._folder(self.path, number)):
                raise FileNotFoundError(f"{self.path} no longer has commit {number}")
        return self._scan(
            self.path, [self._folder(self.path, number) for number in numbers]
        )

    def _scan(self, root: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self.columns, COMMIT_MARKER: "bigint"})
        ).option("basePath", root)
        return reader.parquet(*folders)

    def _write(
        self,
        root: str,
        number: int,
        rows: DataFrame,
        days: dict[str, int] | None = None,
    ) -> bool:
        """Stage the rows and publish them as commit ``number``. Return False if another writer committed it first."""
        with self._staging(root) as staging_dir:
            self._store(staging_dir, self._laid_out(rows))
            if days is not None:
                storage.write_text(
                    self.spark, storage.join(staging_dir, DAYS_FILE), json.dumps(days)
                )
            return self._claim(staging_dir, root, number)

    def _staging(self, root: str) -> AbstractContextManager[str]:
        return storage.staging(self.spark, storage.join(root, "_staged"))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance date partitions: small ones get one file, large ones span tasks."""
        rows = rows.select(*self.columns)
        return rows.hint("rebalance", self.day) if self.day else rows

    def _store(self, folder: str, rows: DataFrame) -> None:
        writer_with_success_marker(rows).parquet(folder, partitionBy=self.day)

    def _claim(self, staging_dir: str, root: str, number: int) -> bool:
        folder = self._folder(root, number)
        # On storage without atomic directory renames, an interrupted move can leave a partial commit.
        if storage.exists(self.spark, folder) and not storage.is_write_complete(
            self.spark, folder
        ):
            quarantine_directory(self.spark, folder, "unfinished")
        if committed := storage.try_commit_folder(self.spark, staging_dir, folder):
            # The head file is only a hint, and another writer may have it open.
            with suppress(Py4JJavaError):
                storage.write_text(
                    self.spark, storage.join(root, HEAD_FILE), f"{number}\n"
                )
        return committed

    def _after_commit(self, number: int) -> None:
        if number % COMPACTION_CHECK_EVERY == COMPACTION_CHECK_EVERY - 1:
            self.compact_if_due()


def build_day_partition_filter(rows: DataFrame, day: str) -> Column:
    """Build a filter for the dates in ``rows``, including null, using literals to enable partition pruning."""
    epoch_days = [row[0] for row in rows.select(F.unix_date(day)).distinct().collect()]
    predicate = F.col(day).isin(
        [
            F.date_from_unix_date(F.lit(epoch_day))
            for epoch_day in epoch_days
            if epoch_day is not None
        ]
    )
    return predicate | F.col(day).isNull() if None in epoch_days else predicate
