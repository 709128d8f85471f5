"""Crash-safe table replacement: a complete table remains readable if any step is interrupted.

The new table is written to a staging directory and renamed to *ready*. The old table is then moved to *previous*,
the new one is moved into place, and the old one is archived under a timestamped name. These names record the swap's
progress. An error triggers an immediate rollback. After a crash, :func:`resolve_readable_path` finds a complete
table and :func:`recover_swap` completes the swap. Assumes one writer per path at a time. Output from earlier runs
is never deleted.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from ledgerlens.primitives import storage

DATA_FILE, MARKER = "part-", "_SUCCESS"


@dataclass(frozen=True)
class DirectorySwap:
    """Swaps whole directories with two renames. Working directories are hidden siblings of ``path``."""

    spark: SparkSession
    path: str

    def aside(self, suffix: str) -> str:
        return build_hidden_path(self.path, suffix)

    def replace(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a staging directory and swap it in. The staging directory is removed on failure."""
        with storage.staging(self.spark, self.aside("staged")) as staging_path:
            write(staging_path)
            self.install(staging_path)

    def install(self, staging_path: str) -> None:
        """Swap in a fully written table. On error, roll both tables back to their original locations."""
        storage.rename(self.spark, staging_path, self.aside("ready"))
        try:
            self.finish()
        except BaseException:
            if self._has("ready"):
                self._return()
                storage.rename(self.spark, self.aside("ready"), staging_path)
            raise

    def finish(self) -> None:
        """Run any remaining swap steps."""
        if self._has("ready"):
            if not self._has("previous"):
                self._leave()
            self._arrive()
        if self._has("previous"):
            storage.rename(
                self.spark,
                self.aside("previous"),
                self.aside(add_unique_suffix("replaced")),
            )

    def stand_in(self) -> str | None:
        """Return a fallback path to a complete table if an unfinished swap left none at ``path``."""
        if not self._has("ready") or storage.exists(self.spark, self.path):
            return None
        return self.aside("previous" if self._has("previous") else "ready")

    def _leave(self) -> None:
        if storage.exists(self.spark, self.path):
            storage.rename(self.spark, self.path, self.aside("previous"))

    def _arrive(self) -> None:
        storage.rename(self.spark, self.aside("ready"), self.path)

    def _return(self) -> None:
        if self._has("previous"):
            storage.rename(self.spark, self.aside("previous"), self.path)

    def _has(self, suffix: str) -> bool:
        return storage.exists(self.spark, self.aside(suffix))


class InPlaceSwap(DirectorySwap):
    """Swaps files individually so that data always stays under ``path`` and its access controls.

    The success marker is present only while the directory holds a complete table.
    """

    def aside(self, suffix: str) -> str:
        return storage.join(self.path, f"_swap.{suffix}")

    def stand_in(self) -> str | None:
        return (
            self.aside("previous" if self._has("previous") else "ready")
            if self._has("ready")
            else None
        )

    def _leave(self) -> None:
        move_table(self.spark, self.path, self.aside("leaving"), marker_first=True)
        storage.rename(self.spark, self.aside("leaving"), self.aside("previous"))

    def _arrive(self) -> None:
        move_table(self.spark, self.aside("ready"), self.path)
        storage.rename(
            self.spark,
            self.aside("ready"),
            storage.join(self.aside("previous"), "_emptied"),
        )

    def _return(self) -> None:
        if self._has("previous"):
            move_table(self.spark, self.path, self.aside("ready"), marker_first=True)
            storage.rename(self.spark, self.aside("previous"), self.aside("leaving"))
        move_table(self.spark, self.aside("leaving"), self.path)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the complete table's location after an interrupted swap. Read-only, so safe for any reader."""
    return (
        DirectorySwap(spark, path).stand_in()
        or InPlaceSwap(spark, path).stand_in()
        or path
    )


def recover_swap(spark: SparkSession, path: str) -> None:
    """Complete an interrupted swap. Only the path's writer may call this, before starting another swap."""
    for swap_class in (DirectorySwap, InPlaceSwap):
        swap_class(spark, path).finish()


def move_table(
    spark: SparkSession, source: str, target: str, marker_first: bool = False
) -> None:
    """Move the remaining data files from ``source`` to ``target``. The success marker moves last unless ``marker_first``."""
    storage.make_folder(spark, target)
    names = [
        name
        for name in storage.list_names(spark, source)
        if name.startswith((DATA_FILE, MARKER))
    ]
    for name in sorted(names, key=lambda name: (name == MARKER) != marker_first):
        storage.rename(spark, storage.join(source, name), storage.join(target, name))


def quarantine_directory(spark: SparkSession, path: str, reason: str) -> None:
    """Rename a directory to a hidden sibling path that readers ignore."""
    storage.rename(spark, path, build_hidden_path(path, add_unique_suffix(reason)))


def build_hidden_path(path: str, suffix: str) -> str:
    name = path.rstrip("/").rpartition("/")[2].replace("=", "-")
    return storage.beside(path, f"_{name}.{suffix}")


def add_unique_suffix(prefix: str) -> str:
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
