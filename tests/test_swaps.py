"""A table stays readable during a swap, regardless of which step fails."""

from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlens.primitives import storage
from ledgerlens.sources import swaps
from ledgerlens.sources.tables import publish, read_validated_table, read_table

OLD, NEW = [1, 2], [3, 4, 5]


class SimulatedCrash(BaseException):
    pass


@contextmanager
def stopping_at_rename(step: int, for_good: bool):
    """Fail the rename at ``step`` (a transient file system error) and, if ``for_good``, all later renames (a crash)."""
    call_counter = count()
    original_rename = storage.rename

    def failing_rename(*args) -> None:
        if (call_index := next(call_counter)) == step or for_good and call_index > step:
            raise SimulatedCrash if for_good else OSError
        original_rename(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "rename", failing_rename)
        yield


def make_writer(spark, ids: list[int]):
    def write(folder: str) -> None:
        storage.write_text(spark, storage.join(folder, swaps.MARKER), "")
        for row_id in ids:
            pq.write_table(
                pa.table({"id": [row_id]}),
                storage.join(folder, f"part-{row_id}.parquet"),
            )

    return write


def read_ids(folder: str) -> list[int]:
    return sorted(pq.read_table(folder)["id"].to_pylist())


@pytest.mark.parametrize("for_good", [False, True], ids=["error", "crash"])
@pytest.mark.parametrize(
    ("kind", "renames"),
    [(swaps.DirectorySwap, 4), (swaps.InPlaceSwap, 11)],
    ids=["beside", "confined"],
)
def test_failure_at_any_step_leaves_complete_table(
    spark, tmp_path, kind, renames, for_good
):
    for step in range(renames):
        path = str(tmp_path / str(step) / "table")
        make_writer(spark, OLD)(path)
        with stopping_at_rename(step, for_good), pytest.raises(
            (SimulatedCrash, OSError)
        ):
            kind(spark, path).replace(make_writer(spark, NEW))
        assert read_ids(
            swaps.resolve_readable_path(spark, path) if for_good else path
        ) in (OLD, NEW)
        if kind is swaps.InPlaceSwap:
            assert storage.list_names(spark, str(tmp_path / str(step))) == ["table"]

        swaps.recover_swap(spark, path)
        assert read_ids(path) == (
            NEW if step and for_good or step == renames - 1 else OLD
        )
        assert (
            storage.is_write_complete(spark, path)
            and swaps.resolve_readable_path(spark, path) == path
        )


@pytest.mark.parametrize(("confined", "step"), [(False, 2), (True, 3), (True, 6)])
def test_reads_and_next_publish_succeed_after_crash(spark, tmp_path, confined, step):
    path = str(tmp_path / "table")
    publish(spark.range(4, numPartitions=2), path)
    with stopping_at_rename(step, for_good=True), pytest.raises(SimulatedCrash):
        publish(spark.range(6, numPartitions=2), path, confined=confined)
    assert not storage.is_write_complete(spark, path)
    assert (
        read_table(spark, path, {"id": "bigint"}).count()
        == read_validated_table(spark, path, {}).count()
        in (4, 6)
    )
    publish(spark.range(9), path, confined=confined)
    assert read_ids(path) == list(range(9))
