"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# Memory, shuffle partitions and the checkpoint directory are deployment-specific, so they are not set here.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ledgerlens",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for the jobs. The library also works with any other session and never modifies its config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Results are returned in the order of ``actions``. Each action inherits the caller's job group, tags and context.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
