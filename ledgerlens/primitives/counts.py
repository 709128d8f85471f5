"""Collect row counts during a write to avoid a second scan."""

from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_with_counts[T](
    rows: DataFrame, write_fn: Callable[[DataFrame], T], **aggregates: Column
) -> tuple[T, dict[str, int]]:
    """Call ``write_fn`` on the DataFrame and return its result with the observed metrics.

    The metrics are the row count, under ``rows``, and the named ``aggregates``, with null reported as 0.

    ``write_fn`` must run a single action with no shuffle. Metrics are then collected in the final
    stage, where Spark counts each task once even if it is retried.
    """
    spark, aggregates = rows.sparkSession, {"rows": F.count(F.lit(1)), **aggregates}
    observation = getattr(spark._jvm, "org.apache.spark.sql.Observation")()
    _create_observation_manager(spark._jsparkSession).register(observation, rows._jdf)
    result = write_fn(
        rows.observe(
            observation.name(), *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    metrics = observation.getAsJava()
    return result, {name: metrics.get(name) or 0 for name in aggregates}


@lru_cache
def _create_observation_manager(java_session):
    """Create an ObservationManager that is not stored on the session.

    In Spark 4.1, a session is no longer serialisable once it creates its own manager. MLlib models with a training
    summary, such as random forests and logistic regression, reference the session and would then fail to score.
    """
    return getattr(
        SparkContext._jvm, "org.apache.spark.sql.classic.ObservationManager"
    )(java_session)
