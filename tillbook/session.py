"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults.

    Jobs also run on any other session. Resource sizing is left to the cluster.
    """
    builder = SparkSession.builder.appName("tillbook").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the DataFrame to a cloned session so that `settings` do not affect concurrent jobs."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    for name, value in settings.items():
        cloned_session.conf().set(name, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(cloned_session, df._jdf.logicalPlan()), spark)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run Spark actions concurrently so that a small action does not leave the cluster idle.

    Waits for all actions to finish before returning the results or raising the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
