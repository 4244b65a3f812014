"""Spark session defaults and concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs checkpoint intermediate DataFrames; let Spark delete the files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model searches and streams reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every Column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. All jobs also accept a caller-provided session."""
    builder = SparkSession.builder.appName("bidsift").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list:
    """Run callables that submit Spark jobs on up to `max_workers` threads, and return their results in order.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
