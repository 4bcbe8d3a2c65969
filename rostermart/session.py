"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when dimension partitions fit this threshold, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loads run many short jobs with similar plans; these settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size, such as the one that parses a 29-column line.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every Column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("rostermart")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order.

    Jobs inherit the caller's job group and scheduler pool. All jobs finish before any error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
