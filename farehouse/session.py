"""Helpers for creating and configuring a Spark session and running concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression triples the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MIN_LISTING_TASKS = 32


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the CLI. Library functions accept any session."""
    builder = SparkSession.builder.appName("farehouse")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULT_SETTINGS | dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing at a few tasks per core instead of one per path."""
    num_tasks = max(4 * spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Run ``job`` for every item as concurrent Spark jobs and return the results in input order.

    Each thread inherits the caller's job group and tags, so cancelling the caller's work cancels
    these jobs too. Exceptions propagate only after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
