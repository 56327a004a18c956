"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 8


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = DEFAULT_CONCURRENCY,
) -> list[Result]:
    """Apply ``job`` to each item on up to ``max_workers`` threads and return the results in order.

    A single small write or model fit leaves most of a cluster idle. The threads inherit the caller's job group and
    scheduler pool, so cancelling the caller cancels them too. Pending items are cancelled when a failure propagates.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run ``jobs`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
