"""Submit independent Spark actions concurrently so that their small stages overlap."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def run_together(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run actions on threads that inherit the caller's job group, and return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
