"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_MAX_CONCURRENT_JOBS = 12


def run_concurrently(
    spark: SparkSession, action: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run ``action`` on each item in a thread pool, so that small stages can share the cluster.

    The actions inherit the caller's job group and tags, so cancelling by either cancels them all.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
