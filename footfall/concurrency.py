"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently in the caller's job group and return their results in order.

    All actions finish before this returns or raises, so a retry never races an earlier attempt.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply ``action`` to each item concurrently and return the results in order."""
    return run_in_parallel(spark, *(partial(action, item) for item in items))
