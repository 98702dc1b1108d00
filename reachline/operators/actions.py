"""Run independent Spark actions concurrently so that small jobs do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run actions in parallel threads and return their results in order.

    If one fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items concurrently, one thread per item."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
