"""Run independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def submit(
    pool: ThreadPoolExecutor, func: Callable[..., Result], *args
) -> Future[Result]:
    """Submit ``func`` to ``pool`` with the caller's job group, scheduler pool and scratch scope."""
    thread_target = inheritable_thread_target(SparkSession.active())(func)
    return pool.submit(contextvars.copy_context().run, thread_target, *args)


def run_in_parallel(
    func: Callable[[Item], Result], items: Iterable[Item], threads: int = 4
) -> list[Result]:
    """Apply ``func`` to each item concurrently, preserving input order. Raise the first error."""
    if threads == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(threads) as pool:
        futures = [submit(pool, func, item) for item in items]
    return [future.result() for future in futures]
