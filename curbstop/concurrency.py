"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently and return their results in input order.

    Threads inherit the caller's context and job group, so cancelling the group cancels their jobs. If an action
    fails, its exception is raised after the remaining actions finish.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


class LazyCache(Generic[T]):
    """Thread-safe cache that builds each value once, on first access. All callers share the result or exception."""

    def __init__(self, factory: Callable[[str], T]):
        self._build = factory
        self._attempts: dict[str, Future[T]] = {}

    def __getitem__(self, name: str) -> T:
        new_future: Future[T] = Future()
        future = self._attempts.setdefault(name, new_future)
        if future is new_future:
            try:
                future.set_result(self._build(name))
            except BaseException as error:
                future.set_exception(error)
        return future.result()
