"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_in_parallel(*actions: Callable[[], T]) -> list[T]:
    """Run each action in its own thread, wait for all to finish, and return their results or raise the first error.

    The threads inherit the caller's job group and scheduler pool, so stopping a query also cancels these jobs.
    They also inherit the caller's context variables.
    """
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
