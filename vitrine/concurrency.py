"""Run independent Spark jobs concurrently to make use of otherwise idle cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

MAX_CONCURRENT_STEPS = 8


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in input order.

    If a step fails, its exception is raised after all steps have finished. The steps inherit the
    caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
