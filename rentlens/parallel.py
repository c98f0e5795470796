"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to make use of idle cores.

    Steps inherit the caller's job group and tags. If a step fails, its exception is raised after
    all steps have finished.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
