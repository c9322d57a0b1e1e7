"""Run independent Spark actions concurrently so that short stages don't leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run all steps to completion and return their results by name, or raise an ExceptionGroup if any fail.

    The steps inherit the caller's job group and tags, so cancelling the caller's jobs cancels theirs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise ExceptionGroup(f"failed: {', '.join(errors)}", list(errors.values()))
    return {name: future.result() for name, future in futures.items()}
