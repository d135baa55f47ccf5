"""Run independent Spark workloads concurrently to make use of otherwise idle cores."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession,
    funcs: Sequence[Callable[[], T]],
    parallelism: int | None = None,
) -> Iterator[T]:
    """Run ``funcs`` concurrently, all at once by default, and yield their results in order.

    Their Spark jobs inherit the caller's job group and scheduler pool. With a ``parallelism`` of 1,
    each function runs lazily when its result is requested.
    """
    if parallelism == 1:
        yield from (func() for func in funcs)
        return
    with ThreadPoolExecutor(parallelism or len(funcs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        yield from (future.result() for future in futures)
