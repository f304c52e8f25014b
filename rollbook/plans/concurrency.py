"""Submit independent Spark jobs concurrently so that a small job does not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


@contextmanager
def in_background(
    spark: SparkSession, *actions: Callable[[], T]
) -> Iterator[list[Future[T]]]:
    """Start the actions in the caller's job group, yield their futures and wait for all of them on exit."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently and return their results. All finish before the first failure is raised."""
    with in_background(spark, *actions) as futures:
        return [future.result() for future in futures]
