"""Submit independent Spark jobs concurrently, so that short stages don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from reelwright.sources.scratch import bind_scratch_scope

T = TypeVar("T")
R = TypeVar("R")


def side_by_side(
    spark: SparkSession, work: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Map ``work`` over ``inputs`` with one thread each, inheriting the caller's job group, tags and scratch scope."""
    inputs = list(inputs)
    if len(inputs) < 2:
        return [work(value) for value in inputs]
    work = bind_scratch_scope(work)
    with ThreadPoolExecutor(len(inputs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), value)
            for value in inputs
        ]
        return [future.result() for future in futures]
