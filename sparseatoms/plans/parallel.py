"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently, so a small write does not leave the cluster idle.

    Actions inherit the caller's job group. All of them finish before this returns or raises.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_with_max_concurrency(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int
) -> None:
    """Run the actions up to `max_workers` at a time, starting the next as soon as one finishes."""
    with ThreadPoolExecutor(max_workers) as pool:
        running = set()
        for action in actions:
            if len(running) == max_workers:
                done, running = wait(running, return_when=FIRST_COMPLETED)
                for future in done:
                    future.result()
            running.add(pool.submit(inheritable_thread_target(spark)(action)))
    for future in running:
        future.result()
