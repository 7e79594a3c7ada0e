"""Run independent writes concurrently so that a small write doesn't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Step = Callable[[], object]


def run_in_parallel(spark: SparkSession, *steps: Step) -> None:
    """Run the steps concurrently in the caller's job group. A failure is raised only after all steps finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
