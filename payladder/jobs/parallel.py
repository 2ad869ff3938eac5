"""Submit independent Spark actions concurrently, so the cluster is not left idle while straggler tasks finish."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Outcome = TypeVar("Outcome")

_MAX_CONCURRENT_STEPS = 8


def run_in_parallel(
    spark: SparkSession, steps: Mapping[str, Callable[[], Outcome]]
) -> dict[str, Outcome]:
    """Run all steps under the caller's job group and scheduler pool. A failure is raised only after all steps finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
