"""Test helpers for monitoring job I/O and injecting crashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from payladder.sources import files


class SimulatedCrash(BaseException):
    """Simulates a process crash with no opportunity for cleanup."""


@dataclass
class IoMetrics:
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[IoMetrics]:
    """Count the rows read, written and shuffled by Spark tasks in the block. Metrics are populated on exit."""
    source = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    metric_names = ("recordsRead", "recordsWritten", "shuffleRecordsWritten")
    counters = [source.metricRegistry().counter(name) for name in metric_names]
    baselines = [counter.getCount() for counter in counters]
    metrics = IoMetrics()
    yield metrics
    deltas = (
        counter.getCount() - baseline
        for counter, baseline in zip(counters, baselines, strict=True)
    )
    metrics.rows_read, metrics.rows_written, metrics.rows_shuffled = deltas


@contextmanager
def around_every_write(watch: Callable[[str], None]) -> Iterator[None]:
    """Call ``watch`` with the target path before and after each write of data or version metadata."""

    def wrap_write(write_fn):
        def wrapper(writer_or_spark, path, *args, **kwargs):
            watch(path)
            result = write_fn(writer_or_spark, path, *args, **kwargs)
            watch(path)
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, name in (
            (DataFrameWriter, "parquet"),
            (files, "write_bytes"),
            (files, "write_once"),
        ):
            patch.setattr(target, name, wrap_write(getattr(target, name)))
        yield


@contextmanager
def killed_at(place: str, times: int = 1) -> Iterator[None]:
    """Inject a crash before (``times=1``) or after (``times=2``) the first write to a path containing ``place``."""
    matched_paths = []

    def inject_crash(path: str) -> None:
        matched_paths.extend([path] * (place in path))
        if len(matched_paths) >= times:
            raise SimulatedCrash

    with around_every_write(inject_crash), pytest.raises(SimulatedCrash):
        yield
