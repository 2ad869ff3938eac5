"""Run this package's Arrow functions on executors that may not have it installed."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from math import ceil
from operator import iadd
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payladder.llm.corpus import lean
from payladder.sources.files import write_bytes
from payladder.sources.scratch import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

MAX_PARTITIONS = 50_000

_MAX_COUNT_SLICES = 512
_SLICE_SCHEMA = "first bigint, kind string, counts binary"
_PACKAGE_DIR = Path(__file__).parents[1]
_ADD_PY_FILE_LOCK = Lock()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after making this package importable on the executors."""
    _make_importable(rows.sparkSession)
    return rows.mapInArrow(lambda batches: _run(func, batches), schema)


def map_tasks(
    inputs: Sequence[DataFrame],
    task: str,
    tasks: int,
    func: Callable[..., pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Group one input, or cogroup two ``inputs``, by the column ``task`` and apply ``func`` to each group.

    Each key, an integer in ``range(tasks)``, gets its own partition. Beyond ``MAX_PARTITIONS``, keys are spread
    evenly over the partitions, and a worker processes them sequentially.
    """
    _make_importable(inputs[0].sparkSession)
    # Fresh column ids let Spark disambiguate two inputs that come from the same table.
    aliased_inputs = (df.toDF(*df.columns) for df in inputs)
    first, *others = (
        df.repartitionById(min(tasks, MAX_PARTITIONS), task).groupBy(task)
        for df in aliased_inputs
    )
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: _run(func, left, right), schema
        )
    return first.applyInArrow(lambda rows: _run(func, rows), schema)


def aggregate_counts(
    rows: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size`` counts that ``count_batch`` returns for each batch. Only the total is collected to the driver.

    Each task emits its counts in a bounded number of slices, each using the smallest integer dtype that fits.
    """
    slice_size = ceil(size / _MAX_COUNT_SLICES)

    def decode_slices(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(size, np.int64)
        for start, dtype, payload in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            counts[start : start + slice_size] += np.frombuffer(payload, dtype).astype(
                np.int64
            )
        return counts

    def sum_counts(
        batches: Batches, get_counts: Callable[[pa.RecordBatch], np.ndarray]
    ) -> np.ndarray:
        return reduce(iadd, map(get_counts, batches), np.zeros(size, np.int64))

    partial_sums = map_batches(
        rows,
        lambda batches: _encode_count_slices(
            sum_counts(batches, count_batch), slice_size
        ),
        _SLICE_SCHEMA,
    )
    totals = map_batches(
        partial_sums.repartition("first"),
        lambda batches: _encode_count_slices(
            sum_counts(batches, decode_slices), slice_size
        ),
        _SLICE_SCHEMA,
    )
    with lean(rows.sparkSession):
        return sum_counts(totals.toArrow().to_batches(), decode_slices)


def _encode_count_slices(counts: np.ndarray, slice_size: int) -> Batches:
    slices = {
        start: counts[start : start + slice_size]
        for start in range(0, len(counts), slice_size)
    }
    if downcast_slices := {
        start: values.astype(np.min_scalar_type(max_count))
        for start, values in slices.items()
        if (max_count := values.max())
    }:
        dtypes, payloads = zip(
            *(
                (values.dtype.str, values.tobytes())
                for values in downcast_slices.values()
            ),
            strict=True,
        )
        yield pa.record_batch(
            {"first": list(downcast_slices), "kind": dtypes, "counts": payloads}
        )


def _run(func: Callable[..., Any], *args: Any) -> Any:
    _release_worker_memory(TaskContext.get().stageId())
    return func(*args)


@lru_cache(maxsize=1)
def _release_worker_memory(_: int) -> None:
    """Release memory from earlier stages. Workers are reused, and would otherwise retain each allocator's peak usage.

    The surviving objects are mostly imported modules. They are frozen until the next stage, since PySpark runs garbage
    collection after every task and would traverse all of them each time.
    """
    gc.unfreeze()
    gc.collect()
    gc.freeze()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _make_importable(spark: SparkSession) -> None:
    # If the package runs from an archive, spark-submit has already shipped it to the executors.
    if _PACKAGE_DIR.is_dir():
        with _ADD_PY_FILE_LOCK:
            _distribute_package(spark.sparkContext)


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark)
    path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
