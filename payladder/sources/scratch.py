"""Fault-tolerant caching and checkpointing of intermediate results, safe against executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from payladder.sources.files import StagingDirectory


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under the cluster's ``spark.checkpoint.dir`` that lasts as long as the application."""
    scratch_dir = StagingDirectory(spark, _get_checkpoint_root(spark), "payladder")
    scratch_dir.remove_on_exit()
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating lineage and giving Spark accurate size statistics."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def counted(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Like ``cached``, but eagerly counts the rows so that joins are planned with accurate size statistics."""
    with cached(rows):
        yield rows, rows.count()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="payladder-"))
    return sc.getCheckpointDir()
