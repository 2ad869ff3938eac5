"""Incrementally written tables, partitioned by batch ID."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payladder.sources import files
from payladder.sources.schemas import INTEGER, columns

FAN_IN = 8


@dataclass(frozen=True)
class BatchLog:
    """A table with one partition per batch. Writes are idempotent: a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the rows read back from storage."""
        partition_path = f"{self.path}/batch={batch_id}"
        rows.select(*self.schema.names).write.parquet(partition_path, mode="overwrite")
        return self._read([partition_path])

    def before(self, batch_id: int, since: int = 0) -> DataFrame:
        """Read the batches in ``[since, batch_id)``, excluding any output from a failed attempt at the current batch."""
        if since >= batch_id or not files.exists(self.spark, self.path):
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        df = self.spark.read.schema(
            StructType([*self.schema, *columns(batch=INTEGER)])
        ).parquet(self.path)
        return df.filter(f"batch >= {since:d} AND batch < {batch_id:d}").drop("batch")

    def merged_before(
        self,
        batch_id: int,
        key: str,
        prune_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Like ``before``, but compacts the log for jobs where each batch runs ``key`` range scans over all earlier ones.

        Every ``FAN_IN`` batches are compacted into a run sorted by the key, every ``FAN_IN`` runs into a larger run,
        and so on. Read and write amplification are therefore both logarithmic in the number of batches.
        ``prune_fn`` may drop rows that lookups no longer need from a run.

        A run is committed once a metadata file points to it, so an interrupted compaction is simply retried.
        Compacted inputs are not deleted.
        """

        def get_or_compact_run(run: range) -> str:
            if run_path := self._stored(run):
                return run_path
            df = self._read(self._sources(run))
            staging_dir = files.StagingDirectory(
                self.spark, self._merges, f"run-{run.start}-{run.stop}"
            )
            pruned_df = prune_fn(df) if prune_fn else df
            # Salt with a row hash to spread a skewed key across several tasks.
            partitioned_df = pruned_df.repartitionByRange(
                key, F.xxhash64(*pruned_df.columns)
            )
            partitioned_df.sortWithinPartitions(key).write.parquet(
                staging_dir.path, mode="append"
            )
            files.write_note(self.spark, self._note(run), staging_dir.name)
            return staging_dir.path

        return (
            self._read(list(map(get_or_compact_run, iter_covering_ranges(batch_id))))
            if batch_id
            else self.before(0)
        )

    @property
    def _merges(self) -> str:
        return f"{self.path}/_merged"

    def _note(self, run: range) -> str:
        return f"{self._merges}/{run.start}-{run.stop}.json"

    def _stored(self, run: range) -> str | None:
        if len(run) == 1:
            return f"{self.path}/batch={run.start}"
        dir_name = files.read_metadata_file(self.spark, self._note(run))
        return dir_name and f"{self._merges}/{dir_name}"

    def _sources(self, run: range) -> list[str]:
        """Return the smallest set of existing directories that covers the batches in ``run``."""
        if run_path := self._stored(run):
            return [run_path]
        step = len(run) // FAN_IN
        return [
            run_path
            for start in run[::step]
            for run_path in self._sources(range(start, start + step))
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


def iter_covering_ranges(batches: int) -> Iterator[range]:
    """Split the batch IDs in ``[0, batches)`` into the fewest ranges sized in powers of ``FAN_IN``, largest first."""
    start, size = 0, 1
    while size * FAN_IN <= batches:
        size *= FAN_IN
    while start < batches:
        if start + size > batches:
            size //= FAN_IN
        else:
            yield range(start, start + size)
            start += size
