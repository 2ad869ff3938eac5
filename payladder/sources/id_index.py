"""A secondary index from ID to data file, for IDs that are too scattered for min/max file skipping.

The index stores (id, file) entries in Parquet runs that are sorted by ID and use small pages, so predicate pushdown
reads one page per requested ID and run, regardless of history size. Data files are immutable, so an entry stays valid
as long as its file is live. Size-tiered compaction merges earlier runs of similar size into each new run, which keeps
the number of runs low and write amplification logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession

from payladder.functions.expressions import Sql, literal
from payladder.relational.grouping import union_by_name
from payladder.sources.history import Draft

PAGE_ROWS = 128
# Unindexed files are scanned directly until their combined row count reaches this threshold.
TAIL_ROWS = 10_000
# Maximum number of IDs to collect for point lookups. Larger batches are joined against the full index.
MAX_PROBES = 20_000

_RUN_GROWTH_FACTOR = 2
# Beyond the first _CHEAP_PROBES lookups, planning each extra one costs as much as scanning _ROWS_PER_PROBE entries.
_CHEAP_PROBES, _ROWS_PER_PROBE = 2_000, 5_000
_PROBES_PER_SCAN = 500
# Spark pushes longer IN lists down to Parquet in a form that prunes only by their min and max values.
_MAX_PUSHDOWN_IN_VALUES = 10
_INDEX_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.block.row.count.limit": 1024 * PAGE_ROWS,
    "parquet.enable.dictionary#id": "false",
}


def hash_file_name(name: str) -> int:
    """Return the key that identifies a file in the index: the first 60 bits of the SHA-1 hash of its name."""
    return int(sha1(name.encode()).hexdigest()[:15], 16)


def hash_file_name_expr(name: Sql) -> Sql:
    return f"CAST(conv(left(sha1({name}), 15), 16, 10) AS BIGINT)"


@dataclass(frozen=True)
class IdIndex:
    """Sorted runs under ``root``, oldest first. Each records its ``folder``, row count (``rows``) and files (``covers``)."""

    spark: SparkSession
    root: str
    runs: list[dict]
    live: Collection[str]

    @property
    def uncovered(self) -> list[str]:
        return sorted(set(self.live).difference(*(run["covers"] for run in self.runs)))

    def caught_up(
        self, draft: Draft, read_entries: Callable[[list[str]], DataFrame]
    ) -> IdIndex:
        """Return an updated index with a new run for the unindexed files, once they total at least ``TAIL_ROWS`` rows."""
        files_to_index = self.uncovered
        entry_dfs = [read_entries(files_to_index)]
        runs = [run for run in self.runs if self._live_in(run)]
        if not files_to_index or (row_count := entry_dfs[0].count()) < TAIL_ROWS:
            return replace(self, runs=runs)
        while runs and self._live_rows(runs[-1]) <= _RUN_GROWTH_FACTOR * row_count:
            run_to_merge = runs.pop()
            entry_dfs.append(self._read([run_to_merge]))
            files_to_index = [*files_to_index, *self._live_in(run_to_merge)]
            row_count = row_count + self._live_rows(run_to_merge)
        run_dir = draft.new_folder(self.root, "run")
        # Partitioning by file as well spreads a skewed ID across tasks, which then deduplicate to one entry per file.
        partitioned_df = (
            union_by_name(entry_dfs)
            .filter("id IS NOT NULL")
            .repartitionByRange("id", "file")
            .distinct()
        )
        partitioned_df.sortWithinPartitions("id").write.options(
            **_INDEX_WRITE_OPTIONS
        ).parquet(run_dir.path, mode="append")
        return replace(
            self,
            runs=[
                *runs,
                {"folder": run_dir.name, "rows": row_count, "covers": files_to_index},
            ],
        )

    def candidates(self, ids: DataFrame) -> list[DataFrame]:
        """Return DataFrames of live index entries that include every entry for ``ids``, and possibly others."""
        total_rows = sum(run["rows"] for run in self.runs)
        probe_limit = min(
            MAX_PROBES,
            total_rows // PAGE_ROWS,
            _CHEAP_PROBES + total_rows // _ROWS_PER_PROBE,
        )
        distinct_ids_df = ids.filter("id IS NOT NULL").distinct().limit(probe_limit + 1)
        lookup_ids = (
            sorted(row.id for row in distinct_ids_df.collect()) if self.runs else []
        )
        if not lookup_ids:
            return []
        entries_df = self._read(self.runs)
        if len(lookup_ids) > probe_limit:
            return [entries_df]
        return [
            entries_df.filter(_build_pushdown_filter(chunk))
            for chunk in _split_into_chunks(lookup_ids, _PROBES_PER_SCAN)
        ]

    def _read(self, runs: list[dict]) -> DataFrame:
        run_paths = (f"{self.root}/{run['folder']}" for run in runs)
        entries_df = self.spark.read.schema("id STRING, file BIGINT").parquet(
            *run_paths
        )
        stale_files = {name for run in runs for name in run["covers"]}.difference(
            self.live
        )
        return (
            entries_df.filter(
                f"file NOT IN ({', '.join(f'{hash_file_name(n)}L' for n in stale_files)})"
            )
            if stale_files
            else entries_df
        )

    def _live_in(self, run: dict) -> list[str]:
        return sorted(set(run["covers"]).intersection(self.live))

    def _live_rows(self, run: dict) -> int:
        return run["rows"] * len(self._live_in(run)) // len(run["covers"])


def _build_pushdown_filter(ids: list[str]) -> Sql:
    """Build an ID predicate in which short IN lists prune Parquet pages and the full list, a hash set, filters the rows."""
    full_filter, *chunk_filters = (
        f"id IN ({', '.join(map(literal, chunk))})"
        for chunk in (ids, *_split_into_chunks(ids, _MAX_PUSHDOWN_IN_VALUES))
    )
    return f"{full_filter} AND ({' OR '.join(chunk_filters)})"


def _split_into_chunks(values: list[str], size: int) -> list[list[str]]:
    return [values[start : start + size] for start in range(0, len(values), size)]
