"""A Parquet table with a declared schema, and its read and write operations.

Every write stores its rows once, in a new directory under ``<warehouse>/_data``, and then swaps files in the table's
manifest; see ``history``. Batches may add columns, but never drop one or change its type. An unmanaged export at
``<warehouse>/<name>.parquet`` can be read like a table, but is read-only.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from payladder.functions.expressions import Sql
from payladder.periods import PERIOD_KEYS, Period, PeriodTable, within
from payladder.relational.grouping import union_by_name, sum_by_key
from payladder.relational.joins import (
    KeyDistribution,
    get_key_distribution,
    lookup_join,
)
from payladder.sources import files
from payladder.sources.history import (
    Draft,
    Manifest,
    Snapshot,
    data_path,
    digest,
    drafting,
    index_path,
)
from payladder.sources.id_index import (
    MAX_PROBES,
    IdIndex,
    hash_file_name,
    hash_file_name_expr,
)
from payladder.sources.schemas import TableSpec, columns
from payladder.sources.scratch import cached

_LOAD_COLUMN = "_load"
_FILE_NAME_EXPR = (
    f"'{_LOAD_COLUMN}=' || substring_index(_metadata.file_path, '/{_LOAD_COLUMN}=', -1)"
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Up to this many files, a full scan is faster than file pruning.
_SMALL_FILE_COUNT = 4
# The manifest records whether a load completed, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# A point lookup in a sorted table reads one page of one row group per file.
_SORTED_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 8192,
    "parquet.page.row.count.limit": 512,
}


class BatchRefused(ValueError):
    """Raised when a batch fails validation against its table. None of its rows are stored."""


class ChangeSet(NamedTuple):
    """The rows of the files removed from and added to a table. A row rewritten unchanged appears in both."""

    removed: DataFrame
    added: DataFrame

    def net(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Apply a row-wise ``transform`` and return each row whose count differs, with the delta as ``change``."""
        removed, added = map(transform, self)
        deltas = removed.selectExpr("*", "-1L AS change"), added.selectExpr(
            "*", "1L AS change"
        )
        return sum_by_key(added.columns, *deltas).filter("change <> 0")


@dataclass(frozen=True)
class Table:
    """A table in the warehouse at ``location``, read at ``snapshot`` or, by default, at the latest version.

    Outside a ``change`` transaction, each write commits its own version. Methods that write a whole batch return it
    as stored.
    """

    spark: SparkSession
    location: str
    spec: TableSpec
    snapshot: Snapshot | None = None

    @property
    def export_path(self) -> str:
        return f"{self.location}/{self.spec.name}.parquet"

    @property
    def data_path(self) -> str:
        return data_path(self.location, self.spec.name)

    def exists(self) -> bool:
        return self.is_managed() or files.exists(self.spark, self.export_path)

    def is_managed(self) -> bool:
        """Return whether the table was written by jobs and has a manifest, unlike an unmanaged export."""
        return self._manifest is not None

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to ``periods``. Raises if the table does not exist."""
        return self._read(self.spec.schema, periods)

    def read_or_empty(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if its first batch has not been written yet."""
        return self.read(periods) if self.exists() else self.no_rows()

    def read_widened(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the declared columns, followed by those added through schema evolution."""
        table = self._pinned
        return (
            table._read(table._widened, periods) if table.exists() else self.no_rows()
        )

    def no_rows(self) -> DataFrame:
        return self._scan([], self.spec.schema)

    def conform(self, batch: DataFrame) -> DataFrame:
        """Return ``batch`` with the declared columns first. Raises ``BatchRefused`` if one is missing or mistyped."""
        return self._conformed(batch, Manifest())

    def periods(self) -> list[Period]:
        """Return the periods that have rows, parsed from the partition paths."""
        return list(dict.fromkeys(map(_parse_partition_period, self._state.files)))

    def fingerprint(self) -> str:
        """Return a hash that changes whenever the rows change, without scanning any data."""
        unmanaged = not self.is_managed() and self.exists()
        return digest(
            files.list_data_files(self.spark, self.export_path)
            if unmanaged
            else self._state.files
        )

    def fingerprints(self, periods: Iterable[Period]) -> dict[Period, str]:
        """Return a fingerprint for each of ``periods``. All periods of an unmanaged export share one."""
        if not self.is_managed():
            return dict.fromkeys(periods, self.fingerprint())
        files_by_period = defaultdict(list)
        for name in self._state.files:
            files_by_period[_parse_partition_period(name)].append(name)
        return {period: digest(files_by_period[period]) for period in periods}

    def notes(self) -> dict[str, Any]:
        """Return the table metadata recorded by jobs, such as load progress. ``replace`` clears it."""
        return self._state.notes

    def rows_for(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all columns of the stored rows whose string ``keys`` match a cached ``batch``.

        For a large batch of sequential ids, range predicates narrow the scan, avoiding a join to locate the files.
        """
        table = self._pinned
        file_names = table._state.files
        range_filter = "true"
        if len(file_names) > _SMALL_FILE_COUNT:
            distribution = get_key_distribution(batch, keys[0])
            if distribution.clustered and distribution.rows > MAX_PROBES:
                range_filter = distribution.ranges
            else:
                file_names = table._files_among(
                    table._locations(batch, keys, distribution)
                )
        return lookup_join(
            table._scan(file_names, table._widened).filter(range_filter),
            batch.select(*keys),
            keys,
            "semi",
        )

    def turnover(self, previous: Table) -> ChangeSet:
        """Return the changes since a ``previous`` snapshot of the table. Files common to both are not read."""
        table = self._pinned
        old = set(previous._state.files)
        new = set(table._state.files)
        return ChangeSet(
            *(
                table._scan(sorted(file_names), self.spec.schema)
                for file_names in (old - new, new - old)
            )
        )

    @contextmanager
    def change(self, job: str) -> Iterator[Table]:
        """Yield this table in a transaction that commits atomically on success and is discarded on failure."""
        with drafting(self.spark, self.location, self.snapshot, job) as draft:
            table = replace(self, snapshot=draft)
            if not table.is_managed() and table.exists():
                raise ValueError(
                    f"{self.export_path} is a plain export and read-only: load it into a warehouse first"
                )
            yield table

    def note(self, **notes: Any) -> None:
        with self.change("note") as table:
            table._put(replace(table._state, notes=table.notes() | notes))

    def replace(self, batch: DataFrame) -> DataFrame:
        """Overwrite the table. The batch may be derived from the table itself."""
        with self.change("replace") as table:
            return table._store(batch, Manifest())

    def append(self, batch: DataFrame) -> DataFrame:
        """Append rows as new files, leaving existing files untouched."""
        with self.change("append") as table:
            return table._store(batch, table._state)

    def append_new(self, batch: DataFrame, key: str) -> DataFrame:
        """Append the rows of a cached ``batch`` whose string ``key`` is not already in the table."""
        with self.change("append") as table:
            return table.append(
                lookup_join(
                    batch,
                    table._locations(batch, [key]).select(key).distinct(),
                    [key],
                    "anti",
                )
            )

    def replace_periods(
        self, batch: DataFrame, periods: Iterable[Period] = ()
    ) -> DataFrame:
        """Overwrite every period partition present in ``batch``, plus ``periods`` even if it has no rows for them."""
        if not self.spec.by_period:
            raise ValueError(f"{self.spec.name} is not stored by period")

        def get_replaced_files(new_files: list[str]) -> list[str]:
            return table._files_in({*periods, *map(_parse_partition_period, new_files)})

        with self.change("replace periods") as table:
            return table._store(batch, table._state, get_replaced_files)

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        *,
        keep: Sql = "true",
        outdated: DataFrame | None = None,
    ) -> None:
        """Upsert ``batch`` on ``keys``, matching existing rows in any period.

        Rows that fail ``keep`` delete their matches and are not inserted. Keys found only in ``outdated`` are also
        deleted; if given, it must include the batch's keys. Both DataFrames are read several times, so cache them.
        """
        upserts = self._conformed(batch, self._state).filter(keep)
        outdated = (batch if outdated is None else outdated).select(*keys)
        with self.change("merge") as table, cached(
            table._locations(outdated, keys)
        ) as matches:
            matched_files = table._files_among(matches)
            # Existing rows lack any key column that this batch introduces.
            existing = union_by_name(
                [table._scan(matched_files, table._widened), outdated.limit(0)]
            )
            # Most keys in a batch are new, so the matched keys are often few enough to broadcast.
            unchanged = lookup_join(existing, matches.select(*keys), keys, "anti")
            table._store(
                union_by_name([unchanged, upserts]),
                table._state,
                lambda _: matched_files,
            )

    def revise(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the files containing ``keys`` of a cached ``batch``, applying ``transform`` to their rows."""
        with self.change("merge") as table:
            matched_files = table._files_among(table._locations(batch, keys))
            table._store(
                transform(table._scan(matched_files, table._widened)),
                table._state,
                lambda _: matched_files,
            )

    def compact(self, threshold_bytes: int, min_files: int) -> int:
        """Compact files under ``threshold_bytes`` where a period has at least ``min_files``. Return their count."""
        with self.change("compact") as table:
            sizes = table._scan(
                table._state.files,
                StructType(),
                f"{_FILE_NAME_EXPR} AS name",
                "_metadata.file_size",
            )
            small_files = defaultdict(list)
            for name, _ in (
                sizes.filter(f"file_size < {threshold_bytes:d}").distinct().collect()
            ):
                small_files[
                    _parse_partition_period(name) if self.spec.by_period else None
                ].append(name)
            if to_compact := [
                name
                for names in small_files.values()
                if len(names) >= min_files
                for name in names
            ]:
                df = table._scan(to_compact, table._widened)
                table._store(
                    df if self.spec.by_period else df.hint("rebalance"),
                    table._state,
                    lambda _: to_compact,
                )
            return len(to_compact)

    def restore(self, version: int) -> None:
        """Restore the table's rows, schema and notes to ``version`` without copying any data."""
        if (
            manifest := Snapshot(self.spark, self.location, version).manifest(
                self.spec.name
            )
        ) is None:
            raise ValueError(f"Version {version} has no table {self.spec.name}")
        with self.change(f"restore to version {version}") as table:
            table._put(manifest)

    @property
    def _pinned(self) -> Table:
        return (
            self
            if self.snapshot
            else replace(self, snapshot=Snapshot(self.spark, self.location))
        )

    @property
    def _manifest(self) -> Manifest | None:
        return self._pinned.snapshot.manifest(self.spec.name)

    @property
    def _state(self) -> Manifest:
        return self._manifest or Manifest()

    @property
    def _widened(self) -> StructType:
        return StructType(
            [*self.spec.schema, *map(StructField.fromJson, self._state.added)]
        )

    def _read(
        self, schema: StructType, periods: Collection[Period] | None
    ) -> DataFrame:
        table = self._pinned
        if not table.is_managed():
            return within(
                _select_columns(
                    self.spark.read.schema(schema).parquet(self.export_path),
                    schema.names,
                ),
                periods,
            )
        can_prune = (
            periods is not None
            and self.spec.by_period
            and not isinstance(periods, PeriodTable)
        )
        return within(
            table._scan(
                table._files_in(set(periods)) if can_prune else table._state.files,
                schema,
            ),
            periods,
        )

    def _files_in(self, periods: set[Period]) -> list[str]:
        return [
            name
            for name in self._state.files
            if _parse_partition_period(name) in periods
        ]

    def _scan(
        self, file_names: Sequence[str], schema: StructType, *extra_exprs: Sql
    ) -> DataFrame:
        if not file_names:
            return _select_columns(
                self.spark.read.schema(schema).parquet(), schema.names, *extra_exprs
            ).limit(0)
        # When all files of a load are needed, pass its directory, which is much faster to list than each file.
        full_loads = {
            load
            for load, _ in Counter(map(_parse_load_dir, file_names)).items()
            & self._state.loads.items()
        }
        paths = [
            *sorted(full_loads),
            *(name for name in file_names if _parse_load_dir(name) not in full_loads),
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.data_path)
        return _select_columns(
            reader.parquet(*(f"{self.data_path}/{path}" for path in paths)),
            schema.names,
            *extra_exprs,
        )

    def _locations(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        distribution: KeyDistribution | None = None,
    ) -> DataFrame:
        """Return the ``keys`` and ``file`` of the stored rows that match ``batch``.

        Increasing ids are found with range predicates. Scattered ids are looked up in the index, which is built
        when a transaction first needs it. A batch too large to probe would read the whole index, so it scans
        the stored ids instead, avoiding the cost of sorting and writing them.
        """
        manifest = self._state
        key_schema = batch.select(*keys).schema

        def scan_keys(file_names: list[str]) -> DataFrame:
            return self._scan(
                file_names,
                key_schema,
                f"{hash_file_name_expr(_FILE_NAME_EXPR)} AS file",
            )

        if not manifest.files:
            return scan_keys([])
        range_filter, clustered, row_count = distribution or get_key_distribution(
            batch, keys[0]
        )
        if (
            list(keys) != [self.spec.indexed_by]
            or row_count > MAX_PROBES
            or (clustered and not manifest.index)
        ):
            return lookup_join(
                scan_keys(manifest.files).filter(range_filter),
                batch.select(*keys),
                keys,
                "semi",
            )

        index = IdIndex(
            self.spark,
            index_path(self.location, self.spec.name),
            manifest.index,
            manifest.files,
        )
        if isinstance(self.snapshot, Draft):
            index = index.caught_up(
                self.snapshot,
                lambda file_names: scan_keys(file_names).toDF("id", "file"),
            )
            self._put(replace(manifest, index=index.runs))
        candidates = [
            entries.toDF(*keys, "file")
            for entries in index.candidates(batch.select(*keys).toDF("id"))
        ]
        return lookup_join(
            union_by_name([scan_keys(index.uncovered), *candidates]).filter(
                range_filter
            ),
            batch.select(*keys),
            keys,
            "semi",
        )

    def _files_among(self, locations: DataFrame) -> list[str]:
        if not self._state.files:
            return []
        # Safe to collect: there is at most one row per file, and the manifest already lists every file.
        file_hashes = {
            row.file for row in locations.select("file").distinct().collect()
        }
        return [
            name for name in self._state.files if hash_file_name(name) in file_hashes
        ]

    def _store(
        self,
        batch: DataFrame,
        manifest: Manifest,
        get_replaced_files: Callable[[list[str]], Iterable[str]] = lambda _: (),
    ) -> DataFrame:
        """Write ``batch`` and add its files to ``manifest``, removing those in ``get_replaced_files(new_files)``."""
        known_columns = {
            *self.spec.schema.names,
            *(field["name"] for field in manifest.added),
        }
        new_fields = columns(
            **{
                field.name: field.dataType
                for field in batch.schema
                if field.name not in known_columns
            }
        )
        new_files = self._write(self._conformed(batch, manifest))
        active_files = sorted(
            {*manifest.files, *new_files}.difference(get_replaced_files(new_files))
        )
        loads = {
            load: manifest.loads.get(load, len(new_files))
            for load in map(_parse_load_dir, active_files)
        }
        self._put(
            replace(
                manifest,
                files=active_files,
                loads=loads,
                added=[*manifest.added, *new_fields.jsonValue()["fields"]],
            )
        )
        return self._scan(new_files, self._widened)

    def _write(self, df: DataFrame) -> list[str]:
        load_dir = self.snapshot.new_folder(
            self.data_path, f"{_LOAD_COLUMN}=v{self.snapshot.version + 1}"
        )
        schema = df.schema
        partition_cols = PERIOD_KEYS if self.spec.by_period else ()
        if partition_cols:
            # Rebalancing splits a large partition across tasks and coalesces a small one into a single file.
            df = df.hint("rebalance", *partition_cols)
        if self.spec.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, self.spec.sorted_by)
        options = _NO_SUCCESS_MARKER_OPTIONS | (
            _SORTED_WRITE_OPTIONS if self.spec.sorted_by else {}
        )
        df.write.options(**options).parquet(
            load_dir.path, mode="append", partitionBy=list(partition_cols)
        )

        written_df = self.spark.read.schema(schema).parquet(load_dir.path)
        new_files = [
            path[path.rindex(load_dir.name) :] for path in written_df.inputFiles()
        ]
        # An unpartitioned write produces one file even for an empty DataFrame.
        return (
            []
            if not partition_cols and len(new_files) == 1 and written_df.isEmpty()
            else new_files
        )

    def _put(self, manifest: Manifest) -> None:
        if self.spec.append_only and not set(self._state.files) <= set(manifest.files):
            raise ValueError(
                f"Rows of {self.spec.name} can only be added, never changed or removed"
            )
        self.snapshot.put(self.spec.name, manifest)

    def _conformed(self, batch: DataFrame, manifest: Manifest) -> DataFrame:
        batch_types = dict(batch.dtypes)
        errors = [
            f"{field.name} must be {field.dataType.simpleString()} but is {batch_types.get(field.name, 'missing')}"
            for field in (
                *self.spec.schema,
                *(
                    StructField.fromJson(f)
                    for f in manifest.added
                    if f["name"] in batch_types
                ),
            )
            if batch_types.get(field.name) != field.dataType.simpleString()
        ]
        if _LOAD_COLUMN in batch_types:
            errors.append(f"the column name {_LOAD_COLUMN} is reserved")
        if errors:
            raise BatchRefused(f"{self.spec.name}: {'; '.join(errors)}")
        return _select_columns(
            batch, dict.fromkeys([*self.spec.schema.names, *batch_types])
        )


def _select_columns(
    df: DataFrame, column_names: Iterable[str], *extra_exprs: Sql
) -> DataFrame:
    return df.selectExpr(*(f"`{name}`" for name in column_names), *extra_exprs)


def _parse_load_dir(name: str) -> str:
    return name.partition("/")[0]


def _parse_partition_period(name: str) -> Period:
    values = (segment.partition("=")[2] for segment in name.split("/")[1:3])
    return Period(
        *(None if value == _NULL_PARTITION else int(value) for value in values)
    )
