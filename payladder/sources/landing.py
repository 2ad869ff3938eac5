"""The landing zone for fetched API pages and the two lookup tables that map them to consultants and projects."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from payladder.relational.grouping import union_by_name
from payladder.sources import files
from payladder.sources.history import digest
from payladder.sources.schemas import FeedSpec, TableSpec
from payladder.sources.table import Table

# A malformed response body is quarantined, but a malformed enclosing JSON line means the file itself is corrupt.
_JSON_READ_OPTIONS = {"mode": "FAILFAST"}

# By default, a file stream silently skips files more than a week older than the newest one.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Spark's default JSON timestamp format truncates to milliseconds.
TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Target minimum and maximum input bytes per task when repartitioning landed files.
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 32 << 20


class PendingRequests(NamedTuple):
    """The unprocessed ``requests``, whether any file was ``opened`` to read them, and the updated ``ledger``.

    The ledger is a per-file checkpoint that stores each file's ``stamp``. For a file with requests after the cutoff,
    it also stores the high-water mark (``read``) and the fetch time of the ``next`` request, in epoch microseconds.
    """

    requests: DataFrame
    opened: bool
    ledger: dict[str, dict]


@dataclass(frozen=True)
class Landing:
    """A landing zone that stores feeds as JSON Lines at ``<location>/<name>.json`` or, once compacted, ``<name>.parquet``.

    Both formats hold one record per request, including the raw JSON response body.
    """

    spark: SparkSession
    location: str

    def read(self, spec: FeedSpec | TableSpec) -> DataFrame:
        path, file_format = self._find(spec)
        return self.spark.read.load(
            path, file_format, spec.schema, **_JSON_READ_OPTIONS
        ).select(*spec.schema.names)

    def unread(
        self, feed: FeedSpec, ledger: Mapping[str, dict], until: datetime | None = None
    ) -> PendingRequests:
        """Return the requests fetched up to ``until`` that ``ledger`` does not mark as read, opening only their files.

        New or rewritten files are read from the start, however long ago their requests were fetched. Files that no
        longer exist are dropped from the ledger. If any file is only partially read, the requests are repartitioned,
        because they tend to be clustered and a few tasks would otherwise do all the parsing.
        """
        path, file_format = self._find(feed)
        cutoff_micros = (
            None if until is None else (until - _EPOCH) // timedelta(microseconds=1)
        )
        file_stamps = files.list_data_files(self.spark, path)
        updated_ledger = {}
        uris_by_filter = defaultdict(list)
        for uri, stamp in file_stamps.items():
            entry = ledger.get(uri, {})
            if entry.get("stamp") != stamp:
                uris_by_filter["true"].append(uri)
            elif "next" in entry and (
                cutoff_micros is None or entry["next"] <= cutoff_micros
            ):
                uris_by_filter[
                    f"fetched_at > timestamp_micros({entry['read']:d})"
                ].append(uri)
            else:
                updated_ledger[uri] = entry
            updated_ledger.setdefault(uri, {"stamp": stamp})
        if not uris_by_filter:
            return PendingRequests(self.read(feed).limit(0), False, updated_ledger)

        options = (
            _JSON_READ_OPTIONS
            if files.is_file(self.spark, path)
            else {**_JSON_READ_OPTIONS, "basePath": path}
        )
        unread_df = union_by_name(
            self.spark.read.load(
                list(map(files.path_of, uris)), file_format, feed.schema, **options
            )
            .filter(unread_filter)
            .select(*feed.schema.names, "_metadata.file_path")
            for unread_filter, uris in uris_by_filter.items()
        )
        if cutoff_micros is not None:
            is_after_cutoff = f"fetched_at > timestamp_micros({cutoff_micros:d})"
            deferred_df = unread_df.filter(is_after_cutoff).selectExpr(
                "file_path", "unix_micros(fetched_at) AS fetched"
            )
            for uri, next_fetch_micros in (
                deferred_df.groupBy("file_path").min("fetched").collect()
            ):
                updated_ledger[uri] |= {
                    "read": cutoff_micros,
                    "next": next_fetch_micros,
                }
            unread_df = unread_df.filter(f"fetched_at IS NULL OR NOT {is_after_cutoff}")
        requests_df = unread_df.drop("file_path")
        opened_uris = [uri for uris in uris_by_filter.values() for uri in uris]
        if any(
            "next" in entries.get(uri, {})
            for entries in (ledger, updated_ledger)
            for uri in opened_uris
        ):
            requests_df = self._dealt_out(
                requests_df,
                feed,
                sum(files.get_file_size(file_stamps[uri]) for uri in opened_uris),
            )
        return PendingRequests(requests_df, True, updated_ledger)

    def fingerprint(self, spec: FeedSpec | TableSpec) -> str:
        """Return a hash of the file listing that changes when a file is added, rewritten or removed. No files are opened."""
        return digest(files.list_data_files(self.spark, self._find(spec)[0]))

    def stream(
        self, spec: FeedSpec | TableSpec, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the source as a stream of newly landed files, oldest first.

        The source must be append-only. Managed warehouse tables are rejected, because their rows would be
        reprocessed whenever a job rewrites them.
        """
        if (
            isinstance(spec, TableSpec)
            and Table(self.spark, self.location, spec).is_managed()
        ):
            raise ValueError(
                f"Jobs rewrite {spec.name}, so it cannot be streamed: land new rows in their own folder"
            )
        path, file_format = self._find(spec)
        if files.is_file(self.spark, path):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            path = f"{self.location}/{{{spec.name}.{file_format}}}"
        trigger_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        stream_df = self.spark.readStream.load(
            path,
            file_format,
            spec.schema,
            **_JSON_READ_OPTIONS,
            **_NO_FILE_AGE_LIMIT_OPTIONS,
            **trigger_options,
        )
        return stream_df.select(*spec.schema.names)

    def deliver(self, spec: FeedSpec | TableSpec, df: DataFrame) -> None:
        """Append ``df`` to the landing zone as new JSON Lines files."""
        path = f"{self.location}/{spec.name}.json"
        df.select(*spec.schema.names).write.json(
            path, mode="append", timestampFormat=TIMESTAMP_MICROS_FORMAT
        )

    def _dealt_out(
        self, requests_df: DataFrame, feed: FeedSpec, size: int
    ) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(parallelism, size // _MIN_TASK_BYTES), size // _MAX_TASK_BYTES
        )
        return (
            requests_df.repartition(num_partitions, feed.locator.names[0], "fetched_at")
            if num_partitions > 1
            else requests_df
        )

    def _find(self, spec: FeedSpec | TableSpec) -> tuple[str, str]:
        stem = f"{self.location}/{spec.name}"
        formats = [
            extension
            for extension in ("json", "parquet")
            if files.exists(self.spark, f"{stem}.{extension}")
        ]
        if not formats:
            raise FileNotFoundError(f"Neither {stem}.json nor {stem}.parquet exists")
        if len(formats) > 1:
            raise ValueError(
                f"Both {stem}.json and {stem}.parquet exist: a feed is read in one format"
            )
        return f"{stem}.{formats[0]}", formats[0]
