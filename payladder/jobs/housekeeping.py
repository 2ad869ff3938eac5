"""Warehouse maintenance: compact small files to keep reads fast, and list files referenced only by old versions."""

from __future__ import annotations

from functools import partial

from payladder.jobs.intake import FeedIngestion
from payladder.jobs.parallel import run_in_parallel
from payladder.sources import Warehouse
from payladder.sources.schemas import FEEDS, INPUT_TABLES

SMALL_FILE_BYTES = 16 << 20


def compact_warehouse(
    warehouse: Warehouse, small_bytes: int = SMALL_FILE_BYTES, min_files: int = 8
) -> dict[str, int]:
    """Compact the small files that frequent loads produce in the input, ingestion and quarantine tables.

    A period is rewritten if it has at least ``min_files`` files smaller than ``small_bytes``. No rows change, so a
    later restatement produces no payroll postings. Returns the number of files removed from each table.
    """
    with warehouse.change("compact") as txn:
        tables = [
            *map(txn.table, INPUT_TABLES),
            *(txn.table(feed.quarantine) for feed in FEEDS),
        ]
        tables += [FeedIngestion(txn, feed).table for feed in FEEDS]
        tasks = {
            table.spec.name: partial(table.compact, small_bytes, min_files)
            for table in tables
            if table.is_managed()
        }
        return {
            name: count
            for name, count in run_in_parallel(txn.spark, tasks).items()
            if count
        }


def list_expired_files(warehouse: Warehouse, oldest_version: int) -> list[str]:
    """Return the data files and index directories referenced only by versions before ``oldest_version``.

    Nothing is deleted. Pass the list to the storage lifecycle policy once no reader or restore needs those versions.
    Uncommitted files from a running job belong to no version, so they are never listed.
    """
    latest_version = warehouse.version
    if not 0 <= oldest_version <= latest_version:
        raise ValueError(f"{warehouse.location} has no version {oldest_version}")
    expired_paths = set()
    for version in range(latest_version + 1):
        snapshot = warehouse.as_of(version).snapshot
        if version < oldest_version:
            expired_paths.update(snapshot.paths(changed_only=True))
        else:
            expired_paths.difference_update(
                snapshot.paths(changed_only=version > oldest_version)
            )
    return sorted(expired_paths)
