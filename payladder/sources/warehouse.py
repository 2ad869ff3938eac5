"""The warehouse: a directory of versioned tables from which payouts are calculated."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from payladder.functions.expressions import between
from payladder.periods import Period, get_calendar_periods
from payladder.relational.joins import lookup_join
from payladder.sources.history import Draft, Snapshot, Version, drafting
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEALS,
    HOURS,
    INPUT_TABLES,
    ROSTER,
    SURVEYS,
    FeedSpec,
    TableSpec,
)
from payladder.sources.scratch import create_scratch_dir
from payladder.sources.table import Table


class PayoutInputs(NamedTuple):
    """The input tables of the payout calculation."""

    roster: DataFrame
    deals: DataFrame
    assignments: DataFrame
    timesheets: DataFrame
    surveys: DataFrame


@dataclass(frozen=True)
class Warehouse:
    """The managed tables at ``location``, and any unmanaged Parquet exports at ``<location>/<name>.parquet``.

    Each read sees the latest version unless the warehouse is pinned to one with ``as_of``. A DataFrame stays on the
    version it was read from, regardless of concurrent commits.
    """

    spark: SparkSession
    location: str
    borrowed: Mapping[TableSpec, Table] = field(default_factory=dict)
    snapshot: Snapshot | None = None

    @property
    def version(self) -> int:
        """The version that a read would see now, or -1 before the first commit."""
        return self.as_of().snapshot.version

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.location, spec, self.snapshot)

    def read(self, spec: TableSpec, period: Period | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``period``."""
        return self._source(spec).read([period] if period else None)

    def as_of(self, version: int | None = None) -> Warehouse:
        """Return a read-only view of all tables at ``version``, defaulting to this warehouse's current snapshot."""
        if version is None and self.snapshot:
            return self
        return replace(self, snapshot=Snapshot(self.spark, self.location, version))

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return self.as_of().snapshot.history()

    @contextmanager
    def change(self, job: str) -> Iterator[Warehouse]:
        """Yield this warehouse in a transaction that reads its own writes and commits as one version on success.

        A transaction with no changes creates no version, and a nested transaction joins the outer one.
        """
        with drafting(self.spark, self.location, self.snapshot, job) as draft:
            yield replace(self, snapshot=draft)

    @contextmanager
    def trial(self) -> Iterator[Warehouse]:
        """Like ``change``, but always rolled back: jobs dry-run on the real tables, invisible to other readers."""
        draft = Draft(self.spark, self.location)
        try:
            yield replace(self, snapshot=draft)
        finally:
            draft.discard()

    def inputs(self) -> dict[str, DataFrame]:
        pinned = self.as_of()
        return {spec.name: pinned.read(spec) for spec in INPUT_TABLES}

    def pay_inputs(self, periods: Collection[Period] | None = None) -> PayoutInputs:
        """Read the payout inputs from one version. With ``periods``, other fact partitions are not even listed."""
        pinned = self.as_of()
        deals, hours, surveys = (
            pinned._source(spec).read(periods) for spec in (DEALS, HOURS, SURVEYS)
        )
        return PayoutInputs(
            pinned.read(ROSTER), deals, pinned.read(ASSIGNMENTS), hours, surveys
        )

    def periods(self, period: Period | None = None) -> Collection[Period]:
        """Return the periods to process: ``period`` if given, even outside the calendar, or else the whole calendar."""
        return [period] if period else get_calendar_periods(self.read(CALENDAR))

    def quarantine(
        self, feed: FeedSpec, records: DataFrame, *, keep_earlier: bool = False
    ) -> DataFrame:
        """Write the ``records`` that have a ``reason`` to the feed's quarantine table, and return the whole table.

        Incremental loads must set ``keep_earlier`` to retain existing rejects. New rejects are then deduplicated
        against them, which reads ``records`` twice, so cache it.
        """
        rejects = records.filter("reason IS NOT NULL").select(
            *feed.quarantine.schema.names
        )
        with self.table(feed.quarantine).change("quarantine") as table:
            if not (keep_earlier and table.exists()):
                return table.replace(rejects)
            # Request ids are assigned in arrival order, so a range filter skips the rejects of earlier loads.
            request_col = feed.locator.names[0]
            count, min_id, max_id = rejects.selectExpr(
                "count(*)", f"min({request_col})", f"max({request_col})"
            ).first()
            if count:
                existing = table.read().filter(
                    f"{request_col} IS NULL OR {between(request_col, min_id, max_id)}"
                )
                table.append(
                    lookup_join(
                        rejects, existing, feed.locator.names, "anti", nulls_match=True
                    )
                )
            return table.read()

    def sandbox(
        self, *, borrow: Iterable[TableSpec] = (), copy: Iterable[TableSpec] = ()
    ) -> Warehouse:
        """Create a temporary warehouse in scratch space, where a job can run without modifying this one.

        Tables in ``borrow`` are read in place, tables in ``copy`` form its version 0, and all others start empty.
        """
        source = self.as_of()
        sandbox = Warehouse(
            self.spark,
            create_scratch_dir(self.spark),
            {spec: source._source(spec) for spec in borrow},
        )
        with sandbox.change("copy") as txn:
            for spec in copy:
                txn.table(spec).replace(source.read(spec))
        return sandbox

    def _source(self, spec: TableSpec) -> Table:
        return self.borrowed.get(spec, self.table(spec))
