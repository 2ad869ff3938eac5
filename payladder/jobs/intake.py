"""Incremental ingestion: parse each landed request once, so load cost scales with new data rather than total history.

For each feed the warehouse keeps a manifest of processed files and a staging table ``intake/<feed>`` with one row per
id: its latest valid record, and whether a rejected one has landed since. Records are compared by landing order, so
files may arrive late, duplicated or repacked, and may be archived once processed. Each row records the batch that last
changed it, and each target table checkpoints the number of batches it has processed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from payladder.functions.dates import date_in_zone, period_columns
from payladder.functions.expressions import Sql, named_columns, with_columns
from payladder.functions.parsing import parse_local_date
from payladder.jobs.parallel import run_in_parallel
from payladder.operators import deals, time_entries
from payladder.periods import Period
from payladder.relational.grouping import union_by_name
from payladder.sources import Landing, Table, Warehouse, crm, forms, time_tracker
from payladder.sources.documents import (
    UNPARSEABLE_BODY_POSITION,
    nullify_raw_unless_rejected,
)
from payladder.sources.history import digest
from payladder.sources.schemas import (
    DEAL_DETAILS,
    DEAL_PAGES,
    INTEGER,
    SURVEY_PULLS,
    TEXT,
    TIME_PAGES,
    FeedSpec,
    TableSpec,
    columns,
)
from payladder.sources.scratch import cached


class _FeedConfig(NamedTuple):
    """A feed's parser, record key, landing order expression and optional partition date expression."""

    parse: Callable[[DataFrame], DataFrame]
    key: str
    landed: Sql
    day: Sql | None = None


def _parse_pulls(pulls: DataFrame) -> DataFrame:
    locator_columns = {
        "position": f"{UNPARSEABLE_BODY_POSITION}L",
        "response_id": "CAST(NULL AS STRING)",
    }
    return with_columns(
        forms.parse_pulls(pulls),
        **locator_columns,
        reason="IF(readable, NULL, 'unreadable_pull')",
        raw="body",
    )


_FEED_CONFIGS = {
    DEAL_PAGES.name: _FeedConfig(
        lambda pages: deals.validate_deals(crm.parse_deal_records(pages)),
        "deal_id",
        "struct(fetched_at, page_id, position)",
        f"IF({deals.IS_WON}, {parse_local_date('closedate')}, NULL)",
    ),
    DEAL_DETAILS.name: _FeedConfig(
        crm.deal_details, "deal_id", "struct(fetched_at, request_id)"
    ),
    TIME_PAGES.name: _FeedConfig(
        lambda pages: time_entries.validate_entries(
            time_tracker.parse_time_entries(pages)
        ),
        "entry_id",
        "struct(fetched_at, page_id, position)",
        date_in_zone("started_at"),
    ),
    SURVEY_PULLS.name: _FeedConfig(
        _parse_pulls, "form_id", "struct(fetched_at, pull_id)"
    ),
}


@dataclass(frozen=True)
class FeedIngestion:
    """Ingests one feed into its staging table and reads the staged records."""

    warehouse: Warehouse
    feed: FeedSpec

    @property
    def table(self) -> Table:
        key = self._reading.key
        is_partitioned = self._reading.day is not None
        schema = columns(**{key: TEXT}, batch=INTEGER, reason=TEXT)
        return self.warehouse.table(
            TableSpec(
                f"intake/{self.feed.name}", schema, is_partitioned, indexed_by=key
            )
        )

    def standing(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Return the latest valid record for each id, even if a rejected one has landed since."""
        return self.table.read_widened(periods).filter("reason IS NULL")

    def standing_for(self, ids: DataFrame) -> DataFrame:
        """Return the latest valid record for each of the cached ``ids``, scanning only the files that contain them."""
        return self.table.rows_for(ids, [self._reading.key]).filter("reason IS NULL")

    def current(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Return the latest record for each id, omitting ids whose latest record was rejected."""
        return self.standing(periods).filter(f"{self._reading.landed} <=> last_landed")

    def advance(self, landing: Landing, until: datetime | None = None) -> None:
        """Ingest the unprocessed requests fetched up to ``until`` and quarantine the invalid records."""
        with self.warehouse.change(f"take in {self.feed.name}") as txn:
            table = FeedIngestion(txn, self.feed).table
            config = self._reading
            unprocessed, batch_id = landing.unread(
                self.feed, table.notes().get("files", {}), until
            ), get_batch_count(table)
            if unprocessed.opened or not batch_id:
                with cached(
                    nullify_raw_unless_rejected(config.parse(unprocessed.requests))
                ) as records:
                    updates = self._filed(records, batch_id)
                    table.revise(
                        updates,
                        [config.key],
                        lambda existing: self._latest(
                            union_by_name([existing, updates])
                        ),
                    )
                    txn.quarantine(self.feed, records, keep_earlier=True)
                batch_id += 1
            table.note(files=unprocessed.ledger, batches=batch_id)

    @property
    def _reading(self) -> _FeedConfig:
        return _FEED_CONFIGS[self.feed.name]

    def _filed(self, records: DataFrame, batch_id: int) -> DataFrame:
        _, key, landing_order, partition_date = self._reading
        rows = with_columns(
            records.filter(f"{key} IS NOT NULL").drop("raw"),
            batch=f"{batch_id:d}L",
            last_landed=landing_order,
        )
        return (
            with_columns(
                with_columns(rows, filed_on=partition_date),
                **period_columns("filed_on"),
            )
            if partition_date
            else rows
        )

    def _latest(self, records: DataFrame) -> DataFrame:
        """Deduplicate by id. If a request landed twice, e.g. in a corrected file, the later batch takes precedence."""
        key = self._reading.key
        fields = ", ".join(
            name for name in records.columns if name not in (key, "last_landed")
        )
        ordering = f"struct(reason IS NULL, {self._reading.landed}, batch)"
        aggregations = named_columns(
            record=f"max_by(struct({fields}), {ordering})",
            last_landed="max(last_landed)",
        )
        return (
            records.groupBy(key)
            .agg(*aggregations)
            .select(key, "record.*", "last_landed")
        )


def take_in(
    landing: Landing,
    warehouse: Warehouse,
    feeds: Sequence[FeedSpec],
    until: datetime | None = None,
) -> None:
    """Ingest several feeds in parallel."""
    run_in_parallel(
        warehouse.spark,
        {
            f.name: partial(FeedIngestion(warehouse, f).advance, landing, until)
            for f in feeds
        },
    )


def get_batch_count(source: Table) -> int:
    return source.notes().get("batches", 0)


class PendingBatches:
    """The source batches that a job has not yet merged into its target table."""

    def __init__(
        self, processed_counts: dict[str, int], sources: Sequence[Table]
    ) -> None:
        self._done = processed_counts
        self._sources = sources

    def __bool__(self) -> bool:
        return any(map(self.has, self._sources))

    @property
    def is_everything(self) -> bool:
        return not self._done

    def has(self, source: Table) -> bool:
        return self._done.get(source.spec.name, 0) < get_batch_count(source)

    def due(self, source: Table) -> Sql:
        """Return a SQL predicate matching the rows of ``source`` that belong to a pending batch."""
        return f"batch >= {self._done.get(source.spec.name, 0):d}"


@contextmanager
def absorbing(
    table: Table, job: str, sources: Sequence[Table], settings: Any = None
) -> Iterator[PendingBatches]:
    """Yield the pending batches of ``job`` and checkpoint them as processed if the block succeeds.

    ``settings`` is any JSON value that the output depends on. If it has changed, all batches are reprocessed.
    """
    checkpoint = table.notes().get(job)
    yield PendingBatches(
        (
            checkpoint["batches"]
            if checkpoint and checkpoint["settings"] == settings
            else {}
        ),
        sources,
    )
    batch_counts = {source.spec.name: get_batch_count(source) for source in sources}
    table.note(**{job: {"settings": settings, "batches": batch_counts}})


def run_idempotent_load(table: Table, inputs: Any, load_fn: Callable[[], int]) -> int:
    """Run an overwriting ``load_fn``, unless both ``table`` and the JSON ``inputs`` are unchanged since the last load.

    Returns the number of rows written by this load, or by the previous one if this one is skipped.
    """
    if table.notes().get("loaded", {}).get("basis") != digest(
        inputs, table.fingerprint()
    ):
        row_count = load_fn()
        table.note(
            loaded={"basis": digest(inputs, table.fingerprint()), "rows": row_count}
        )
    return table.notes()["loaded"]["rows"]
