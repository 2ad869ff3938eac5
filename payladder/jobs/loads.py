"""Load the landed feeds into the warehouse.

Each load ingests newly landed files, quarantines unparseable pages and invalid records with a rejection reason, and
writes the rest, all in one transaction. An invalid record never fails a load, and rerunning a load without new data
commits no new version.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from payladder.functions.expressions import between
from payladder.jobs.intake import (
    FeedIngestion,
    get_batch_count,
    take_in,
    run_idempotent_load,
)
from payladder.jobs.lookups import Lookups
from payladder.jobs.merges import (
    UPSERT,
    merge_time_entries,
    validate_responses,
    merge_hours,
)
from payladder.jobs.parallel import run_in_parallel
from payladder.operators import deals, sales, surveys, time_entries
from payladder.periods import Period, filter_periods_from
from payladder.relational.grouping import union_by_name
from payladder.sources import Landing, Table, Warehouse, crm, time_tracker
from payladder.sources.documents import (
    UNPARSEABLE_BODY_POSITION,
    nullify_raw_unless_rejected,
)
from payladder.sources.schemas import (
    DEAL_CLIENTS,
    DEAL_DETAILS,
    DEAL_HISTORY,
    DEAL_PAGES,
    DEALS,
    HOURS,
    IDENTITIES,
    PROJECT_RULES,
    SURVEY_PULLS,
    SURVEYS,
    TIME_PAGES,
    TableSpec,
)
from payladder.sources.scratch import cached

log = logging.getLogger(__name__)

SYNC_WINDOW = timedelta(days=7)

_FEEDS_BY_TABLE = {
    DEALS: (DEAL_PAGES, DEAL_DETAILS),
    HOURS: (TIME_PAGES,),
    SURVEYS: (SURVEY_PULLS,),
}


class LoadReport(NamedTuple):
    """The number of rows a load wrote to its table, and the number of quarantined pages and records in its feeds."""

    table: str
    loaded: int
    quarantined: int


def sync_deals(
    landing: Landing,
    warehouse: Warehouse,
    run_date: date,
    channels: Mapping[str, str] | None = None,
) -> LoadReport:
    """Overwrite the deals table with the deals won since the start of the run date's quarter."""
    return _load_deals(
        landing, warehouse, Period.containing(run_date), channels, keep_history=False
    )


def replace_deal_periods(
    landing: Landing,
    warehouse: Warehouse,
    period: Period,
    channels: Mapping[str, str] | None = None,
) -> LoadReport:
    """Load the deals won since the start of ``period`` and keep earlier history. Deals lost since then are removed."""
    return _load_deals(landing, warehouse, period, channels, keep_history=True)


def resolve_clients_and_channels(
    landing: Landing,
    warehouse: Warehouse,
    channels: Mapping[str, str] = sales.DEFAULT_CHANNELS,
) -> None:
    """Rebuild the lookup table of each won deal's client and channel, used by subsequent deal loads."""
    with warehouse.change("resolve clients") as txn:
        take_in(landing, txn, [DEAL_PAGES])
        won_deals = deals.parse_deals(FeedIngestion(txn, DEAL_PAGES).current()).filter(
            "booked"
        )
        txn.table(DEAL_CLIENTS).replace(
            sales.resolve_clients_and_channels(won_deals, txn.read(DEALS), channels)
        )


def record_deal_history(landing: Landing, warehouse: Warehouse) -> None:
    """Rebuild the change history of each deal's stage, amount and owner from all pulls."""
    warehouse.table(DEAL_HISTORY).replace(
        deals.deal_stage_history(crm.parse_deal_records(landing.read(DEAL_PAGES)))
    )


def sync_time_entries(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    landed_since: datetime | None = None,
) -> LoadReport:
    """Append the entries that started in the seven days up to ``run_time`` and are not stored yet.

    Future-dated entries stay in the staging table until they fall within the window. With ``landed_since``, the pages
    fetched from that time on are read instead, even if they were already processed.
    """
    window_start = run_time - SYNC_WINDOW

    def append_entries(entries: DataFrame) -> int:
        batch = Lookups(landing, txn).hours_rows(
            time_tracker.filter_by_start_time(entries, window_start, run_time)
        )
        return append_new_hours(txn.table(HOURS), batch)

    with warehouse.change("sync time entries") as txn:
        if landed_since:
            with _replay_time_entries(landing, txn, landed_since) as (
                entries,
                quarantined,
            ):
                return report(txn, HOURS, append_entries(entries), quarantined)
        take_in(landing, txn, [TIME_PAGES])
        date_bounds = [
            timestamp.astimezone(UTC).date() for timestamp in (window_start, run_time)
        ]
        recent_entries = (
            FeedIngestion(txn, TIME_PAGES)
            .current(set(map(Period.containing, date_bounds)))
            .filter(between("filed_on", *date_bounds))
        )
        return report(txn, HOURS, append_entries(recent_entries))


def backfill_time_entries(landing: Landing, warehouse: Warehouse) -> LoadReport:
    """Reprocess all pages and append the entries that are not stored yet, with their description as a new column."""
    with (
        warehouse.change("backfill time entries") as txn,
        _replay_time_entries(landing, txn, None, with_description=True) as (
            entries,
            quarantined,
        ),
    ):
        loaded = append_new_hours(
            txn.table(HOURS), Lookups(landing, txn).hours_rows(entries)
        )
        return report(txn, HOURS, loaded, quarantined)


def upsert_time_entries(
    landing: Landing, warehouse: Warehouse, landed_since: datetime | None = None
) -> LoadReport:
    """Upsert entries into the hours table, updating edited entries and inserting late-arriving ones.

    Only changes since the last merge are written. With ``landed_since``, the pages fetched from that time on are
    merged instead, even if they were already processed.
    """
    with warehouse.change("upsert time entries") as txn:
        lookups = Lookups(landing, txn)
        if landed_since:
            with _replay_time_entries(landing, txn, landed_since) as (
                entries,
                quarantined,
            ):
                return report(
                    txn,
                    HOURS,
                    merge_hours(txn.table(HOURS), lookups.hours_rows(entries)),
                    quarantined,
                )
        tracking_steps = {
            spec.name: partial(lookups.track, spec)
            for spec in (IDENTITIES, PROJECT_RULES)
        }
        run_in_parallel(
            txn.spark,
            {
                TIME_PAGES.name: partial(take_in, landing, txn, [TIME_PAGES]),
                **tracking_steps,
            },
        )
        return report(txn, HOURS, merge_time_entries(lookups, UPSERT))


def append_new_hours(table: Table, batch: DataFrame) -> int:
    """Append the rows whose ``report_id`` is not stored yet, and return the number of rows appended."""
    with cached(batch):
        return table.append_new(batch, "report_id").count()


def sync_surveys(
    landing: Landing,
    warehouse: Warehouse,
    labels: surveys.QuestionLabels = surveys.DEFAULT_LABELS,
    since: Period | None = None,
) -> LoadReport:
    """Overwrite the satisfaction table with each form's current responses, unless no pull can be parsed.

    Afterwards the quarantine holds all unparseable pulls and the responses rejected by this load. With ``since``, only
    that period and later ones are overwritten, and previously quarantined records are retained as well.
    """

    def write_surveys() -> int:
        with cached(validate_responses(pull_ingestion.standing(), labels)) as responses:
            if since:
                txn.quarantine(SURVEY_PULLS, responses, keep_earlier=True)
                batch = lookups.survey_rows(responses).filter(
                    between("survey_date", since.first_day, None)
                )
                return table.replace_periods(
                    batch, filter_periods_from(since, table.periods())
                ).count()
            unparseable_pulls = txn.read(SURVEY_PULLS.quarantine).filter(
                f"position = {UNPARSEABLE_BODY_POSITION}"
            )
            txn.quarantine(SURVEY_PULLS, union_by_name([unparseable_pulls, responses]))
            return table.replace(lookups.survey_rows(responses)).count()

    with warehouse.change("sync surveys") as txn:
        table = txn.table(SURVEYS)
        pull_ingestion = FeedIngestion(txn, SURVEY_PULLS)
        lookups = Lookups(landing, txn)
        pull_ingestion.advance(landing)
        if pull_ingestion.standing().isEmpty():
            log.warning(
                "No pull in %s is readable; %s is left as it is",
                landing.location,
                SURVEYS.name,
            )
            return report(txn, SURVEYS, 0)
        inputs = [
            get_batch_count(pull_ingestion.table),
            lookups.fingerprint(PROJECT_RULES),
            labels,
            since,
        ]
        return report(txn, SURVEYS, run_idempotent_load(table, inputs, write_surveys))


def report(
    warehouse: Warehouse, table: TableSpec, loaded: int, quarantined: int | None = None
) -> LoadReport:
    """Log and return the outcome of a load. ``quarantined`` defaults to the quarantine count of the table's feeds."""
    if quarantined is None:
        quarantined = union_by_name(
            warehouse.read(feed.quarantine).select("reason")
            for feed in _FEEDS_BY_TABLE[table]
        ).count()
    log.info(
        "Loaded %d rows into %s; %d are in quarantine", loaded, table.name, quarantined
    )
    return LoadReport(table.name, loaded, quarantined)


def _load_deals(
    landing: Landing,
    warehouse: Warehouse,
    since: Period,
    channels: Mapping[str, str] | None,
    *,
    keep_history: bool,
) -> LoadReport:
    def write_deals() -> int:
        # Won deals are partitioned by the period of their close date, so earlier partitions are pruned.
        records = page_ingestion.current(
            filter_periods_from(since, page_ingestion.table.periods())
        )
        won_deals = deals.parse_deals(records).filter("booked")
        batch = lookups.deal_rows(
            won_deals, detail_ingestion.standing_for(records), channels
        )
        return (
            table.replace_periods(batch, [since])
            if keep_history
            else table.replace(batch)
        ).count()

    with warehouse.change(
        "replace deal periods" if keep_history else "sync deals"
    ) as txn:
        table = txn.table(DEALS)
        lookups = Lookups(landing, txn)
        page_ingestion = FeedIngestion(txn, DEAL_PAGES)
        detail_ingestion = FeedIngestion(txn, DEAL_DETAILS)
        take_in(landing, txn, _FEEDS_BY_TABLE[DEALS])
        batch_counts = [
            get_batch_count(page_ingestion.table),
            get_batch_count(detail_ingestion.table),
        ]
        lookup_state = [
            lookups.fingerprint(IDENTITIES),
            lookups.fingerprint(DEAL_CLIENTS),
            dict(channels or {}),
        ]
        return report(
            txn,
            DEALS,
            run_idempotent_load(
                table, [batch_counts, lookup_state, since, keep_history], write_deals
            ),
        )


@contextmanager
def _replay_time_entries(
    landing: Landing,
    warehouse: Warehouse,
    landed_since: datetime | None,
    *,
    with_description: bool = False,
) -> Iterator[tuple[DataFrame, int]]:
    """Parse time pages, bypassing the staging table. Yields the current entries and the rejected record count."""
    pages = landing.read(TIME_PAGES).filter(between("fetched_at", landed_since, None))
    validated = time_entries.validate_entries(
        time_tracker.parse_time_entries(pages, with_description=with_description)
    )
    with cached(nullify_raw_unless_rejected(validated)) as records:
        warehouse.quarantine(TIME_PAGES, records, keep_earlier=True)
        yield time_entries.get_latest_valid_entries(records), records.filter(
            "reason IS NOT NULL"
        ).count()
