"""Incremental warehouse jobs: close one quarter, or refresh all quarters.

Both read only newly landed files, preserve existing history and rejected records, and calculate bonuses only after
all three loads succeed. An interrupted run can simply be restarted and does not redo committed work.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from payladder.jobs import loads, merges
from payladder.jobs.calculation import calculate_bonuses, restate_bonuses
from payladder.jobs.intake import FeedIngestion
from payladder.jobs.lookups import Lookups
from payladder.jobs.parallel import run_in_parallel
from payladder.periods import Period
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.sources import Landing, Warehouse
from payladder.sources.schemas import (
    DEAL_CLIENTS,
    DEALS,
    FEEDS,
    HOURS,
    IDENTITIES,
    PROJECT_RULES,
    SURVEYS,
)


def close_quarter(
    landing: Landing,
    warehouse: Warehouse,
    period: Period,
    run_time: datetime,
    plan: Plan = DEFAULT_PLAN,
    *,
    calendar_targets: bool = False,
    channels: Mapping[str, str] | None = None,
) -> list[loads.LoadReport]:
    """Load deals, hours and surveys in parallel, then calculate bonuses for ``period``.

    Each of the four steps commits its own version. The feeds overwrite deals and ratings from ``period`` onward.
    Earlier periods and their results are unchanged.
    """
    load_tasks = {
        DEALS.name: partial(
            loads.replace_deal_periods, landing, warehouse, period, channels
        ),
        HOURS.name: partial(loads.upsert_time_entries, landing, warehouse),
        SURVEYS.name: partial(loads.sync_surveys, landing, warehouse, since=period),
    }
    reports = list(run_in_parallel(warehouse.spark, load_tasks).values())
    # A new warehouse has no satisfaction table yet if no survey extract was readable.
    if not (surveys_table := warehouse.table(SURVEYS)).exists():
        surveys_table.append(surveys_table.no_rows())
    calculate_bonuses(
        warehouse, period, run_time, plan, calendar_targets=calendar_targets
    )
    return reports


def refresh_warehouse(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    plan: Plan | None = None,
    *,
    calendar_targets: bool | None = None,
    channels: Mapping[str, str] | None = None,
) -> list[loads.LoadReport]:
    """Ingest data fetched up to ``run_time`` and restate the bonuses of the affected periods.

    Each deal, time entry or form in the feeds is upserted: its latest non-rejected record replaces its stored rows
    in any period. All other rows are unchanged, so history and manually maintained rows are never lost. The result
    does not depend on how often or when earlier refreshes ran.

    Deals, hours, ratings and results are committed atomically in one version. Parsed feeds are committed first, so
    an interrupted run does not have to parse them again. See ``restate_bonuses`` for ``plan`` and
    ``calendar_targets``.
    """
    with warehouse.change("take in feeds") as txn:
        ingestion_tasks = {
            feed.name: partial(FeedIngestion(txn, feed).advance, landing, run_time)
            for feed in FEEDS
        }
        track_lookup = Lookups(landing, txn).track
        lookup_tasks = {
            spec.name: partial(track_lookup, spec)
            for spec in (IDENTITIES, PROJECT_RULES, DEAL_CLIENTS)
        }
        run_in_parallel(txn.spark, ingestion_tasks | lookup_tasks)

    with warehouse.change("refresh") as txn:
        lookups = Lookups(landing, txn)
        merge_tasks = {
            DEALS.name: lambda: loads.report(
                txn, DEALS, merges.merge_deals(lookups, channels)
            ),
            HOURS.name: lambda: loads.report(
                txn, HOURS, merges.merge_time_entries(lookups, merges.REFRESH)
            ),
            SURVEYS.name: lambda: loads.report(
                txn, SURVEYS, merges.merge_surveys(lookups)
            ),
        }
        reports = list(run_in_parallel(txn.spark, merge_tasks).values())
        restate_bonuses(txn, run_time, plan, calendar_targets=calendar_targets)
    return reports
