"""Maintain the payroll ledger, to which each run posts the changes in every consultant's bonuses.

The ledger is append-only. Back pay is a positive posting to a past period and a clawback is a negative one, so a
consultant's postings for a period always sum to the amount currently due for it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from payladder.functions.expressions import literal
from payladder.jobs.calculation import restate_bonuses
from payladder.jobs.upkeep import refresh_warehouse
from payladder.operators import accounts
from payladder.periods import Period, as_periods
from payladder.plans import Plan
from payladder.sources import Landing, Table, Warehouse
from payladder.sources.schemas import PAYROLL_BALANCES, PAYROLL_LEDGER, RESULTS
from payladder.sources.scratch import cached


class PayrollRun(NamedTuple):
    """The ledger's latest run number, the periods this call compared, and the number of postings it made."""

    run_number: int
    periods: list[Period]
    postings: int


def run_payroll(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime | None,
    plan: Plan | None = None,
    *,
    calendar_targets: bool | None = None,
    channels: Mapping[str, str] | None = None,
) -> PayrollRun:
    """Refresh the warehouse and post the resulting changes to the ledger in one transaction.

    Without a ``run_time``, no feeds are ingested and postings are based on the current tables. Run 0 is always such a
    run, and is executed first if the ledger does not exist yet.
    """
    if run_time is None:
        with warehouse.change("payroll without feeds") as txn:
            restate_bonuses(txn, None, plan, calendar_targets=calendar_targets)
            return post_results(txn)
    if not warehouse.table(PAYROLL_LEDGER).exists():
        run_payroll(landing, warehouse, None, plan, calendar_targets=calendar_targets)
    with warehouse.change("payroll") as txn:
        refresh_warehouse(
            landing,
            txn,
            run_time,
            plan,
            calendar_targets=calendar_targets,
            channels=channels,
        )
        return post_results(txn, run_time)


def post_results(warehouse: Warehouse, run_time: datetime | None = None) -> PayrollRun:
    """Post the differences between the results and the ledger, reading only periods rewritten since the last run.

    Each new ``run_time`` increments the run number, even if nothing is posted. Repeating the last ``run_time`` is a
    no-op unless the results have changed.
    """
    run_timestamp = run_time and run_time.astimezone(UTC).isoformat()
    with warehouse.change("post results") as txn:
        results, ledger, balances = map(
            txn.table, (RESULTS, PAYROLL_LEDGER, PAYROLL_BALANCES)
        )
        metadata = ledger.notes()
        posted_fingerprints = {
            Period(year, quarter): fingerprint
            for year, quarter, fingerprint in metadata.get("posted", [])
        }
        current_fingerprints = _get_period_fingerprints(results)
        changed_periods = _find_changed_periods(
            posted_fingerprints, current_fingerprints
        )
        if metadata and metadata["run_time"] == run_timestamp and not changed_periods:
            return PayrollRun(metadata["run_number"], [], 0)

        run_number, posting_count = metadata.get("run_number", -1) + 1, 0
        if changed_periods:
            periods = as_periods(txn.spark, changed_periods)
            with cached(
                accounts.compute_ledger_differences(
                    results.read(periods), ledger.read_or_empty(periods)
                )
            ) as differences:
                new_balances = balances.replace(
                    accounts.compute_new_balances(balances.read_or_empty(), differences)
                )
                posting_count = ledger.append(
                    accounts.build_ledger_postings(
                        differences, new_balances, run_number
                    )
                ).count()
        ledger.note(
            run_number=run_number,
            run_time=run_timestamp,
            posted=[
                [*period, fingerprint]
                for period, fingerprint in current_fingerprints.items()
            ],
        )
        return PayrollRun(run_number, changed_periods, posting_count)


def read_postings(
    warehouse: Warehouse, consultant_id: str | None = None, period: Period | None = None
) -> DataFrame:
    """Read the ledger, optionally for one consultant. Files are sorted, so that filter reads one data page per file."""
    ledger = warehouse.read(PAYROLL_LEDGER, period)
    return (
        ledger
        if consultant_id is None
        else ledger.filter(f"consultant_id = {literal(consultant_id)}")
    )


def read_consultant_account(
    warehouse: Warehouse, consultant_id: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read one consultant's stored results and postings from the same snapshot, without a full table scan."""
    snapshot = warehouse.as_of()
    results = snapshot.read(RESULTS, period).filter(
        f"consultant_id = {literal(consultant_id)}"
    )
    postings = read_postings(snapshot, consultant_id, period)
    return results.orderBy("year", "quarter"), postings.orderBy(
        "run_number", "year", "quarter"
    )


def explain_restatement(warehouse: Warehouse, since_version: int) -> DataFrame:
    """Return each consultant's pay components that changed after ``since_version``, reading only rewritten periods."""
    before, after = (
        warehouse.as_of(version).table(RESULTS) for version in (since_version, None)
    )
    periods = as_periods(
        warehouse.spark,
        _find_changed_periods(
            _get_period_fingerprints(before), _get_period_fingerprints(after)
        ),
    )
    return accounts.diff_pay_components(
        before.read_or_empty(periods), after.read_or_empty(periods)
    )


def _get_period_fingerprints(results: Table) -> dict[Period, str]:
    return results.fingerprints(results.periods())


def _find_changed_periods(
    old_fingerprints: dict[Period, str], new_fingerprints: dict[Period, str]
) -> list[Period]:
    return sorted(
        {period for period, _ in old_fingerprints.items() ^ new_fingerprints.items()},
        key=str,
    )
