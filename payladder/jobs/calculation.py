"""Calculate and store bonuses, and restate those whose inputs have changed.

For each period, the results table's metadata records the calculation config and a fingerprint of the input files.
Any job that changes a period's deals, hours or ratings makes that period stale, and leaves the others valid. Changes
to the roster and the assignments are traced to the periods they affect; see ``staffing``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from payladder.jobs.staffing import StaffingSnapshot, find_periods_affected_by_staffing
from payladder.operators.payouts import quarterly_bonuses
from payladder.periods import Period, as_periods, outside, within
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.relational.grouping import union_by_name
from payladder.sources import Warehouse
from payladder.sources.history import digest
from payladder.sources.schemas import CALENDAR, DEALS, HOURS, RESULTS, SURVEYS


class _CalculationConfig(NamedTuple):
    plan: str
    calendar_targets: bool


class _PeriodDependencies(NamedTuple):
    terms: _CalculationConfig
    facts: str
    staffing: StaffingSnapshot


def calculate_bonuses(
    warehouse: Warehouse,
    period: Period | None = None,
    run_time: datetime | None = None,
    plan: Plan = DEFAULT_PLAN,
    *,
    calendar_targets: bool = False,
) -> None:
    """Recalculate and overwrite one period of the results table, or every calendar period.

    Other periods keep their rows and their plan. A period with no remaining eligible consultants becomes empty. With
    ``calendar_targets``, each period's own targets override the plan's.
    """
    with warehouse.change("calculate") as txn:
        _calculate(
            txn,
            txn.periods(period),
            _CalculationConfig(plan.to_json(), calendar_targets),
            run_time,
        )


def restate_bonuses(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    plan: Plan | None = None,
    *,
    calendar_targets: bool | None = None,
    among: Iterable[Period] | None = None,
) -> list[Period]:
    """Recalculate only the periods whose results are missing or stale, and return those periods.

    All calendar periods and previously calculated periods are checked, optionally restricted to ``among``.
    Each period keeps its stored plan and targets setting, and a new period inherits those of the latest one.
    If given, ``plan`` and ``calendar_targets`` override the stored values for all of them.
    """
    run_time = run_time or datetime.now(UTC)
    overrides = _CalculationConfig(plan and plan.to_json(), calendar_targets)
    with warehouse.change("restate") as txn:
        stored_deps, periods_by_config, restated_periods = (
            _read_stored_dependencies(txn),
            defaultdict(list),
            [],
        )
        latest_config = (
            stored_deps[max(stored_deps)].terms
            if stored_deps
            else _CalculationConfig(DEFAULT_PLAN.to_json(), False)
        )
        known_periods = {*txn.periods(), *stored_deps}
        for period in sorted(
            known_periods if among is None else known_periods.intersection(among)
        ):
            base_config = (
                stored_deps[period].terms if period in stored_deps else latest_config
            )
            periods_by_config[
                _CalculationConfig(
                    *(
                        old if new is None else new
                        for old, new in zip(base_config, overrides, strict=True)
                    )
                )
            ].append(period)
        for config, periods in periods_by_config.items():
            if stale_periods := _find_stale_periods(
                txn, stored_deps, _get_current_dependencies(txn, periods, config)
            ):
                _calculate(txn, as_periods(txn.spark, stale_periods), config, run_time)
                restated_periods += stale_periods
    return sorted(restated_periods)


def report_with_stored_plans(
    warehouse: Warehouse,
    results_df: DataFrame,
    report_fn: Callable[[DataFrame, Plan], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to stored results, using the plan that each period was calculated with."""
    periods_by_plan = defaultdict(list)
    for period, deps in sorted(
        _read_stored_dependencies(warehouse).items(), reverse=True
    ):
        periods_by_plan[deps.terms.plan].append(period)
    latest_plan, *earlier_plans = periods_by_plan or [DEFAULT_PLAN.to_json()]
    results_by_plan = {
        plan: within(results_df, periods_by_plan[plan]) for plan in earlier_plans
    }
    results_by_plan[latest_plan] = outside(
        results_df,
        (period for plan in earlier_plans for period in periods_by_plan[plan]),
    )
    return union_by_name(
        report_fn(df, Plan.from_json(plan)) for plan, df in results_by_plan.items()
    )


def _calculate(
    txn: Warehouse,
    periods: Collection[Period],
    config: _CalculationConfig,
    run_time: datetime | None,
) -> None:
    table = txn.table(RESULTS)
    plan = Plan.from_json(config.plan)
    targets_df = txn.read(CALENDAR) if config.calendar_targets else None
    results_df = quarterly_bonuses(
        txn.pay_inputs(periods), periods, plan, targets=targets_df, run_time=run_time
    )
    table.replace_periods(results_df, periods)
    _note(txn, _get_current_dependencies(txn, periods, config))


def _find_stale_periods(
    txn: Warehouse,
    stored_deps: dict[Period, _PeriodDependencies],
    current_deps: dict[Period, _PeriodDependencies],
) -> list[Period]:
    """Return the stale periods in ``current_deps``, and record those unaffected by a staffing change as up to date."""
    stale_periods = set()
    candidates_by_fingerprint = defaultdict(list)
    for period, current in current_deps.items():
        if (stored := stored_deps.get(period)) is None or (
            stored.terms,
            stored.facts,
        ) != (current.terms, current.facts):
            stale_periods.add(period)
        elif stored.staffing.fingerprint != current.staffing.fingerprint:
            candidates_by_fingerprint[stored.staffing.fingerprint].append(period)
    for periods in candidates_by_fingerprint.values():
        stale_periods.update(
            find_periods_affected_by_staffing(
                txn, periods, max(stored_deps[period].staffing for period in periods)
            )
        )
        _note(
            txn,
            {
                period: current_deps[period]
                for period in periods
                if period not in stale_periods
            },
        )
    return sorted(stale_periods)


def _note(txn: Warehouse, updated_deps: dict[Period, _PeriodDependencies]) -> None:
    entries_by_config = defaultdict(list)
    for period, deps in (_read_stored_dependencies(txn) | updated_deps).items():
        entries_by_config[deps.terms].append([*period, deps.facts, *deps.staffing])
    txn.table(RESULTS).note(
        paid=[
            {**config._asdict(), "periods": entries}
            for config, entries in entries_by_config.items()
        ]
    )


def _read_stored_dependencies(
    warehouse: Warehouse,
) -> dict[Period, _PeriodDependencies]:
    return {
        Period(year, quarter): _PeriodDependencies(
            _CalculationConfig(metadata["plan"], metadata["calendar_targets"]),
            facts_digest,
            StaffingSnapshot(*staffing),
        )
        for metadata in warehouse.table(RESULTS).notes().get("paid", [])
        for year, quarter, facts_digest, *staffing in metadata["periods"]
    }


def _get_current_dependencies(
    warehouse: Warehouse, periods: Collection[Period], config: _CalculationConfig
) -> dict[Period, _PeriodDependencies]:
    """Fingerprint each period's inputs: its deals, hours and ratings, the staffing, and calendar targets if enabled."""
    targets_fingerprint = (
        config.calendar_targets and warehouse.table(CALENDAR).fingerprint()
    )
    staffing = StaffingSnapshot.of(warehouse)
    fact_fingerprints = [
        warehouse.table(spec).fingerprints(periods) for spec in (DEALS, HOURS, SURVEYS)
    ]
    return {
        period: _PeriodDependencies(
            config,
            digest(
                targets_fingerprint,
                [by_period[period] for by_period in fact_fingerprints],
            ),
            staffing,
        )
        for period in fact_fingerprints[0]
    }
