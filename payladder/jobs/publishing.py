"""Publish a quarter's validation reports for review before payout."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from payladder.jobs.calculation import calculate_bonuses
from payladder.jobs.parallel import run_in_parallel
from payladder.operators import reports
from payladder.periods import Period
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.sources import Warehouse
from payladder.sources.delimited import read_delimited, write_delimited
from payladder.sources.schemas import (
    ASSIGNMENTS,
    DEALS,
    HOURS,
    RESULTS,
    ROSTER,
    SURVEYS,
)
from payladder.sources.scratch import materialize


def publish_validation_reports(
    warehouse: Warehouse,
    period: Period,
    output: str,
    *,
    file_format: Literal["parquet", "csv"] = "parquet",
    run_time: datetime | None = None,
    plan: Plan = DEFAULT_PLAN,
    calendar_targets: bool = False,
) -> DataFrame:
    """Calculate bonuses for ``period`` and write its fourteen reports to ``<output>/<report>``, overwriting old ones.

    The results are persisted, so pass the ``plan`` and ``calendar_targets`` that apply to the period's payout.
    Reading a report's files in filename order preserves its row order. Returns each
    ``report_name`` with the ``row_count`` of its files.
    """
    # All reports read the same snapshot as the calculation, regardless of concurrent loads.
    with warehouse.change("calculate") as txn:
        spark = txn.spark
        roster = txn.read(ROSTER)
        inputs = txn.inputs()
        deals, assignments, hours, surveys = (
            txn.read(spec, period) for spec in (DEALS, ASSIGNMENTS, HOURS, SURVEYS)
        )
        # Reports with rows for each calendar period are empty if the period is missing from the calendar.
        calendar_periods = [period] if period in txn.periods() else []
        prerequisite_steps = {
            "results": partial(
                calculate_bonuses,
                txn,
                period,
                run_time,
                plan,
                calendar_targets=calendar_targets,
            ),
            # Two reports need hours from all periods. Aggregate the largest table once and reuse the result.
            "all_hours": lambda: materialize(
                reports.hours_per_assignment(txn.read(HOURS))
            ),
        }
        all_hours = run_in_parallel(spark, prerequisite_steps)["all_hours"]
        results = txn.table(RESULTS).read(calendar_periods)

    builders = {
        "consultant_roster": lambda: reports.consultant_roster(roster),
        "tcv_by_consultant": lambda: reports.tcv_by_consultant(deals),
        "hours_by_consultant": lambda: reports.hours_by_consultant(hours, roster),
        "project_effective_hours": lambda: reports.project_effective_hours(
            assignments, all_hours
        ),
        "booking_double_count_audit": lambda: reports.booking_double_count_audit(
            deals, calendar_periods
        ),
        "satisfaction_responses": lambda: reports.satisfaction_responses(surveys),
        "tcv_detail": lambda: reports.tcv_detail(deals, roster),
        "company_booking_summary": lambda: reports.company_booking_summary(
            deals, calendar_periods, plan
        ),
        "deal_participants": lambda: reports.deal_participants(deals),
        "hours_coverage": lambda: reports.hours_coverage(hours, roster),
        "sow_compliance": lambda: reports.sow_compliance(
            assignments, roster, all_hours
        ),
        "executive_summary": lambda: reports.executive_summary(
            roster, deals, hours, calendar_periods, plan
        ),
        "table_row_counts": lambda: reports.table_row_counts(inputs),
        "payout_statement": lambda: reports.payout_statement(results),
    }
    steps = {
        name: partial(_publish_report, build, f"{output}/{name}", file_format)
        for name, build in builders.items()
    }
    return reports.table_row_counts(run_in_parallel(spark, steps)).toDF(
        "report_name", "row_count"
    )


def _publish_report(
    build: Callable[[], DataFrame], path: str, file_format: str
) -> DataFrame:
    report = build()
    if file_format == "csv":
        write_delimited(report, path, header=True, mode="overwrite")
        return read_delimited(report.sparkSession, path, report.schema, header=True)
    report.write.parquet(path, mode="overwrite")
    return report.sparkSession.read.schema(report.schema).parquet(path)
