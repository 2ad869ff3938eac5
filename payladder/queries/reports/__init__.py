"""Validation reports, sorted for display. Reports cover all periods when ``period`` is None."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payladder.operators import reports
from payladder.periods import Period
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.queries.defaults import CLOSE_PERIOD
from payladder.queries.results import Results
from payladder.sources import Warehouse
from payladder.sources.schemas import ASSIGNMENTS, DEALS, HOURS, ROSTER, SURVEYS


def consultant_roster(spark: SparkSession, location: str) -> DataFrame:
    """List all consultants on the roster with their plan and flags."""
    return reports.consultant_roster(Warehouse(spark, location).read(ROSTER))


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each input table as a load completeness check."""
    return reports.table_row_counts(Warehouse(spark, location).inputs())


def tcv_by_consultant(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Summarize deals and total contract value per consultant."""
    return reports.tcv_by_consultant(Warehouse(spark, location).read(DEALS, period))


def tcv_detail(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Return each rostered consultant's total and recurring contract value, with the underlying deals."""
    warehouse = Warehouse(spark, location).as_of()
    return reports.tcv_detail(warehouse.read(DEALS, period), warehouse.read(ROSTER))


def deal_participants(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """List each deal's participants and their roles."""
    return reports.deal_participants(Warehouse(spark, location).read(DEALS, period))


def booking_double_count_audit(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Report how much bookings are inflated by double-counting collaborator rows."""
    warehouse = Warehouse(spark, location).as_of()
    return reports.booking_double_count_audit(
        warehouse.read(DEALS), warehouse.periods(period)
    )


def company_booking_summary(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Compare bookings with the target, with text labels for the bonus level and the recurring bonus."""
    warehouse = Warehouse(spark, location).as_of()
    return reports.company_booking_summary(
        warehouse.read(DEALS), warehouse.periods(period), plan
    )


def hours_by_consultant(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Return the row count, total hours and average hours per rostered consultant."""
    warehouse = Warehouse(spark, location).as_of()
    return reports.hours_by_consultant(
        warehouse.read(HOURS, period), warehouse.read(ROSTER)
    )


def hours_coverage(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Return the hours report with the first and last week covered by each consultant's timesheets."""
    warehouse = Warehouse(spark, location).as_of()
    return reports.hours_coverage(warehouse.read(HOURS, period), warehouse.read(ROSTER))


def project_effective_hours(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Return each assignment's all-time logged hours and the portion covered by its statement of work."""
    warehouse = Warehouse(spark, location).as_of()
    return reports.project_effective_hours(
        warehouse.read(ASSIGNMENTS, period), warehouse.read(HOURS)
    )


def sow_compliance(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Report whether each assignment has exceeded its statement of work, and by how much."""
    warehouse = Warehouse(spark, location).as_of()
    return reports.sow_compliance(
        warehouse.read(ASSIGNMENTS, period),
        warehouse.read(ROSTER),
        warehouse.read(HOURS),
    )


def satisfaction_responses(
    spark: SparkSession, location: str, period: Period | None = CLOSE_PERIOD
) -> DataFrame:
    """List a period's customer ratings in descending order."""
    return reports.satisfaction_responses(
        Warehouse(spark, location).read(SURVEYS, period)
    )


def executive_summary(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return one row per eligible consultant with contract value, hours and the expected tier of their main bonus."""
    warehouse = Warehouse(spark, location).as_of()
    return reports.executive_summary(
        *map(warehouse.read, (ROSTER, DEALS, HOURS)), warehouse.periods(period), plan
    )


def payout_statement(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return each eligible consultant's payout components and total, rounded for payroll."""
    return reports.payout_statement(Results(spark, location, plan, stored).of(period))
