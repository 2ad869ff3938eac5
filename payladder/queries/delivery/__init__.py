"""Project delivery queries that compare logged hours with assignments, budgets, deals and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payladder.operators import delivery, surveys
from payladder.periods import Period
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.sources import Warehouse
from payladder.sources.schemas import ASSIGNMENTS, DEALS, HOURS, ROSTER, SURVEYS


def weekly_hours(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Aggregate the hours table to one row per consultant, project and week."""
    return delivery.weekly_hours(Warehouse(spark, location).read(HOURS, period))


def timesheet_gaps(
    spark: SparkSession, location: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Find consecutive weeks without a timesheet for consultants whose bonus depends on hours."""
    warehouse = Warehouse(spark, location).as_of()
    return delivery.timesheet_gaps(warehouse.read(HOURS), warehouse.read(ROSTER), plan)


def staffing_load(
    spark: SparkSession, location: str, capacity_hours: float = 40
) -> DataFrame:
    """Compare each consultant's weekly planned hours from statements of work with their capacity."""
    warehouse = Warehouse(spark, location).as_of()
    return delivery.staffing_load(
        warehouse.read(ASSIGNMENTS), warehouse.read(HOURS), capacity_hours
    )


def hours_outside_assignment(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Split each consultant's hours into those within assignment dates, outside them, and on unassigned projects."""
    warehouse = Warehouse(spark, location).as_of()
    return delivery.hours_outside_assignment(
        warehouse.read(HOURS, period), warehouse.read(ASSIGNMENTS)
    )


def project_burn(spark: SparkSession, location: str) -> DataFrame:
    """Track each project's weekly hours against its budget and flag the first week over budget."""
    return delivery.project_burn(
        *map(Warehouse(spark, location).read, (HOURS, ASSIGNMENTS))
    )


def deal_delivery_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Summarize delivery for each deal: projects, hours, value per hour and customer rating."""
    return delivery.deal_delivery_scorecard(
        *map(Warehouse(spark, location).read, (DEALS, ASSIGNMENTS, HOURS, SURVEYS))
    )


def consultant_satisfaction(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Compare each consultant's project ratings with the company-wide score that determines their bonus."""
    warehouse = Warehouse(spark, location).as_of()
    return surveys.consultant_satisfaction(
        warehouse.read(SURVEYS, period), warehouse.read(ASSIGNMENTS), plan
    )


def approx_project_headcount(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct count of consultants who logged time on each project, by quarter, by year and overall."""
    return delivery.project_headcount(Warehouse(spark, location).read(HOURS))
