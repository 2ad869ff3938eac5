"""Measures used to calculate payouts, expressed as integer cents, integer milliseconds and counts.

All measures are additive. Each ``*_terms`` function projects a table into the values to sum, and
``aggregate_by_period`` or ``aggregate_by_consultant`` sums any combination of them in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from payladder.functions.exact import (
    CENTS_PER_DOLLAR,
    to_cents,
    to_dollars,
    double,
    to_hours,
    to_millis,
    percent,
    safe_divide,
)
from payladder.functions.expressions import Sql, literal, named_columns, with_columns
from payladder.periods import PERIOD_KEYS, Period, cross_join_periods, within
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.plans.rules import meets_satisfaction_target
from payladder.relational.grouping import sum_by_key

CONSULTANT_PERIOD_KEYS = (*PERIOD_KEYS, "consultant_id")
ASSIGNMENT_KEYS = ("project_id", "consultant_id")

AMOUNT_CENTS = to_cents("deal_amount")
LOGGED_MS = to_millis("logged_hours")
SOW_MS = to_millis("assigned_sow_hours")
ON_TIME_PERCENT = safe_divide("100 * on_time_projects", "finished_projects")


def eligible_consultants(roster: DataFrame) -> DataFrame:
    """Return active, compensation-eligible roster rows. Duplicates are kept, and each is paid."""
    return roster.filter("eligible_for_comp AND active").select(
        "consultant_id", "consultant_name", "plan_type"
    )


def aggregate_by_period(periods: Collection[Period], *terms: DataFrame) -> DataFrame:
    """Return company-wide totals with exactly one row per period, including periods with no data."""
    period_spine = cross_join_periods(
        terms[0].sparkSession.range(1, numPartitions=1), periods
    ).select(*PERIOD_KEYS)
    return within(sum_by_key(PERIOD_KEYS, period_spine, *terms), periods)


def aggregate_by_consultant(
    roster: DataFrame, periods: Collection[Period], *terms: DataFrame
) -> DataFrame:
    """Return totals per eligible roster row and period, with nulls where the consultant has no data."""
    consultant_periods = cross_join_periods(eligible_consultants(roster), periods)
    if not terms:
        return consultant_periods
    return consultant_periods.join(
        within(sum_by_key(CONSULTANT_PERIOD_KEYS, *terms), periods),
        list(CONSULTANT_PERIOD_KEYS),
        "left",
    )


def deduplicate_deals(deals: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate deals within each period, so a deal with several participants counts once.

    Rows of the same deal that differ in amount, recurring flag or any ``also_by`` column are kept separately.
    """
    dedup_columns = (
        "deal_id",
        f"{AMOUNT_CENTS} AS amount_cents",
        "is_recurring_business",
        *also_by,
    )
    return deals.selectExpr(*PERIOD_KEYS, *dedup_columns).distinct()


def booking_terms(deals: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    return deduplicate_deals(deals, also_by).selectExpr(
        *PERIOD_KEYS,
        "1 AS unique_deals",
        "amount_cents AS booking_cents",
        "IF(is_recurring_business, amount_cents, 0) AS recurring_cents",
    )


def satisfaction_terms(surveys: DataFrame) -> DataFrame:
    return surveys.selectExpr(
        *PERIOD_KEYS,
        "1 AS response_count",
        "IF(satisfaction_stars IS NULL, 0, 1) AS rated_count",
        "satisfaction_stars AS stars",
    )


def tcv_terms(deals: DataFrame) -> DataFrame:
    """Return total contract value (TCV) terms. Every participant is credited the full deal amount, regardless of role."""
    return deals.selectExpr(*CONSULTANT_PERIOD_KEYS, f"{AMOUNT_CENTS} AS tcv_cents")


def timeline_terms(assignments: DataFrame) -> DataFrame:
    """Flag assignments with an actual end date as finished, regardless of status. A null planned end date counts as late."""
    return assignments.filter("actual_end_date IS NOT NULL").selectExpr(
        *CONSULTANT_PERIOD_KEYS,
        "1 AS finished_projects",
        "IF(actual_end_date <= planned_end_date, 1, 0) AS on_time_projects",
    )


def hour_terms(
    timesheets: DataFrame,
    assignments: DataFrame,
    variants: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Return ``logged_ms`` and ``project_ms``, which counts logged time once per matching assignment row from any period.

    ``project_ms`` is null for consultants with no time on an assigned project. ``variants`` aggregates
    several versions of the timesheets in one pass: it maps a prefix for the two output columns to an
    expression for a row's milliseconds in that version, which is null if the version excludes the row.
    """
    variants = variants or {"": f"coalesce({LOGGED_MS}, 0)"}
    # Pre-aggregate to one row per project, consultant and period to avoid join skew on hot keys.
    logged_totals = timesheets.groupBy(*ASSIGNMENT_KEYS, *PERIOD_KEYS).agg(
        *named_columns(
            **{
                f"{prefix}logged_ms": f"sum({millis_expr})"
                for prefix, millis_expr in variants.items()
            }
        )
    )
    assignment_counts = assignments.groupBy(*ASSIGNMENT_KEYS).agg(
        *named_columns(listings="count(*)")
    )
    project_ms_exprs = {
        f"{prefix}project_ms": f"{prefix}logged_ms * listings" for prefix in variants
    }
    return with_columns(
        logged_totals.join(assignment_counts, list(ASSIGNMENT_KEYS), "left"),
        **project_ms_exprs,
    ).drop("project_id", "listings")


def with_targets(
    company_totals: DataFrame, plan: Plan, calendar: DataFrame | None = None
) -> DataFrame:
    """Add ``target_cents`` and ``recurring_target`` from the plan, unless an active ``calendar`` row overrides them."""
    default_booking = f"{round(plan.booking_target * CENTS_PER_DOLLAR)}L"
    default_recurring = double(literal(plan.recurring_target))
    if calendar is None:
        return with_columns(
            company_totals,
            target_cents=default_booking,
            recurring_target=default_recurring,
        )
    target_columns = named_columns(
        target_cents=to_cents("max(company_booking_target)"),
        recurring_target="max(recurring_target_pct)",
    )
    overrides = calendar.filter("active").groupBy(*PERIOD_KEYS).agg(*target_columns)
    return with_columns(
        company_totals.join(overrides, list(PERIOD_KEYS), "left"),
        target_cents=f"coalesce(target_cents, {default_booking})",
        recurring_target=f"coalesce(recurring_target, {default_recurring})",
    )


def with_company_booking(company_totals: DataFrame) -> DataFrame:
    """Add the booking total and target attainment percentage. Both are null for periods with no deals."""
    return with_columns(
        company_totals,
        company_booking_total=to_dollars("booking_cents"),
        company_target_achievement_pct=percent("booking_cents", "target_cents"),
    )


def with_recurring_share(company_totals: DataFrame) -> DataFrame:
    """Add the recurring booking amount and its percentage of total bookings."""
    return with_columns(
        company_totals,
        recurring_booking=to_dollars("coalesce(recurring_cents, 0)"),
        recurring_business_pct=percent("recurring_cents", "booking_cents"),
    )


def company_satisfaction(surveys: DataFrame, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Return each period's average star rating and whether it meets the bonus target. Supports batch and streaming input."""
    return sum_by_key(PERIOD_KEYS, satisfaction_terms(surveys)).select(
        *PERIOD_KEYS,
        "response_count",
        "rated_count",
        *named_columns(
            avg_stars=safe_divide("stars", "rated_count"),
            bonus_achieved=meets_satisfaction_target(plan, "stars", "rated_count"),
        ),
    )


def project_utilization(timesheets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compare assigned-project hours with total hours for consultants with project time. Duplicate assignments count double."""
    totals = sum_by_key(
        CONSULTANT_PERIOD_KEYS, hour_terms(timesheets, assignments)
    ).filter("project_ms IS NOT NULL")
    output_columns = named_columns(
        project_hours=to_hours("project_ms"),
        total_quarter_hours=to_hours("logged_ms"),
        project_hours_percentage=percent("project_ms", "logged_ms"),
    )
    return totals.select(*CONSULTANT_PERIOD_KEYS, *output_columns)


def timeline_adherence(assignments: DataFrame) -> DataFrame:
    """Count finished and on-time assignments per consultant and period, omitting consultants who finished none."""
    totals = sum_by_key(CONSULTANT_PERIOD_KEYS, timeline_terms(assignments))
    return with_columns(totals, timeline_adherence_percentage=ON_TIME_PERCENT)
