"""Queries for individual measures, payout components and what-if scenarios.

Queries that accept a ``period`` cover all calendar periods when it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payladder.functions.exact import to_dollars, double
from payladder.operators import measures, payouts, scenarios, time_entries
from payladder.operators.payouts import select_result_columns
from payladder.periods import PERIOD_KEYS, Period
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.sources import Landing, Warehouse, time_tracker
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEALS,
    HOURS,
    IDENTITIES,
    PROJECT_RULES,
    ROSTER,
    SURVEYS,
    TIME_PAGES,
)
from payladder.sources.scratch import materialize

_PAYEE_COLUMNS = ("consultant_id", "plan_type", *PERIOD_KEYS)


def eligible_consultants(spark: SparkSession, location: str) -> DataFrame:
    """Return the roster rows of consultants who are both eligible and active."""
    return measures.eligible_consultants(Warehouse(spark, location).read(ROSTER))


def unique_deals(spark: SparkSession, location: str) -> DataFrame:
    """Return the deals in each period's company booking, with shared deals deduplicated."""
    deduplicated_df = measures.deduplicate_deals(Warehouse(spark, location).read(DEALS))
    return deduplicated_df.selectExpr(
        *PERIOD_KEYS,
        "deal_id",
        f"{to_dollars('amount_cents')} AS deal_amount",
        "is_recurring_business",
    )


def company_satisfaction(
    spark: SparkSession, location: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Return the company's average star rating and bonus eligibility for each period with responses."""
    return measures.company_satisfaction(Warehouse(spark, location).read(SURVEYS), plan)


def project_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Compare hours on assigned projects with total logged hours per consultant and period."""
    warehouse = Warehouse(spark, location).as_of()
    return measures.project_utilization(
        warehouse.read(HOURS), warehouse.read(ASSIGNMENTS)
    )


def timeline_adherence(spark: SparkSession, location: str) -> DataFrame:
    """Return the on-time completion rate per consultant and period, including consultants not on the roster."""
    return measures.timeline_adherence(Warehouse(spark, location).read(ASSIGNMENTS))


def company_booking_bonus(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return the company's booking total, target attainment and the resulting company-wide bonus."""
    company_df = payouts.with_company_payouts(
        _aggregate_bookings(Warehouse(spark, location), period), plan
    )
    output_columns = (
        "company_booking_total",
        "company_target_achievement_pct",
        "company_booking_bonus",
    )
    return select_result_columns(
        company_df,
        *PERIOD_KEYS,
        "coalesce(unique_deals, 0) AS unique_deals",
        *output_columns,
    )


def recurring_business_bonus(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return the recurring business percentage and the resulting flat bonus."""
    company_df = payouts.with_company_payouts(
        _aggregate_bookings(Warehouse(spark, location), period), plan
    )
    output_columns = (
        "company_booking_total",
        "recurring_booking",
        "recurring_business_pct",
        "recurring_business_bonus",
    )
    return select_result_columns(company_df, *PERIOD_KEYS, *output_columns)


def period_target_attainment(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Calculate both company bonuses using the calendar's per-period targets instead of the plan's targets."""
    warehouse = Warehouse(spark, location).as_of()
    return select_result_columns(
        payouts.with_company_payouts(
            _aggregate_bookings(warehouse, period),
            plan,
            targets=warehouse.read(CALENDAR),
        ),
        *PERIOD_KEYS,
        f"{to_dollars('target_cents')} AS booking_target",
        "recurring_target",
        "company_booking_total",
        "company_target_achievement_pct AS achievement_pct",
        "company_booking_bonus",
        "recurring_business_bonus",
    )


def individual_commission(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return each eligible consultant's total contract value and commission."""
    warehouse = Warehouse(spark, location).as_of()
    terms_df = measures.tcv_terms(warehouse.read(DEALS))
    payouts_df = payouts.individual_commission(
        _aggregate_consultant_totals(warehouse, period, terms_df), plan
    )
    rate_expr = f"{double('commission_rate')} AS commission_rate"
    return select_result_columns(
        payouts_df,
        *_PAYEE_COLUMNS,
        "individual_tcv",
        rate_expr,
        "individual_commission",
    )


def utilization_efficiency_bonus(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return each eligible consultant's bonuses for utilization (project hours) and efficiency (share of total hours)."""
    warehouse = Warehouse(spark, location).as_of()
    terms_df = measures.hour_terms(warehouse.read(HOURS), warehouse.read(ASSIGNMENTS))
    payouts_df = payouts.efficiency_bonus(
        payouts.utilization_bonus(
            _aggregate_consultant_totals(warehouse, period, terms_df), plan
        ),
        plan,
    )
    return select_result_columns(
        payouts_df,
        *_PAYEE_COLUMNS,
        "project_hours",
        "total_quarter_hours",
        "utilization_bonus",
        "efficiency_bonus",
    )


def timeline_bonus(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return each eligible consultant's on-time completion rate and timeline bonus."""
    warehouse = Warehouse(spark, location).as_of()
    terms_df = measures.timeline_terms(warehouse.read(ASSIGNMENTS))
    payouts_df = payouts.timeline_bonus(
        _aggregate_consultant_totals(warehouse, period, terms_df), plan
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("finished_projects", "on_time_projects")
    )
    return select_result_columns(
        payouts_df,
        *_PAYEE_COLUMNS,
        *count_exprs,
        "timeline_adherence_percentage",
        "timeline_bonus",
    )


def satisfaction_mbo_bonus(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return the company's satisfaction score and each eligible consultant's satisfaction and MBO bonuses."""
    warehouse = Warehouse(spark, location).as_of()
    periods = warehouse.periods(period)
    company_df = measures.aggregate_by_period(
        periods, measures.satisfaction_terms(warehouse.read(SURVEYS))
    )
    totals_df = payouts.join_company_totals(
        measures.aggregate_by_consultant(warehouse.read(ROSTER), periods),
        company_df,
        periods,
    )
    payouts_df = payouts.mbo_bonus(
        payouts.customer_satisfaction_bonus(totals_df, plan), plan
    )
    output_columns = (
        "customer_satisfaction_score",
        "customer_satisfaction_bonus",
        "mbo_completed",
        "mbo_bonus",
    )
    return select_result_columns(payouts_df, *_PAYEE_COLUMNS, *output_columns)


def sow_capped_utilization(
    spark: SparkSession, location: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Calculate the utilization bonus with hours capped at the statement of work limit."""
    warehouse = Warehouse(spark, location).as_of()
    return scenarios.sow_capped_utilization(
        *map(warehouse.read, (HOURS, ASSIGNMENTS, ROSTER)), plan
    )


def bonus_true_up(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Calculate the back pay and clawbacks that would result from merging landed time entries into the hours table."""
    landing = Landing(spark, location)
    warehouse = Warehouse(spark, location).as_of()
    validated_df = time_entries.validate_entries(
        time_tracker.parse_time_entries(landing.read(TIME_PAGES))
    )
    corrections_df = time_entries.normalize_time_entries(
        time_entries.get_latest_valid_entries(validated_df),
        landing.read(IDENTITIES),
        landing.read(PROJECT_RULES),
    )
    return scenarios.bonus_true_up(
        warehouse.pay_inputs(),
        materialize(corrections_df),
        warehouse.periods(period),
        plan,
    )


def commission_by_deal(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return the commission statement, broken down by deal for each commissioned consultant."""
    warehouse = Warehouse(spark, location).as_of()
    return payouts.commission_by_deal(
        warehouse.read(DEALS), warehouse.read(ROSTER), warehouse.periods(period), plan
    )


def plan_change_impact(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
    proposed: Plan | None = None,
) -> DataFrame:
    """Return the cost of a ``proposed`` plan and the consultants affected. Defaults to raising goals by 10%."""
    warehouse = Warehouse(spark, location).as_of()
    proposed = proposed or plan.with_goals_scaled(1.1)
    return scenarios.plan_change_impact(
        warehouse.pay_inputs(), warehouse.periods(period), plan, proposed
    )


def repeated_row_cost(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return the pay changes per consultant that would result from deduplicating the input tables."""
    warehouse = Warehouse(spark, location).as_of()
    return scenarios.repeated_row_cost(
        warehouse.pay_inputs(), warehouse.periods(period), plan
    )


def _aggregate_bookings(warehouse: Warehouse, period: Period | None) -> DataFrame:
    return measures.aggregate_by_period(
        warehouse.periods(period), measures.booking_terms(warehouse.read(DEALS))
    )


def _aggregate_consultant_totals(
    warehouse: Warehouse, period: Period | None, terms_df: DataFrame
) -> DataFrame:
    return measures.aggregate_by_consultant(
        warehouse.read(ROSTER), warehouse.periods(period), terms_df
    )
