"""The eight payout components and the quarterly calculation that sums them.

Each component adds its measure and payout columns to a DataFrame of totals from ``payladder.operators.measures``.
Payouts remain exact decimals until ``select_result_columns`` casts them to the results schema.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.exact import (
    to_dollars,
    double,
    to_hours,
    percent,
    safe_divide,
    compare_ratio,
)
from payladder.functions.expressions import Sql, literal, named_columns, with_columns
from payladder.operators import measures
from payladder.operators.measures import CONSULTANT_PERIOD_KEYS
from payladder.periods import PERIOD_KEYS, Period, PeriodTable, within
from payladder.plans import DEFAULT_PLAN, Plan, rules
from payladder.relational.grouping import sum_by_key
from payladder.relational.joins import lookup_join
from payladder.sources.schemas import RESULTS
from payladder.sources.warehouse import PayoutInputs

# Payout components as displayed to consultants: category -> display name -> results table column.
COMPONENTS_BY_CATEGORY = {
    "Company Performance": {
        "Company Booking Bonus": "company_booking_bonus",
        "Recurring Business Bonus": "recurring_business_bonus",
    },
    "Individual Performance": {
        "Individual Commission": "individual_commission",
        "Utilization Bonus": "utilization_bonus",
        "Efficiency Bonus": "efficiency_bonus",
        "Timeline Bonus": "timeline_bonus",
    },
    "Global Performance": {
        "Customer Satisfaction Bonus": "customer_satisfaction_bonus",
        "MBO Bonus": "mbo_bonus",
    },
}
COMPONENT_COLUMNS = [
    column
    for components in COMPONENTS_BY_CATEGORY.values()
    for column in components.values()
]
CATEGORY_AMOUNT_COLUMNS = dict(
    zip(
        COMPONENTS_BY_CATEGORY,
        ("company_amount", "individual_amount", "global_amount"),
        strict=True,
    )
)


def company_booking_bonus(company_totals: DataFrame, plan: Plan) -> DataFrame:
    award = rules.award_for_share(plan.booking, "booking_cents", "target_cents")
    return with_columns(
        measures.with_company_booking(company_totals), company_booking_bonus=award
    )


def recurring_business_bonus(company_totals: DataFrame, plan: Plan) -> DataFrame:
    meets_target = compare_ratio(
        "recurring_cents", "booking_cents", ">=", "recurring_target"
    )
    award = f"IF({meets_target}, {literal(plan.recurring_bonus)}, 0)"
    return with_columns(
        measures.with_recurring_share(company_totals), recurring_business_bonus=award
    )


def individual_commission(totals: DataFrame, plan: Plan) -> DataFrame:
    tcv = "coalesce(tcv_cents, 0)"
    totals_with_rate = with_columns(
        totals,
        individual_tcv=to_dollars(tcv),
        commission_rate=rules.commission_rate(plan, tcv),
    )
    return with_columns(
        totals_with_rate, individual_commission=rules.commission(tcv, "commission_rate")
    )


def utilization_bonus(totals: DataFrame, plan: Plan) -> DataFrame:
    return with_columns(
        totals,
        project_hours=rules.if_delivery_role(plan, to_hours("coalesce(project_ms, 0)")),
        utilization_bonus=rules.utilization_award(plan, "project_ms"),
    )


def efficiency_bonus(totals: DataFrame, plan: Plan) -> DataFrame:
    """Add the efficiency bonus. Total hours are reported as zero for consultants with no time on an assigned project."""
    return with_columns(
        totals,
        total_quarter_hours=rules.if_delivery_role(
            plan, to_hours("IF(project_ms IS NULL, 0, logged_ms)")
        ),
        project_hours_percentage=rules.if_delivery_role(
            plan, percent("project_ms", "logged_ms")
        ),
        efficiency_bonus=rules.efficiency_award(plan, "project_ms", "logged_ms"),
    )


def timeline_bonus(totals: DataFrame, plan: Plan) -> DataFrame:
    award = rules.case_by_role(
        plan,
        lambda role: rules.award_for_share(
            role.timeline, "on_time_projects", "finished_projects"
        ),
        "0",
    )
    adherence = rules.if_delivery_role(plan, f"coalesce({measures.ON_TIME_PERCENT}, 0)")
    return with_columns(
        totals, timeline_adherence_percentage=adherence, timeline_bonus=award
    )


def customer_satisfaction_bonus(totals: DataFrame, plan: Plan) -> DataFrame:
    """Add the satisfaction score and bonus. The score is company-wide; only the bonus amount depends on the role."""
    amount = rules.case_by_role(plan, lambda role: literal(role.satisfaction_bonus))
    return with_columns(
        totals,
        customer_satisfaction_score=f"coalesce({safe_divide('stars', 'rated_count')}, 0)",
        customer_satisfaction_bonus=f"IF({rules.meets_satisfaction_target(plan, 'stars', 'rated_count')}, {amount}, 0)",
    )


def mbo_bonus(totals: DataFrame, plan: Plan) -> DataFrame:
    """Add the MBO bonus. Objectives are not tracked and are assumed met. Unknown roles get a null amount, and so a null total."""
    amount = rules.case_by_role(plan, lambda role: literal(role.mbo_bonus))
    return with_columns(totals, mbo_completed="true", mbo_bonus=amount)


def with_company_payouts(
    company_totals: DataFrame, plan: Plan, targets: DataFrame | None = None
) -> DataFrame:
    """Add both company bonuses. ``targets`` is an optional calendar that overrides the plan's targets."""
    return recurring_business_bonus(
        company_booking_bonus(
            measures.with_targets(company_totals, plan, targets), plan
        ),
        plan,
    )


def with_personal_payouts(totals: DataFrame, plan: Plan) -> DataFrame:
    """Add the six consultant-level payout components and ``total_bonus``."""
    payouts = (
        totals.transform(individual_commission, plan)
        .transform(utilization_bonus, plan)
        .transform(efficiency_bonus, plan)
        .transform(timeline_bonus, plan)
        .transform(customer_satisfaction_bonus, plan)
        .transform(mbo_bonus, plan)
    )
    return with_columns(payouts, total_bonus=" + ".join(COMPONENT_COLUMNS))


def join_company_totals(
    totals: DataFrame, company_totals: DataFrame, periods: Collection[Period]
) -> DataFrame:
    """Left join the output of ``aggregate_by_period``. It is broadcast when ``periods`` is a list, whose size is already validated."""
    return totals.join(
        (
            company_totals
            if isinstance(periods, PeriodTable)
            else F.broadcast(company_totals)
        ),
        list(PERIOD_KEYS),
        "left",
    )


def compute_all_payouts(
    inputs: PayoutInputs,
    periods: Collection[Period],
    plan: Plan,
    *,
    targets: DataFrame | None = None,
    hour_terms: DataFrame | None = None,
) -> DataFrame:
    """Compute all totals, measures and exact payouts per eligible roster row and period."""
    if hour_terms is None:
        hour_terms = measures.hour_terms(inputs.timesheets, inputs.assignments)
    consultant_terms = (
        measures.tcv_terms(inputs.deals),
        hour_terms,
        measures.timeline_terms(inputs.assignments),
    )
    consultant_totals = measures.aggregate_by_consultant(
        inputs.roster, periods, *consultant_terms
    )
    company_totals = measures.aggregate_by_period(
        periods,
        measures.booking_terms(inputs.deals),
        measures.satisfaction_terms(inputs.surveys),
    )
    return with_personal_payouts(
        join_company_totals(
            consultant_totals,
            with_company_payouts(company_totals, plan, targets),
            periods,
        ),
        plan,
    )


def quarterly_bonuses(
    inputs: PayoutInputs,
    periods: Collection[Period],
    plan: Plan = DEFAULT_PLAN,
    *,
    targets: DataFrame | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build one results table row per eligible roster row and period, processing all periods in a single pass."""
    payouts = compute_all_payouts(inputs, periods, plan, targets=targets)
    timestamped_payouts = with_columns(
        payouts,
        calculation_date=literal(run_time) if run_time else "current_timestamp()",
    )
    return select_result_columns(timestamped_payouts, *RESULTS.schema.names)


def commission_by_deal(
    deals: DataFrame,
    roster: DataFrame,
    periods: Collection[Period],
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return one line item per commissioned consultant, period and deal. Line items sum to the consultant's commission.

    Duplicate roster rows are each paid, so every line item's commission is multiplied by ``roster_listings``.
    """
    deal_credits = deals.selectExpr(
        *CONSULTANT_PERIOD_KEYS, "deal_id", f"{measures.AMOUNT_CENTS} AS credit_cents"
    )
    earns_commission = rules.case_by_role(
        plan, lambda role: literal(bool(role.commission))
    )
    commissioned_consultants = measures.eligible_consultants(roster).filter(
        earns_commission
    )
    roster_counts = commissioned_consultants.groupBy("consultant_id", "plan_type").agg(
        *named_columns(roster_listings="count(*)")
    )
    totals = within(
        sum_by_key(CONSULTANT_PERIOD_KEYS, measures.tcv_terms(deals)), periods
    ).join(roster_counts, "consultant_id")
    rates = with_columns(
        totals, rate=rules.commission_rate(plan, "coalesce(tcv_cents, 0)")
    )
    line_items = lookup_join(
        within(sum_by_key([*CONSULTANT_PERIOD_KEYS, "deal_id"], deal_credits), periods),
        rates,
        CONSULTANT_PERIOD_KEYS,
        "inner",
    )
    credit = "coalesce(credit_cents, 0)"
    output_columns = named_columns(
        credited_amount=to_dollars(credit),
        commission_rate=double("rate"),
        roster_listings="roster_listings",
        commission=double(rules.commission(f"{credit} * roster_listings", "rate")),
    )
    return line_items.select(
        "consultant_id", "plan_type", *PERIOD_KEYS, "deal_id", *output_columns
    )


def select_result_columns(payouts: DataFrame, *columns: Sql) -> DataFrame:
    """Select columns or expressions, casting those in the results schema to their declared types."""
    casts = {
        field.name: f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in RESULTS.schema
    }
    return payouts.selectExpr(
        *(f"{casts[name]} AS {name}" if name in casts else name for name in columns)
    )
