"""Validation reports reviewed before a payout.

Each report covers all periods in its inputs, ordered by period; filter the inputs to report on a single period.
Inputs are not cleaned, so duplicate rows are counted and null keys form their own groups.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.exact import (
    MS_PER_HOUR,
    to_dollars,
    from_units,
    to_hours,
    least_or_null,
    rounded_divide,
    percent,
    format_decimal,
    to_wide_decimal,
)
from payladder.functions.expressions import literal, named_columns, with_columns
from payladder.operators import measures
from payladder.operators.measures import (
    AMOUNT_CENTS,
    ASSIGNMENT_KEYS,
    CONSULTANT_PERIOD_KEYS,
    LOGGED_MS,
    SOW_MS,
)
from payladder.periods import PERIOD_KEYS, Period
from payladder.plans import DEFAULT_PLAN, Plan, labels
from payladder.plans.rules import if_delivery_role
from payladder.relational.grouping import sort_rows, union_by_name
from payladder.relational.joins import lookup_join
from payladder.relational.lists import ordered_string_agg

_CONSULTANT_COLUMNS = ("consultant_id", "consultant_name", "plan_type")

# Rows are grouped by these keys, so ties are rare. Sorting without a tie-breaker allows pushdown of a caller's filters.
_ASSIGNMENT_GROUP_KEYS = (
    *PERIOD_KEYS,
    "consultant_id",
    "project_id",
    "project_name",
    "assigned_sow_hours",
)


def consultant_roster(roster: DataFrame) -> DataFrame:
    """Return all consultants, regardless of eligibility, sorted by plan type and name."""
    return sort_rows(roster, "plan_type", "consultant_name")


def satisfaction_responses(surveys: DataFrame) -> DataFrame:
    """Return all survey responses, highest rating first."""
    return sort_rows(
        surveys, *PERIOD_KEYS, F.desc("satisfaction_stars"), "satisfaction_id"
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = [
        df.agg(*named_columns(table_name=literal(name), total_rows="count(*)"))
        for name, df in tables.items()
    ]
    return union_by_name(counts).orderBy("table_name")


def tcv_by_consultant(deals: DataFrame) -> DataFrame:
    """Return the deal count and total contract value (TCV) per consultant, rostered or not, highest TCV first."""
    totals = _aggregate_deal_totals(deals).selectExpr(
        *CONSULTANT_PERIOD_KEYS,
        "deals_participated",
        f"{to_dollars('tcv_cents')} AS tcv_total",
    )
    return sort_rows(totals, *PERIOD_KEYS, F.desc("tcv_total"))


def tcv_detail(deals: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each rostered consultant's totals and their deals concatenated into one string, largest deal first."""
    # Join before aggregating to drop the deals of unrostered consultants and avoid joining the concatenated strings.
    # A consultant with two roster rows has every deal listed twice.
    joined = lookup_join(deals, _count_roster_rows(roster), ["consultant_id"], "inner")
    separator = "; "
    deal_label = f"concat(deal_name, ' ($', {format_decimal('amount_cents', 2)}, ') - ', participation_type)"
    repeated_label = f"array_join(array_repeat({deal_label}, CAST(listings AS INT)), {literal(separator)})"
    items = with_columns(
        with_columns(joined, amount_cents=AMOUNT_CENTS),
        recurring_cents="IF(is_recurring_business, amount_cents, 0)",
        item=f"CASE WHEN listings = 1 THEN {deal_label} WHEN {deal_label} IS NOT NULL THEN {repeated_label} END",
    )
    aggregated = ordered_string_agg(
        items,
        (*PERIOD_KEYS, *_CONSULTANT_COLUMNS, "listings"),
        {
            "amount_cents": "DESC",
            "deal_id": "ASC",
            "participation_type": "ASC",
            "deal_name": "ASC",
        },
        separator,
        sums=("amount_cents", "recurring_cents"),
        distinct=("deal_id",),
        item_bytes="octet_length(deal_name) * listings",
    )
    output_cols = named_columns(
        deals_participated="distinct_deal_id",
        tcv_individual=to_dollars("amount_cents * listings"),
        recurring_tcv=to_dollars("recurring_cents * listings"),
        deals_detail="items",
    )
    return sort_rows(
        aggregated.select(*PERIOD_KEYS, *_CONSULTANT_COLUMNS, *output_cols),
        *PERIOD_KEYS,
        F.desc("tcv_individual"),
    )


def deal_participants(deals: DataFrame) -> DataFrame:
    """List each deal's participants and their roles, most participants first. Collaborators sort before the owner."""
    prefix = "CASE participation_type WHEN 'Owner' THEN 'OWNER: ' WHEN 'Collaborator' THEN 'COLLAB: ' ELSE 'OTHER: ' END"
    items = with_columns(
        deals,
        amount_cents=AMOUNT_CENTS,
        item=f"concat({prefix}, consultant_id)",
        participant_count="1",
    )
    deal_keys = (*PERIOD_KEYS, "deal_id", "deal_name")
    sort_order = {"participation_type": "ASC", "consultant_id": "ASC"}
    aggregated = ordered_string_agg(
        items,
        (*deal_keys, "amount_cents"),
        sort_order,
        ", ",
        sums=("participant_count",),
    )
    output_cols = named_columns(
        deal_value=f"concat('$', {format_decimal('amount_cents', 2)})",
        participants="items",
    )
    ordered = sort_rows(
        aggregated, *PERIOD_KEYS, F.desc("participant_count"), F.desc("amount_cents")
    )
    return ordered.select(*deal_keys, *output_cols, "participant_count")


def booking_double_count_audit(
    deals: DataFrame, periods: Collection[Period]
) -> DataFrame:
    """Report how much collaborator rows inflate bookings.

    The booking total sums distinct amounts, so different deals of equal value count once. It is only a
    cross-check and is not used to calculate payouts.
    """
    deal_amounts = with_columns(deals, amount_cents=AMOUNT_CENTS)
    period_stats = deal_amounts.groupBy(*PERIOD_KEYS).agg(
        *named_columns(
            ids="count(DISTINCT deal_id)",
            row_count="count(*)",
            all_cents="sum(amount_cents)",
        )
    )
    output_cols = named_columns(
        unique_deals="coalesce(ids, 0)",
        total_rows_with_collaborators="coalesce(row_count, 0)",
        company_booking_total=to_dollars("amount_cents"),
        tcv_total_all_consultants=to_dollars("all_cents"),
    )
    totals = measures.aggregate_by_period(
        periods,
        period_stats,
        deal_amounts.select(*PERIOD_KEYS, "amount_cents").distinct(),
    )
    return totals.select(*PERIOD_KEYS, *output_cols).orderBy(*PERIOD_KEYS)


def company_booking_summary(
    deals: DataFrame, periods: Collection[Period], plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Summarize bookings against target, with tier labels. Unlike the payout, the deduplication key includes name and close date."""
    terms = measures.booking_terms(deals, also_by=("deal_name", "close_date"))
    company_totals = measures.with_targets(
        measures.aggregate_by_period(periods, terms), plan
    )
    output_cols = named_columns(
        total_unique_deals="coalesce(unique_deals, 0)",
        company_booking_total=to_dollars("booking_cents"),
        recurring_booking=to_dollars("recurring_cents"),
        recurring_percentage=percent("recurring_cents", "booking_cents"),
        company_target=to_dollars("target_cents"),
        target_achievement_pct=percent("booking_cents", "target_cents"),
        company_bonus_tier=labels.booking_level(plan, "booking_cents", "target_cents"),
        recurring_bonus_status=labels.recurring_status(
            plan, "recurring_cents", "booking_cents"
        ),
    )
    return company_totals.select(*PERIOD_KEYS, *output_cols).orderBy(*PERIOD_KEYS)


def hours_coverage(timesheets: DataFrame, roster: DataFrame) -> DataFrame:
    """Return total hours and the week range per rostered consultant, most hours first. ``weeks_reported`` is a row count."""
    totals = timesheets.groupBy(*CONSULTANT_PERIOD_KEYS).agg(
        *named_columns(
            row_count="count(*)",
            timed_rows=f"count({LOGGED_MS})",
            logged_ms=f"sum({LOGGED_MS})",
            first_week="min(week_start_date)",
            last_week="max(week_end_date)",
        )
    )
    mean_tenths = rounded_divide(
        "logged_ms", f"{to_wide_decimal('timed_rows')} * {MS_PER_HOUR}", scale=10
    )
    output_cols = named_columns(
        weeks_reported="row_count * listings",
        total_hours=to_hours("logged_ms * listings"),
        avg_hours_per_week=from_units(mean_tenths, 10),
    )
    joined = lookup_join(_count_roster_rows(roster), totals, ["consultant_id"], "inner")
    report = joined.select(
        *PERIOD_KEYS, *_CONSULTANT_COLUMNS, *output_cols, "first_week", "last_week"
    )
    return sort_rows(report, *PERIOD_KEYS, F.desc("total_hours"))


def hours_by_consultant(timesheets: DataFrame, roster: DataFrame) -> DataFrame:
    return hours_coverage(timesheets, roster).drop("first_week", "last_week")


def hours_per_assignment(timesheets: DataFrame) -> DataFrame:
    """Sum hours per project and consultant. The next two reports accept the result in place of ``timesheets``."""
    return timesheets.groupBy(*ASSIGNMENT_KEYS).agg(
        *named_columns(logged_hours=to_hours(f"sum({LOGGED_MS})"))
    )


def project_effective_hours(assignments: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Return each assignment's hours across all periods, both as logged and capped at its statement of work (SOW)."""
    logged_ms = "logged_ms * assignment_rows"
    output_cols = named_columns(
        hours_logged=to_hours(logged_ms),
        effective_hours=to_hours(least_or_null(logged_ms, SOW_MS)),
    )
    report = _aggregate_assignment_hours(assignments, timesheets).select(
        *PERIOD_KEYS,
        *ASSIGNMENT_KEYS,
        "project_name",
        "assigned_sow_hours",
        *output_cols,
    )
    return report.orderBy(*_ASSIGNMENT_GROUP_KEYS)


def sow_compliance(
    assignments: DataFrame, roster: DataFrame, timesheets: DataFrame
) -> DataFrame:
    """Report whether each rostered consultant's assignments exceed their SOW hours, and by how much."""
    roster_counts = roster.groupBy("consultant_id", "consultant_name").agg(
        *named_columns(listings="count(*)")
    )
    joined = with_columns(
        lookup_join(
            _aggregate_assignment_hours(assignments, timesheets),
            roster_counts,
            ["consultant_id"],
            "inner",
        ),
        logged_ms="coalesce(logged_ms, 0) * assignment_rows * listings",
        sow_ms=SOW_MS,
    )
    excess_hours = format_decimal(
        rounded_divide("logged_ms - sow_ms", str(MS_PER_HOUR), scale=10**6), 6
    )
    output_cols = named_columns(
        hours_logged=to_hours("logged_ms"),
        effective_hours=to_hours(least_or_null("logged_ms", "sow_ms")),
        sow_status=f"IF(logged_ms > sow_ms, concat('OVER SOW by ', {excess_hours}, ' hours'), 'Within SOW limits')",
    )
    report = joined.select(
        *PERIOD_KEYS,
        *ASSIGNMENT_KEYS,
        "consultant_name",
        "project_name",
        "assigned_sow_hours",
        *output_cols,
    )
    return report.orderBy(*_ASSIGNMENT_GROUP_KEYS)


def executive_summary(
    roster: DataFrame,
    deals: DataFrame,
    timesheets: DataFrame,
    periods: Collection[Period],
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return each eligible consultant's expected main bonus tier. Uses all logged hours, whereas payouts use project hours."""
    totals = measures.aggregate_by_consultant(
        roster,
        periods,
        _aggregate_deal_totals(deals),
        timesheets.selectExpr(*CONSULTANT_PERIOD_KEYS, f"{LOGGED_MS} AS logged_ms"),
    )
    tcv_cents = "coalesce(tcv_cents, 0)"
    logged_ms = "coalesce(logged_ms, 0)"
    output_cols = named_columns(
        tcv=to_dollars(tcv_cents),
        deals_count="coalesce(deals_participated, 0)",
        hours_logged=if_delivery_role(plan, to_hours(logged_ms)),
        expected_primary_bonus=labels.main_bonus_tier(plan, tcv_cents, logged_ms),
    )
    summary = totals.select(*PERIOD_KEYS, *_CONSULTANT_COLUMNS, *output_cols)
    return sort_rows(
        summary, *PERIOD_KEYS, "plan_type", F.desc("tcv"), F.desc("hours_logged")
    )


def payout_statement(payouts: DataFrame) -> DataFrame:
    """Build the payroll statement in whole dollars. The total is rounded once, not summed from rounded components."""
    output_cols = named_columns(
        company_bonus="round(company_booking_bonus)",
        recurring_bonus="round(recurring_business_bonus)",
        tcv_commission="round(individual_commission)",
        project_hrs="round(project_hours)",
        efficiency_pct="round(project_hours_percentage, 1)",
        utilization_bonus="round(utilization_bonus)",
        efficiency_bonus="round(efficiency_bonus)",
        timeline_bonus="round(timeline_bonus)",
        satisfaction_bonus="round(customer_satisfaction_bonus)",
        mbo_bonus="round(mbo_bonus)",
        total_bonus="round(total_bonus)",
    )
    ordered = sort_rows(payouts, *PERIOD_KEYS, "plan_type", F.desc("total_bonus"))
    return ordered.select(*PERIOD_KEYS, "consultant_name", "plan_type", *output_cols)


def _count_roster_rows(roster: DataFrame) -> DataFrame:
    """Collapse duplicate roster rows into a count. Multiplying totals by this count avoids join fan-out."""
    return roster.groupBy(*_CONSULTANT_COLUMNS).agg(*named_columns(listings="count(*)"))


def _aggregate_deal_totals(deals: DataFrame) -> DataFrame:
    agg_cols = named_columns(
        deals_participated="count(DISTINCT deal_id)", tcv_cents=f"sum({AMOUNT_CENTS})"
    )
    return deals.groupBy(*CONSULTANT_PERIOD_KEYS).agg(*agg_cols)


def _aggregate_assignment_hours(
    assignments: DataFrame, timesheets: DataFrame
) -> DataFrame:
    grouped = assignments.groupBy(
        *PERIOD_KEYS, *ASSIGNMENT_KEYS, "project_name", "assigned_sow_hours"
    )
    logged_totals = timesheets.groupBy(*ASSIGNMENT_KEYS).agg(
        *named_columns(logged_ms=f"sum({LOGGED_MS})")
    )
    return grouped.agg(*named_columns(assignment_rows="count(*)")).join(
        logged_totals, list(ASSIGNMENT_KEYS), "left"
    )
