"""What-if analysis of payouts under corrected hours, hour caps or a different plan."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from payladder.functions.exact import double, to_hours
from payladder.functions.expressions import (
    all_not_null,
    named_columns,
    with_columns,
    with_columns_no_pushdown,
)
from payladder.operators import measures
from payladder.operators.measures import (
    ASSIGNMENT_KEYS,
    CONSULTANT_PERIOD_KEYS,
    LOGGED_MS,
    SOW_MS,
)
from payladder.operators.payouts import (
    compute_all_payouts,
    with_company_payouts,
    with_personal_payouts,
)
from payladder.periods import PERIOD_KEYS, Period
from payladder.plans import DEFAULT_PLAN, Plan, rules
from payladder.relational.grouping import union_by_name, sum_by_key
from payladder.relational.joins import key_range_predicate, lookup_join
from payladder.sources.warehouse import PayoutInputs


def bonus_true_up(
    inputs: PayoutInputs,
    corrections: DataFrame,
    periods: Collection[Period],
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Compute the back pay and clawbacks that would result from upserting ``corrections`` into the hours table.

    ``corrections`` must be unique on ``report_id`` and is read several times. Only stored rows within its ID ranges
    are joined to it. Original and revised hours are aggregated together, so all other measures are computed once.
    """
    logged_ms = f"coalesce({LOGGED_MS}, 0)"
    replaced_ids = corrections.selectExpr("report_id", "true AS replaced")
    in_range = key_range_predicate(corrections, "report_id")
    candidates = inputs.timesheets.filter(in_range)
    out_of_range = inputs.timesheets.filter(f"({in_range}) IS NOT TRUE")
    stored = union_by_name(
        [lookup_join(candidates, replaced_ids, ["report_id"]), out_of_range]
    ).selectExpr(
        *ASSIGNMENT_KEYS,
        *PERIOD_KEYS,
        f"{logged_ms} AS before_ms",
        f"IF(replaced, NULL, {logged_ms}) AS after_ms",
    )
    incoming = corrections.selectExpr(
        *ASSIGNMENT_KEYS, *PERIOD_KEYS, f"{logged_ms} AS after_ms"
    )
    variants = {"": "before_ms", "revised_": "after_ms"}
    terms = measures.hour_terms(
        union_by_name([stored, incoming]), inputs.assignments, variants
    )

    revised_efficiency = rules.efficiency_award(
        plan, "revised_project_ms", "revised_logged_ms"
    )
    changes = with_columns_no_pushdown(
        compute_all_payouts(inputs, periods, plan, hour_terms=terms),
        utilization_change=f"{rules.utilization_award(plan, 'revised_project_ms')} - utilization_bonus",
        efficiency_change=f"{revised_efficiency} - efficiency_bonus",
    ).filter("utilization_change <> 0 OR efficiency_change <> 0")
    output_cols = named_columns(
        total_before=double("total_bonus"),
        total_after=double("total_bonus + utilization_change + efficiency_change"),
        utilization_change=double("utilization_change"),
        efficiency_change=double("efficiency_change"),
        adjustment=double("utilization_change + efficiency_change"),
    )
    return changes.select(
        "consultant_id", "plan_type", *PERIOD_KEYS, *output_cols
    ).distinct()


def sow_capped_utilization(
    timesheets: DataFrame,
    assignments: DataFrame,
    roster: DataFrame,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Compare the utilization bonus with and without capping hours at each assignment's statement of work (SOW).

    The cap applies to cumulative hours across periods, so excess hours are deducted in the quarter they occur.
    """
    logged_totals = (
        timesheets.filter(all_not_null(PERIOD_KEYS))
        .groupBy(*ASSIGNMENT_KEYS, *PERIOD_KEYS)
        .agg(*named_columns(logged_ms=f"sum(coalesce({LOGGED_MS}, 0))"))
    )
    caps = assignments.groupBy(*ASSIGNMENT_KEYS).agg(
        *named_columns(cap_ms=f"max({SOW_MS})")
    )
    running_totals = with_columns(
        logged_totals.join(caps, list(ASSIGNMENT_KEYS)),
        through_ms="sum(logged_ms) OVER (PARTITION BY project_id, consultant_id ORDER BY year, quarter)",
    )
    # least() ignores nulls, so an assignment without a cap is unlimited.
    capped_ms = "least(cap_ms, through_ms) - least(cap_ms, through_ms - logged_ms)"
    totals = running_totals.groupBy(*CONSULTANT_PERIOD_KEYS).agg(
        *named_columns(assigned_ms="sum(logged_ms)", capped_ms=f"sum({capped_ms})")
    )

    delivery_roster = measures.eligible_consultants(roster).filter(
        rules.if_delivery_role(plan, "true")
    )
    output_cols = named_columns(
        assigned_hours=to_hours("assigned_ms"),
        capped_hours=to_hours("capped_ms"),
        uncapped_bonus=double(rules.utilization_award(plan, "assigned_ms")),
        capped_bonus=double(rules.utilization_award(plan, "capped_ms")),
    )
    consultants = delivery_roster.select("consultant_id", "plan_type").distinct()
    return totals.join(consultants, "consultant_id").select(
        "consultant_id", "plan_type", *PERIOD_KEYS, *output_cols
    )


def plan_change_impact(
    inputs: PayoutInputs, periods: Collection[Period], plan: Plan, proposed_plan: Plan
) -> DataFrame:
    """Compare the cost of ``plan`` and ``proposed_plan`` per role and period, and count payees who gain or lose.

    Measures do not depend on the plan, so both plans are applied to the same totals in one pass. A
    role defined in only one plan earns nothing under the other.
    """
    current_payouts = compute_all_payouts(inputs, periods, plan).withColumnRenamed(
        "total_bonus", "current_bonus"
    )
    comparison = with_personal_payouts(
        with_company_payouts(current_payouts, proposed_plan), proposed_plan
    )
    bonus_delta = "coalesce(total_bonus, 0) - coalesce(current_bonus, 0)"
    agg_cols = named_columns(
        payees="count(coalesce(current_bonus, total_bonus))",
        better_off=f"count_if({bonus_delta} > 0)",
        worse_off=f"count_if({bonus_delta} < 0)",
        current_cost=double("coalesce(sum(current_bonus), 0)"),
        proposed_cost=double("coalesce(sum(total_bonus), 0)"),
        cost_change=double(f"sum({bonus_delta})"),
        largest_cut=double(f"greatest(-min({bonus_delta}), 0)"),
    )
    return (
        comparison.groupBy(*PERIOD_KEYS, "plan_type")
        .agg(*agg_cols)
        .filter("payees > 0")
    )


def repeated_row_cost(
    inputs: PayoutInputs, periods: Collection[Period], plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Compare each consultant's payout with the payout after removing exact duplicate rows from the inputs.

    Only differences are returned. They can be positive or negative: a duplicated late project can forfeit a bonus.
    """
    deduplicated_inputs = PayoutInputs(*(df.distinct() for df in inputs))
    payout_dfs = (
        compute_all_payouts(tables, periods, plan).selectExpr(
            *CONSULTANT_PERIOD_KEYS, f"total_bonus AS {name}"
        )
        for name, tables in (("paid", inputs), ("due", deduplicated_inputs))
    )
    differences = sum_by_key(CONSULTANT_PERIOD_KEYS, *payout_dfs).filter(
        "consultant_id IS NOT NULL AND paid <> due"
    )
    output_cols = named_columns(
        paid=double("paid"),
        paid_without_repeats=double("due"),
        overpaid=double("paid - due"),
    )
    return differences.select("consultant_id", *PERIOD_KEYS, *output_cols)
