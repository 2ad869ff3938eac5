"""Tier progress and improvement recommendations based on each consultant's main ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.exact import double, from_units, to_units
from payladder.functions.expressions import (
    Sql,
    case_when,
    literal,
    named_columns,
    with_columns,
)
from payladder.periods import PERIOD_KEYS
from payladder.plans import DEFAULT_PLAN, Plan, Role
from payladder.plans.rules import case_by_role, get_main_measure, is_tier_reached


def with_standing(results: DataFrame, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Add each result's tier progress on its role's main ladder and a recommendation; all null for unknown roles.

    Only results strictly below the top threshold get a recommendation. A result exactly on an exclusive top
    threshold gets neither the top tier nor a recommendation, but has a gap of 0 and ``must_exceed`` set.
    """
    with_measures = with_columns(
        results,
        current_value=case_by_role(plan, lambda role: get_main_measure(role).column),
        goal_value=double(
            case_by_role(plan, lambda role: literal(role.main_ladder[-1].threshold))
        ),
        _units=case_by_role(plan, lambda role: to_units(*get_main_measure(role))),
    )
    return with_columns(
        with_measures,
        _step=case_by_role(plan, _next_tier),
        gap_to_top=case_by_role(
            plan, lambda role: f"greatest({_gap_to_tier(role, -1)}, 0)"
        ),
        recommendation=f"IF(current_value < goal_value, {case_by_role(plan, lambda role: literal(role.advice))}, NULL)",
    ).selectExpr("* EXCEPT (_units, _step)", "_step.*")


def improvement_recommendations(
    results: DataFrame, plan: Plan = DEFAULT_PLAN, plan_type: str | None = None
) -> DataFrame:
    """Return a recommendation for each result below its role's top goal. ``plan_type`` overrides the stored role."""
    if plan_type is not None:
        results = with_columns(results, plan_type=literal(plan_type))
    recommendations = with_standing(results, plan).filter("recommendation IS NOT NULL")
    return recommendations.select(
        "consultant_id",
        "plan_type",
        *PERIOD_KEYS,
        "current_value",
        "goal_value",
        "recommendation",
    )


def next_tier_gap(results: DataFrame, plan: Plan = DEFAULT_PLAN) -> DataFrame:
    """Return the gap to the next tier, if any, and to the top tier for each result with a known role."""
    gap_columns = (
        "current_value",
        "tier",
        "next_threshold",
        "gap_to_next",
        "must_exceed",
        "gap_to_top",
    )
    standings = with_standing(results, plan).filter("goal_value IS NOT NULL")
    return standings.select("consultant_id", "plan_type", *PERIOD_KEYS, *gap_columns)


def tier_bunching(
    results: DataFrame, plan: Plan = DEFAULT_PLAN, margin_percent: int = 5
) -> DataFrame:
    """Count consultants who narrowly reached or missed each main ladder threshold, per role and period.

    The two counts should be roughly equal. Bunching just above a threshold suggests that deals or hours are
    being shifted to reach it; many near misses show where recommendations would help most.
    """

    def build_threshold_checks(role: Role) -> Sql:
        column, unit_scale = get_main_measure(role)
        units = to_units(column, unit_scale)
        tier_structs = []
        for tier in role.main_ladder:
            threshold_units = tier.threshold * unit_scale
            is_within_margin = f"abs({units} - {literal(threshold_units)}) <= {literal(abs(threshold_units) * margin_percent / 100)}"
            is_reached = f"IF({is_within_margin}, {is_tier_reached(tier, units, unit_scale)}, NULL)"
            tier_structs.append(
                f"struct({double(literal(tier.threshold))} AS threshold, {is_reached} AS reached)"
            )
        return f"array({', '.join(tier_structs)})"

    group_keys = (*PERIOD_KEYS, "plan_type", "threshold")
    threshold_checks = results.selectExpr(
        *PERIOD_KEYS,
        "plan_type",
        "consultant_id",
        f"inline({case_by_role(plan, build_threshold_checks)})",
    )
    near_threshold = threshold_checks.filter(
        "consultant_id IS NOT NULL AND reached IS NOT NULL"
    ).distinct()
    return near_threshold.groupBy(*group_keys).agg(
        *named_columns(
            just_reached="count_if(reached)", just_missed="count_if(NOT reached)"
        )
    )


def _next_tier(role: Role) -> Sql:
    """Build a struct expression with the number of tiers reached and the details of the lowest unreached tier."""

    def build_tier_struct(
        tiers_reached: int,
        threshold: Sql = "NULL",
        award: Sql = "NULL",
        gap: Sql = "NULL",
        must_exceed: Sql = "NULL",
    ) -> Sql:
        return f"""struct(
            {tiers_reached}L AS tier, {double(threshold)} AS next_threshold, {double(award)} AS next_award,
            {double(gap)} AS gap_to_next, CAST({must_exceed} AS BOOLEAN) AS must_exceed
        )"""

    branches = [
        (
            f"NOT {is_tier_reached(tier, '_units', get_main_measure(role).per_whole)}",
            build_tier_struct(
                index,
                literal(tier.threshold),
                literal(tier.award),
                _gap_to_tier(role, index),
                literal(not tier.inclusive),
            ),
        )
        for index, tier in enumerate(role.main_ladder)
    ]
    return case_when(branches, build_tier_struct(len(role.main_ladder)))


def _gap_to_tier(role: Role, tier_index: int) -> Sql:
    unit_scale = get_main_measure(role).per_whole
    return from_units(
        f"{literal(role.main_ladder[tier_index].threshold * unit_scale)} - _units",
        unit_scale,
    )
