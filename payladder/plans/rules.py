"""Compile a plan's ladders and roles into SQL expressions over a ``plan_type`` column."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from payladder.functions.exact import (
    CENTS_PER_DOLLAR,
    MS_PER_HOUR,
    compare_ratio,
    to_wide_decimal,
)
from payladder.functions.expressions import Sql, case_when, literal
from payladder.plans.model import Ladder, Plan, Role, Tier


class Measure(NamedTuple):
    """A results table column and its scale factor to integer units (cents per dollar or milliseconds per hour)."""

    column: str
    per_whole: int


def get_main_measure(role: Role) -> Measure:
    """Return the measure that the role's main ladder is evaluated against."""
    return (
        Measure("individual_tcv", CENTS_PER_DOLLAR)
        if role.commission
        else Measure("project_hours", MS_PER_HOUR)
    )


def case_by_role(
    plan: Plan, expr_fn: Callable[[Role], Sql], default: Sql = "NULL"
) -> Sql:
    """Build a CASE expression on the row's role. Matching is case-sensitive, so 'sales' does not match 'Sales'."""
    role_exprs = {literal(role.name): expr_fn(role) for role in plan.roles}
    return case_when(
        (
            (f"plan_type = {name}", expr)
            for name, expr in role_exprs.items()
            if expr != default
        ),
        default,
    )


def if_delivery_role(plan: Plan, value: Sql) -> Sql:
    """Build an expression that is ``value`` for roles measured on project work and null otherwise."""
    role_names = (
        ", ".join(literal(role.name) for role in plan.roles if role.delivers) or "NULL"
    )
    return f"IF(plan_type IN ({role_names}), {value}, NULL)"


def is_tier_reached(tier: Tier, amount: Sql, scale_factor: int) -> Sql:
    return f"{amount} {tier.comparison} {literal(tier.threshold * scale_factor)}"


def award_for_amount(ladder: Ladder, amount: Sql, scale_factor: int) -> Sql:
    return case_when(
        (
            (is_tier_reached(tier, amount, scale_factor), literal(tier.award))
            for tier in reversed(ladder)
        ),
        "0",
    )


def is_share_tier_reached(tier: Tier, numerator: Sql, denominator: Sql) -> Sql:
    """Compare the unrounded ratio with the threshold: 79.996% displays as 80.0 but does not reach an 80% tier."""
    return compare_ratio(
        numerator, denominator, tier.comparison, literal(tier.threshold)
    )


def award_for_share(ladder: Ladder, numerator: Sql, denominator: Sql) -> Sql:
    return case_when(
        (
            (is_share_tier_reached(tier, numerator, denominator), literal(tier.award))
            for tier in reversed(ladder)
        ),
        "0",
    )


def commission_rate(plan: Plan, tcv_cents: Sql) -> Sql:
    return case_by_role(
        plan,
        lambda role: award_for_amount(role.commission, tcv_cents, CENTS_PER_DOLLAR),
        "0",
    )


def commission(tcv_cents: Sql, rate: Sql) -> Sql:
    """Compute the commission in exact decimal dollars. The rate applies to the full contract value, not marginally."""
    return f"({to_wide_decimal(tcv_cents)} * CAST({rate} AS DECIMAL(8, 4)) * 0.01)"


def utilization_award(plan: Plan, project_ms: Sql) -> Sql:
    worked_ms = f"coalesce({project_ms}, 0)"
    return case_by_role(
        plan,
        lambda role: award_for_amount(role.utilization, worked_ms, MS_PER_HOUR),
        "0",
    )


def efficiency_award(plan: Plan, project_ms: Sql, total_ms: Sql) -> Sql:
    return case_by_role(
        plan, lambda role: award_for_share(role.efficiency, project_ms, total_ms), "0"
    )


def meets_satisfaction_target(plan: Plan, total_stars: Sql, rating_count: Sql) -> Sql:
    """Check whether the mean rating (``total_stars / rating_count``) qualifies for the satisfaction bonus."""
    return f"coalesce({compare_ratio(total_stars, rating_count, '>', literal(plan.stars_to_exceed))}, false)"
