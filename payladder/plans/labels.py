"""Report labels for plan tiers, generated from the plan so that they stay in sync with it."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from itertools import pairwise

from payladder.functions.exact import CENTS_PER_DOLLAR, MS_PER_HOUR, compare_ratio
from payladder.functions.expressions import Sql, case_when, literal
from payladder.plans import rules
from payladder.plans.model import Ladder, Plan, Role


def booking_level(plan: Plan, booking_cents: Sql, target_cents: Sql) -> Sql:
    """For example 'Level 3: $500 (100-125%)'."""
    lower_bounds = [_format_plain(tier.threshold * 100) for tier in plan.booking]
    tier_ranges = [f"{low}-{high}%" for low, high in pairwise(lower_bounds)] + [
        f"{lower_bounds[-1]}%+"
    ]
    branches = [
        (
            rules.is_share_tier_reached(tier, booking_cents, target_cents),
            literal(f"Level {level}: ${_format_plain(tier.award)} ({tier_range})"),
        )
        for level, (tier, tier_range) in enumerate(
            zip(plan.booking, tier_ranges, strict=True), start=1
        )
    ]
    return case_when(
        reversed(branches), literal(f"Level 0: $0 (Under {lower_bounds[0]}%)")
    )


def recurring_status(plan: Plan, recurring_cents: Sql, booking_cents: Sql) -> Sql:
    target_pct = _format_plain(plan.recurring_target * 100)
    earned_label = literal(
        f"Recurring Bonus: ${_format_plain(plan.recurring_bonus)} ({target_pct}%+ recurring)"
    )
    missed_label = literal(f"No Recurring Bonus (Under {target_pct}% recurring)")
    return case_when(
        [
            (
                compare_ratio(
                    recurring_cents, booking_cents, ">=", literal(plan.recurring_target)
                ),
                earned_label,
            )
        ],
        missed_label,
    )


def main_bonus_tier(plan: Plan, tcv_cents: Sql, logged_ms: Sql) -> Sql:
    """Build the main bonus label, e.g. 'TCV 500K-1M: 9041 commission' or 'Hours 175-225: $300'; null for unknown roles."""

    def build_role_label(role: Role) -> Sql:
        if role.commission:
            return _commission_tier_label(role.commission, tcv_cents)
        return _hours_tier_label(role.utilization, logged_ms)

    return rules.case_by_role(plan, build_role_label)


def _commission_tier_label(tiers: Ladder, tcv_cents: Sql) -> Sql:
    branches = []
    for tier, tier_range in zip(
        tiers, _format_tier_ranges(tiers, _format_abbreviated), strict=True
    ):
        amount = (
            f"CAST(round({rules.commission(tcv_cents, literal(tier.award))}) AS STRING)"
        )
        label = f"concat({literal(f'TCV {tier_range}: ')}, {amount}, ' commission')"
        branches.append(
            (rules.is_tier_reached(tier, tcv_cents, CENTS_PER_DOLLAR), label)
        )
    return case_when(
        reversed(branches),
        literal(f"TCV < {_format_abbreviated(tiers[0].threshold)}: No commission"),
    )


def _hours_tier_label(tiers: Ladder, logged_ms: Sql) -> Sql:
    branches = [
        (
            rules.is_tier_reached(tier, logged_ms, MS_PER_HOUR),
            literal(f"Hours {tier_range}: ${_format_plain(tier.award)}"),
        )
        for tier, tier_range in zip(
            tiers, _format_tier_ranges(tiers, _format_plain), strict=True
        )
    ]
    return case_when(
        reversed(branches), literal(f"Hours < {_format_plain(tiers[0].threshold)}: $0")
    )


def _format_tier_ranges(
    tiers: Ladder, formatter: Callable[[Decimal], str]
) -> list[str]:
    top_tier = tiers[-1]
    bounded_ranges = [
        f"{formatter(lower.threshold)}-{formatter(upper.threshold)}"
        for lower, upper in pairwise(tiers)
    ]
    return [
        *bounded_ranges,
        (">=" if top_tier.inclusive else "> ") + formatter(top_tier.threshold),
    ]


def _format_plain(number: Decimal) -> str:
    return format(number.normalize(), "f")


def _format_abbreviated(number: Decimal) -> str:
    for divisor, suffix in ((1_000_000, "M"), (1_000, "K")):
        if number >= divisor:
            return _format_plain(number / divisor) + suffix
    return _format_plain(number)
