"""Validated, JSON-serializable data model for compensation plans."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from decimal import Decimal
from itertools import pairwise

Number = int | float | Decimal

_BASIS_POINT = Decimal("0.0001")


@dataclass(frozen=True)
class Tier:
    """A threshold and its award. The threshold is compared with ``>=`` if ``inclusive``, otherwise with ``>``."""

    threshold: Number
    award: Number
    inclusive: bool = True

    def __post_init__(self) -> None:
        _coerce_to_decimal(self, "threshold", "award")

    @property
    def comparison(self) -> str:
        return ">=" if self.inclusive else ">"


# Tiers in ascending threshold order. The highest tier reached sets the award; below the first tier it is zero.
Ladder = tuple[Tier, ...]


@dataclass(frozen=True)
class Role:
    """Bonus rules for one ``plan_type``, paid in addition to the company-wide bonuses.

    ``commission`` maps contract value to a rate applied to the full value. The other ladders award flat
    amounts: ``utilization`` by hours on assigned projects, ``efficiency`` by the ratio of those hours
    to total hours, and ``timeline`` by the fraction of completed projects that finished on time.
    ``advice`` is shown to consultants below the top tier of the role's main ladder.
    """

    name: str
    satisfaction_bonus: Number
    mbo_bonus: Number
    advice: str
    commission: Ladder = ()
    utilization: Ladder = ()
    efficiency: Ladder = ()
    timeline: Ladder = ()

    def __post_init__(self) -> None:
        _coerce_to_decimal(self, "satisfaction_bonus", "mbo_bonus")
        _validate_ladders(self, "commission", "utilization", "efficiency", "timeline")
        if not self.main_ladder:
            raise ValueError(
                f"Role {self.name!r} needs a commission or a utilization ladder"
            )
        if any(tier.award % _BASIS_POINT for tier in self.commission):
            raise ValueError(
                f"Commission rates of role {self.name!r} must be whole basis points"
            )

    @property
    def main_ladder(self) -> Ladder:
        return self.commission or self.utilization

    @property
    def delivers(self) -> bool:
        """Whether the role is measured on project work. Other roles have no hours or timeline metrics."""
        return bool(self.utilization or self.efficiency or self.timeline)


@dataclass(frozen=True)
class Plan:
    """Company-wide and per-role bonus rules. ``booking`` and ``recurring_target`` use fractions, not percentages."""

    booking_target: Number
    booking: Ladder
    recurring_target: Number
    recurring_bonus: Number
    stars_to_exceed: Number
    roles: tuple[Role, ...]

    def __post_init__(self) -> None:
        _coerce_to_decimal(
            self,
            "booking_target",
            "recurring_target",
            "recurring_bonus",
            "stars_to_exceed",
        )
        _validate_ladders(self, "booking")
        if not self.booking:
            raise ValueError("A plan needs a booking ladder")
        if not self.roles or len({role.name for role in self.roles}) < len(self.roles):
            raise ValueError("A plan needs roles with distinct names")

    def with_goals_scaled(self, factor: Number) -> Plan:
        """Return a copy with the booking target and the commission and utilization thresholds scaled by ``factor``."""
        factor = Decimal(str(factor))

        def scale_thresholds(ladder: Ladder) -> Ladder:
            return tuple(
                replace(tier, threshold=tier.threshold * factor) for tier in ladder
            )

        roles = tuple(
            replace(
                role,
                commission=scale_thresholds(role.commission),
                utilization=scale_thresholds(role.utilization),
            )
            for role in self.roles
        )
        return replace(self, booking_target=self.booking_target * factor, roles=roles)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=float, ensure_ascii=False, indent=2)

    @classmethod
    def from_json(cls, text: str) -> Plan:
        def decode_object(fields: dict) -> Plan | Role | Tier:
            model_cls = cls if "roles" in fields else Role if "name" in fields else Tier
            return model_cls(
                **{
                    key: tuple(value) if isinstance(value, list) else value
                    for key, value in fields.items()
                }
            )

        try:
            plan = json.loads(text, parse_float=Decimal, object_hook=decode_object)
        except (TypeError, ArithmeticError) as error:
            raise ValueError(f"Not a plan: {error}") from error
        if not isinstance(plan, cls):
            raise ValueError("Not a plan: it lists no roles")
        return plan


def _coerce_to_decimal(instance: object, *field_names: str) -> None:
    for name in field_names:
        object.__setattr__(instance, name, Decimal(str(getattr(instance, name))))


def _validate_ladders(instance: object, *field_names: str) -> None:
    for name in field_names:
        if any(
            lower.threshold >= upper.threshold
            for lower, upper in pairwise(getattr(instance, name))
        ):
            raise ValueError(f"The thresholds of the {name} ladder must ascend")


# Default company targets, tier thresholds, bonus amounts (in dollars) and per-role advice.
DEFAULT_PLAN = Plan(
    booking_target=600_000,
    booking=(
        Tier(0.50, 250),
        Tier(0.75, 375),
        Tier(1.00, 500),
        Tier(1.25, 625),
        Tier(1.50, 750),
    ),
    recurring_target=0.20,
    recurring_bonus=250,
    stars_to_exceed=4.5,
    roles=(
        Role(
            "Sales",
            commission=(
                Tier(50_000, 0.01),
                Tier(500_000, 0.015),
                Tier(1_000_000, 0.02),
            ),
            satisfaction_bonus=500,
            mbo_bonus=500,
            advice="Enfócate en cerrar deals de mayor valor para alcanzar $1M TCV.",
        ),
        Role(
            "Hybrid",
            utilization=(
                Tier(100, 150),
                Tier(175, 300),
                Tier(225, 400, inclusive=False),
            ),
            efficiency=(Tier(0.80, 150),),
            timeline=(Tier(0.40, 150),),
            satisfaction_bonus=250,
            mbo_bonus=250,
            advice="Incrementa horas de proyecto para obtener utilization bonus.",
        ),
        Role(
            "Delivery",
            utilization=(
                Tier(200, 250),
                Tier(350, 500),
                Tier(450, 600, inclusive=False),
            ),
            efficiency=(Tier(0.80, 250),),
            timeline=(Tier(0.50, 250),),
            satisfaction_bonus=250,
            mbo_bonus=250,
            advice="Aumenta las horas de proyecto para maximizar el bonus.",
        ),
    ),
)
