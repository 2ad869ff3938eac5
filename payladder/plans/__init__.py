"""The compensation plan: the single source of truth for the thresholds used by payouts, labels and recommendations."""

from payladder.plans.model import DEFAULT_PLAN, Plan, Role, Tier

__all__ = ["DEFAULT_PLAN", "Plan", "Role", "Tier"]
