"""Quarterly incentive compensation on Apache Spark: from raw feeds to payouts, reports and recommendations."""

from payladder.periods import Period
from payladder.plans import DEFAULT_PLAN, Plan, Role, Tier
from payladder.sources import Landing, Warehouse

__all__ = ["DEFAULT_PLAN", "Landing", "Period", "Plan", "Role", "Tier", "Warehouse"]
