from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payladder import DEFAULT_PLAN, Plan, Tier

SALES_ROLE = DEFAULT_PLAN.roles[0]


@settings(deadline=None, database=None)
@given(st.decimals(min_value="0.01", max_value="100", places=2))
def test_plan_round_trips_through_json(factor):
    plan = DEFAULT_PLAN.with_goals_scaled(factor)
    assert Plan.from_json(plan.to_json()) == plan


def test_scaling_goals_is_exact_and_preserves_awards():
    scaled_plan = DEFAULT_PLAN.with_goals_scaled(1.1)

    assert scaled_plan.booking_target == 660_000
    assert scaled_plan.roles[1].utilization[-1] == Tier(
        Decimal("247.5"), 400, inclusive=False
    )
    assert scaled_plan.roles[1].efficiency == DEFAULT_PLAN.roles[1].efficiency


@pytest.mark.parametrize(
    ("original", "changes", "complaint"),
    [
        (SALES_ROLE, {"commission": (Tier(2, 0.01), Tier(1, 0.02))}, "must ascend"),
        (SALES_ROLE, {"commission": (Tier(1, 0.00005),)}, "basis points"),
        (SALES_ROLE, {"commission": ()}, "needs a commission or a utilization"),
        (DEFAULT_PLAN, {"roles": (SALES_ROLE, SALES_ROLE)}, "distinct names"),
        (DEFAULT_PLAN, {"booking": ()}, "booking ladder"),
    ],
)
def test_invalid_plan_is_rejected(original, changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(original, **changes)


@pytest.mark.parametrize(
    "text",
    ["[]", "{}", '{"roles": []}', DEFAULT_PLAN.to_json().replace("4.5", '"high"')],
)
def test_from_json_rejects_invalid_plan(text):
    with pytest.raises(ValueError, match="Not a plan"):
        Plan.from_json(text)
