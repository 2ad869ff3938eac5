"""Test payout rules just below, at and just above every threshold, plus edge cases that affect pay.

All cases share one calculation. Individual cases are isolated by consultant and company cases by year.
"""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from payladder import DEFAULT_PLAN, Period, Role, Tier, Warehouse
from payladder.operators import advice, explanations, scenarios
from payladder.operators.payouts import COMPONENT_COLUMNS, quarterly_bonuses
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEALS,
    HOURS,
    RESULTS,
    ROSTER,
    SURVEYS,
)
from payladder.sources.warehouse import PayoutInputs
from tests.building import (
    Q1,
    Q2,
    make_assignment,
    count_rows,
    make_consultant,
    make_deal,
    write_input_files,
    make_df,
    make_logged_hours,
    rows_of,
)

RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)
ONE_MS = 1 / 3_600_000

COMMISSION_CASES = {
    49_999.99: 0,
    50_000: 500,
    499_999.99: 4_999.9999,
    500_000: 7_500,
    1_000_000: 20_000,
    -60_000: 0,
}
UTILIZATION_CASES = {
    "Hybrid": {
        100 - ONE_MS: 0,
        100: 150,
        175 - ONE_MS: 150,
        175: 300,
        225: 300,
        225 + ONE_MS: 400,
    },
    "Delivery": {
        200 - ONE_MS: 0,
        200: 250,
        350 - ONE_MS: 250,
        350: 500,
        450: 500,
        450 + ONE_MS: 600,
    },
}
BOOKING_CASES = {
    299_999.99: 0,
    300_000: 250,
    450_000: 375,
    600_000: 500,
    750_000: 625,
    899_999.99: 625,
    900_000: 750,
}
BOOKING_YEARS = dict(zip(BOOKING_CASES, range(2001, 2010), strict=False))
(
    JUST_RECURRING,
    NOT_QUITE_RECURRING,
    SATISFIED,
    NOT_QUITE_SATISFIED,
    IDLE,
    TWO_AMOUNTS,
) = range(2011, 2017)


def make_input_tables():
    roster = [
        make_consultant(plan, plan) for plan in ("Sales", "Hybrid", "Delivery", "sales")
    ]
    roster += [
        make_consultant(None, "Sales"),
        make_consultant("left", "Sales", active=False),
    ]
    roster += [
        make_consultant("unsure", "Sales", eligible_for_comp=None),
        *[make_consultant("twin", "Hybrid")] * 2,
    ]
    roster += [
        make_consultant(name, "Hybrid")
        for name in ("thirds", "astray", "doubled", "almost", "just", "cancelled")
    ]
    deals = [make_deal("nobody's", None, 70_000)]
    assignments = []
    hours = []

    for tcv in COMMISSION_CASES:
        roster.append(make_consultant(f"sold {tcv}", "Sales"))
        deals.append(make_deal(f"of {tcv}", f"sold {tcv}", tcv))
    for plan, cases in UTILIZATION_CASES.items():
        for logged_hours in cases:
            roster.append(make_consultant(f"{plan} {logged_hours}", plan))
            assignments.append(make_assignment("P", f"{plan} {logged_hours}"))
            hours.append(make_logged_hours("P", f"{plan} {logged_hours}", logged_hours))
        # Two of the five completed assignments are on time, one exactly on the due date. The sixth is still open.
        end_days = [(10, 9), (10, 10), (10, 11), (10, 12), (None, 9), (10, None)]
        assignments += [
            make_assignment(
                "T",
                plan,
                planned_end_date=make_june_date(planned),
                actual_end_date=make_june_date(actual),
            )
            for planned, actual in end_days
        ]

    assignments += [
        make_assignment("P", name)
        for name in ("thirds", "doubled", "almost", "just", "cancelled")
    ]
    assignments.append(make_assignment("P", "doubled", **Q1))
    hours += [make_logged_hours("P", "thirds", 1 / 3)] * 300 + [
        make_logged_hours("X", "astray", 40),
        make_logged_hours("P", "doubled", 100),
    ]
    hours += [
        make_logged_hours("P", "almost", 199.99),
        make_logged_hours("X", "almost", 50.01),
    ]
    hours += [make_logged_hours("P", "just", 0.8), make_logged_hours("X", "just", 0.2)]
    hours += [
        make_logged_hours("P", "cancelled", 8),
        make_logged_hours("X", "cancelled", -8),
    ]

    deals += [
        make_deal("D", "off the roster", total, year=year)
        for total, year in BOOKING_YEARS.items()
    ]
    for year, recurring_amount in (
        (JUST_RECURRING, 20_000),
        (NOT_QUITE_RECURRING, 19_999.99),
    ):
        deals += [
            make_deal("R", "x", recurring_amount, is_recurring_business=True, year=year)
        ]
        deals += [make_deal("N", "x", 80_000, is_recurring_business=None, year=year)]
    deal_rows = [
        ("A", "x", 1_000),
        ("A", "y", 1_000),
        ("A", "z", 500),
        ("B", "x", 1_000),
    ]
    deals += [make_deal(*row, year=TWO_AMOUNTS) for row in deal_rows]
    ratings = {SATISFIED: (4, 5, 5, None), NOT_QUITE_SATISFIED: (4, 5)}
    return {
        ROSTER: roster,
        DEALS: deals,
        ASSIGNMENTS: assignments,
        HOURS: hours,
        SURVEYS: [
            {**Q2, "year": year, "satisfaction_stars": n}
            for year, stars in ratings.items()
            for n in stars
        ],
        CALENDAR: [
            {**Q2, "year": year} for year in (*range(2001, 2017), 2025, 2025, None)
        ],
    }


def make_june_date(day):
    return day and date(2025, 6, day)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(
        spark, write_input_files(tmp_path_factory.mktemp("rules"), make_input_tables())
    )


@pytest.fixture(scope="module")
def results(warehouse):
    return (
        quarterly_bonuses(
            warehouse.pay_inputs(), warehouse.periods(), run_time=RUN_TIME
        )
        .toArrow()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def paid(results):
    def get_values(consultant_id, *columns, year=2025):
        (row,) = (
            row
            for row in results
            if (row["consultant_id"], row["year"]) == (consultant_id, year)
        )
        return (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[column] for column in columns)
        )

    return get_values


@pytest.fixture(scope="module")
def latest(spark, results):
    return make_df(
        spark, RESULTS.schema, [row for row in results if row["year"] == 2025]
    )


@pytest.mark.parametrize(("total", "bonus"), BOOKING_CASES.items())
def test_company_booking_tiers(paid, total, bonus):
    assert paid("Hybrid", "company_booking_bonus", year=BOOKING_YEARS[total]) == bonus


@pytest.mark.parametrize(("tcv", "commission"), COMMISSION_CASES.items())
def test_commission_rate_applies_to_total_contract_value(paid, tcv, commission):
    assert paid(f"sold {tcv}", "individual_commission") == commission


@pytest.mark.parametrize("plan", UTILIZATION_CASES)
def test_utilization_tiers_have_millisecond_precision(paid, plan):
    assert {
        hours: paid(f"{plan} {hours}", "utilization_bonus")
        for hours in UTILIZATION_CASES[plan]
    } == UTILIZATION_CASES[plan]


def test_thresholds_use_unrounded_percentages(paid):
    recurring_columns = ("recurring_business_pct", "recurring_business_bonus")
    assert paid("Sales", *recurring_columns, year=JUST_RECURRING) == (20, 250)
    assert paid("Sales", *recurring_columns, year=NOT_QUITE_RECURRING) == (20, 0)
    assert paid("just", "project_hours_percentage", "efficiency_bonus") == (80, 150)
    assert paid("almost", "project_hours_percentage", "efficiency_bonus") == (80, 0)


def test_fractional_hours_sum_without_rounding_error(paid):
    assert paid("thirds", "project_hours", "utilization_bonus") == (100, 150)


def test_unassigned_double_counted_and_net_zero_hours(paid):
    columns = (
        "project_hours",
        "total_quarter_hours",
        "project_hours_percentage",
        "efficiency_bonus",
    )
    assert paid("astray", *columns) == (0, 0, None, 0)
    assert paid("doubled", *columns) == (200, 100, 200, 150)
    assert paid("cancelled", *columns) == (8, 0, None, 0)


def test_timeline_threshold_depends_on_role(paid):
    assert paid("Hybrid", "timeline_adherence_percentage", "timeline_bonus") == (
        40,
        150,
    )
    assert paid("Delivery", "timeline_adherence_percentage", "timeline_bonus") == (
        40,
        0,
    )


def test_satisfaction_must_exceed_its_threshold(paid):
    plans = ("Sales", "Hybrid", "Delivery", "sales")
    assert [
        paid(plan, "customer_satisfaction_bonus", year=SATISFIED) for plan in plans
    ] == [500, 250, 250, None]
    assert [
        paid(plan, "customer_satisfaction_bonus", year=NOT_QUITE_SATISFIED)
        for plan in plans
    ] == [0] * 4


def test_bookings_are_deduplicated_by_deal_and_amount(paid):
    assert paid("Sales", "company_booking_total", year=TWO_AMOUNTS) == 2_500


def test_period_without_activity_still_pays_mbo_bonus(paid):
    assert paid(
        "Sales", "company_booking_total", "recurring_business_pct", year=IDLE
    ) == (None, None)
    assert paid("Sales", "total_bonus", year=IDLE) == 500


def test_payout_eligibility(results, paid):
    consultant_ids = [row["consultant_id"] for row in results if row["year"] == 2025]

    assert (
        consultant_ids.count("twin"),
        consultant_ids.count("left"),
        consultant_ids.count("unsure"),
    ) == (2, 0, 0)
    assert paid(None, "individual_tcv") == 0
    assert paid("sales", "mbo_bonus", "total_bonus") == (None, None)


def test_total_bonus_equals_sum_of_components(results):
    for row in (row for row in results if row["plan_type"] != "sales"):
        assert row["total_bonus"] == pytest.approx(
            sum(row[column] for column in COMPONENT_COLUMNS), abs=1e-9
        )


def test_single_period_with_repartitioned_inputs_matches_full_run(warehouse, latest):
    repartitioned_inputs = PayoutInputs(
        *(df.repartition(5) for df in warehouse.pay_inputs())
    )
    assert count_rows(
        quarterly_bonuses(repartitioned_inputs, [Period(2025, 2)], run_time=RUN_TIME)
    ) == count_rows(latest)


def test_top_tier_boundary_has_zero_gap_and_no_recommendations(latest):
    boundary_df = latest.filter("consultant_id = 'Hybrid 225'")

    assert rows_of(advice.next_tier_gap(boundary_df)) == [
        ("Hybrid 225", "Hybrid", 2025, 2, 225, 2, 225, 0, True, 0)
    ]
    assert rows_of(advice.improvement_recommendations(boundary_df)) == []


def test_explanations_describe_unmet_requirements(latest):
    explanations_df = explanations.build_advisor_explanations(
        latest, phrases=explanations.ENGLISH
    )
    texts = dict(rows_of(explanations_df, "consultant_id", "explanation"))

    assert (
        "You have 225 project hours; once you exceed 225, your utilization bonus"
        in texts["Hybrid 225"]
    )
    assert (
        "You have 99.99 project hours; once you reach 100,"
        in texts[f"Hybrid {100 - ONE_MS}"]
    )
    assert "$150.00 more once you reach 80% of your hours" in texts["almost"]
    assert "no valid plan" in texts["sales"]


def test_custom_plan_payouts_and_cost_impact(warehouse):
    custom_role = Role(
        "sales",
        0,
        10.5,
        "O'Neill's advice",
        commission=(Tier(0, 0.0125),),
        utilization=(Tier(0, 0.1), Tier(5, 1)),
    )
    plan = replace(DEFAULT_PLAN, booking=(Tier(0.1, 0.2),), roles=(custom_role,))
    inputs = warehouse.pay_inputs()
    periods = [Period(2025, 2)]

    bonuses_df = quarterly_bonuses(inputs, periods, plan).filter(
        "total_bonus IS NOT NULL"
    )
    impact_df = scenarios.plan_change_impact(
        inputs, periods, DEFAULT_PLAN, plan
    ).filter("plan_type = 'sales'")

    assert rows_of(bonuses_df, "consultant_id", "project_hours", "total_bonus") == [
        ("sales", 0, 10.8)
    ]
    assert rows_of(impact_df, "better_off", "current_cost", "cost_change") == [
        (1, 0, 10.8)
    ]
