"""End-to-end tests for one quarter at a fictional three-person firm, with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from payladder import Warehouse
from payladder.jobs.calculation import calculate_bonuses
from payladder.queries import advisor, reports
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEALS,
    HOURS,
    RESULTS,
    ROSTER,
    SURVEYS,
)
from tests.building import (
    Q2,
    make_assignment,
    make_consultant,
    make_deal,
    write_input_files,
    make_logged_hours,
    rows_of,
)

# C1 owns every deal in the quarter. The sets identify the recurring deals and those C3 collaborates on.
DEAL_AMOUNTS = [
    52_000,
    13_250,
    31_900,
    22_400,
    6_500,
    141_000,
    88_000,
    64_000,
    97_500,
    108_000,
]
RECURRING_DEALS = {2, 4, 8, 9}
SHARED_DEALS = {4, 5, 7, 8}

# Project ID -> (consultant ID, SOW hours, planned end, actual end, first ISO week, weekly hours).
PROJECTS = {
    "P1": ("C2", 300, date(2025, 8, 8), None, 20, [36, 38, 42, 40, 39, 41, 30]),
    "P2": ("C2", 240, date(2025, 5, 23), date(2025, 5, 16), 15, [44, 36, 40, 38, 37]),
    "P3": (
        "C3",
        150,
        date(2025, 5, 30),
        date(2025, 5, 30),
        15,
        [30, 28, 35, 26, 22, 18, 9],
    ),
    "P4": ("C3", 160, date(2025, 9, 5), None, 22, [12, 20, 27, 25, 18]),
}


@pytest.fixture(scope="module")
def firm(spark, tmp_path_factory):
    owner_rows = {
        n: make_deal(f"D{n}", "C1", amount, is_recurring_business=n in RECURRING_DEALS)
        for n, amount in enumerate(DEAL_AMOUNTS, 1)
    }
    collaborator_rows = [
        {**owner_rows[n], "consultant_id": "C3", "participation_type": "Collaborator"}
        for n in SHARED_DEALS
    ]
    assignments, time_entries = [], []
    for project_id, (
        consultant_id,
        sow_hours,
        planned_end,
        actual_end,
        first_week,
        weekly_hours,
    ) in PROJECTS.items():
        assignments.append(
            make_assignment(
                project_id,
                consultant_id,
                assigned_sow_hours=sow_hours,
                planned_end_date=planned_end,
                actual_end_date=actual_end,
            )
        )
        for week, hours in enumerate(weekly_hours, first_week):
            monday = date.fromisocalendar(2025, week, 1)
            time_entries.append(
                make_logged_hours(
                    project_id,
                    consultant_id,
                    hours,
                    week_start_date=monday,
                    week_end_date=monday + timedelta(4),
                )
            )
    rows_by_spec = {
        ROSTER: [
            make_consultant("C1", "Sales"),
            make_consultant("C2", "Delivery"),
            make_consultant("C3", "Hybrid"),
        ],
        CALENDAR: [Q2],
        DEALS: [*owner_rows.values(), *collaborator_rows],
        ASSIGNMENTS: assignments,
        HOURS: time_entries,
        SURVEYS: [{"satisfaction_stars": stars, **Q2} for stars in (5, 4, 3)],
    }
    location = write_input_files(tmp_path_factory.mktemp("firm"), rows_by_spec)
    calculate_bonuses(Warehouse(spark, location))
    return location


def test_stored_results(spark, firm):
    results = (
        Warehouse(spark, firm)
        .read(RESULTS)
        .orderBy("consultant_id")
        .toArrow()
        .to_pydict()
    )

    assert None not in results.pop("calculation_date")
    assert results == {
        "consultant_id": ["C1", "C2", "C3"],
        "consultant_name": ["Name C1", "Name C2", "Name C3"],
        "plan_type": ["Sales", "Delivery", "Hybrid"],
        "quarter": [2] * 3,
        "year": [2025] * 3,
        "company_booking_total": [624_550] * 3,
        "company_target_achievement_pct": [104.09] * 3,
        "company_booking_bonus": [500] * 3,
        "recurring_business_pct": [31.57] * 3,
        "recurring_business_bonus": [250] * 3,
        "individual_tcv": [624_550, 0, 180_900],
        "individual_commission": [9_368.25, 0, 0],
        "project_hours": [None, 461, 270],
        "total_quarter_hours": [None, 461, 270],
        "project_hours_percentage": [None, 100, 100],
        "utilization_bonus": [0, 600, 400],
        "efficiency_bonus": [0, 250, 150],
        "timeline_adherence_percentage": [None, 100, 100],
        "timeline_bonus": [0, 250, 150],
        "customer_satisfaction_score": [4] * 3,
        "customer_satisfaction_bonus": [0] * 3,
        "mbo_completed": [True] * 3,
        "mbo_bonus": [500, 250, 250],
        "total_bonus": [10_618.25, 2_100, 1_700],
    }


def test_deal_reports(spark, firm):
    assert rows_of(reports.booking_double_count_audit(spark, firm)) == [
        (2025, 2, 10, 14, 624_550, 805_450)
    ]
    assert rows_of(
        reports.company_booking_summary(spark, firm),
        "company_bonus_tier",
        "recurring_bonus_status",
    ) == [("Level 3: $500 (100-125%)", "Recurring Bonus: $250 (20%+ recurring)")]
    assert rows_of(reports.tcv_detail(spark, firm), "recurring_tcv", "deals_detail")[
        1
    ] == (
        86_400,
        "Deal D7 ($88000) - Collaborator; Deal D8 ($64000) - Collaborator; "
        "Deal D4 ($22400) - Collaborator; Deal D5 ($6500) - Collaborator",
    )
    top_deals = rows_of(
        reports.deal_participants(spark, firm), "deal_id", "participants"
    )[:5]
    assert top_deals == [
        *((f"D{n}", "COLLAB: C3, OWNER: C1") for n in (7, 8, 4, 5)),
        ("D6", "OWNER: C1"),
    ]


def test_hour_reports(spark, firm):
    assert [row[5:] for row in rows_of(reports.hours_coverage(spark, firm))] == [
        (12, 461, 38.4, date(2025, 4, 7), date(2025, 6, 27)),
        (12, 270, 22.5, date(2025, 4, 7), date(2025, 6, 27)),
    ]
    assert rows_of(
        reports.sow_compliance(spark, firm), "effective_hours", "sow_status"
    ) == [
        (266, "Within SOW limits"),
        (195, "Within SOW limits"),
        (150, "OVER SOW by 18 hours"),
        (102, "Within SOW limits"),
    ]
    assert rows_of(
        reports.executive_summary(spark, firm), "expected_primary_bonus"
    ) == [
        ("Hours > 450: $600",),
        ("Hours > 225: $400",),
        ("TCV 500K-1M: 9368 commission",),
    ]


def test_bonus_lookup_filters_by_period_only_when_year_and_quarter_are_given(
    spark, firm
):
    def get_total_bonuses(**kwargs):
        return rows_of(advisor.consultant_bonus(spark, firm, **kwargs), "total_bonus")

    assert get_total_bonuses(consultant_id="C2", quarter=2, year=2025) == [(2_100,)]
    assert get_total_bonuses(consultant_id="C2", quarter=1) == [(2_100,)]
    assert get_total_bonuses(consultant_id="C2", quarter=1, year=2025) == []
    assert get_total_bonuses(consultant_id="C2' OR '1' = '1") == []


def test_recommendations_use_stored_plan_type_unless_overridden(spark, firm):
    default_df = advisor.improvement_recommendations(spark, firm)
    delivery_df = advisor.improvement_recommendations(spark, firm, plan_type="Delivery")

    assert rows_of(default_df, "consultant_id", "goal_value") == [("C1", 1_000_000)]
    assert rows_of(delivery_df, "consultant_id", "current_value", "goal_value") == [
        ("C3", 270, 450)
    ]


def test_explanations_include_calculated_bonus_amounts(spark, firm):
    english = dict(
        rows_of(
            advisor.advisor_explanations(spark, firm, "en"),
            "consultant_id",
            "explanation",
        )
    )
    spanish = dict(
        rows_of(
            advisor.advisor_explanations(spark, firm), "consultant_id", "explanation"
        )
    )

    assert english["C1"] == (
        "Hello, Name C1. Your bonus for Q2 2025 is $10,618.25. It is made up of $500.00 for company bookings, "
        "$250.00 for recurring business, $9,368.25 in commission, $500.00 for your objectives. "
        "Your plan's mean is $10,618.25. "
        "You have $624,550.00 of TCV; once you reach $1,000,000.00, you earn 2% of all of it."
    )
    assert english["C2"].endswith("You are already in the top tier of your plan.")
    assert spanish["C1"].startswith(
        "Hola, Name C1. Tu bono de Q2 2025 es de $10,618.25."
    )
    assert spanish["C1"].endswith("para alcanzar $1M TCV.")
