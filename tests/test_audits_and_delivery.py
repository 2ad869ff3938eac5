"""Tests for audit, delivery and sales queries using small synthetic inputs and hand-calculated expected rows."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from payladder.queries import audits, delivery, feeds, jobs, reports, sales
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEAL_DETAILS,
    DEAL_PAGES,
    DEALS,
    HOURS,
    ROSTER,
    SURVEY_PULLS,
    SURVEYS,
    TIME_PAGES,
)
from tests import building
from tests.building import (
    Q1,
    Q2,
    make_assignment,
    make_consultant,
    make_deal,
    make_deal_page,
    deal_record,
    make_time_entry,
    make_logged_hours,
    make_survey_pull,
    make_survey_response,
)

MARCH_31 = date(2025, 3, 31)
APRIL_7 = date(2025, 4, 7)
APRIL_14 = date(2025, 4, 14)
APRIL_21 = date(2025, 4, 21)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, inputs):
        return building.count_rows(
            query(
                spark, building.write_input_files(tmp_path, building.LOOKUPS | inputs)
            )
        )

    return run_query


def make_rating(project_id, stars, **overrides):
    return {"project_id": project_id, "satisfaction_stars": stars, **Q2, **overrides}


def test_effective_hours(answer):
    assignments = [
        *[make_assignment("P", "A", assigned_sow_hours=10)] * 2,
        make_assignment("P", "B"),
        make_assignment("P", None),
    ]
    hours = [
        make_logged_hours("P", "A", 6, **Q1),
        make_logged_hours("P", "A", -1),
        make_logged_hours("P", "B", 3),
        make_logged_hours("P", None, 9),
    ]

    assert answer(
        reports.project_effective_hours, {ASSIGNMENTS: assignments, HOURS: hours}
    ) == Counter(
        (2025, 2, "P", *row)
        for row in [("A", None, 10, 10, 10), ("B", None, None, 3, None), (None,) * 5]
    )


def test_responses_are_sorted_by_rating_descending(spark, tmp_path):
    ratings = [
        make_rating("P", None),
        make_rating("P", 0),
        *[make_rating("P", 5)] * 2,
        make_rating("P", 9, **Q1),
    ]

    responses_df = reports.satisfaction_responses(
        spark, building.write_input_files(tmp_path, {SURVEYS: ratings})
    )

    assert building.rows_of(responses_df, "satisfaction_stars") == [
        (5,),
        (5,),
        (0,),
        (None,),
    ]


def test_key_integrity(answer):
    inputs = {
        ROSTER: [
            *[make_consultant("A", "Sales")] * 3,
            *[make_consultant(None, "Sales")] * 2,
        ],
        CALENDAR: [Q2],
        DEALS: [
            make_deal("d", "A", 1),
            make_deal("d", "a", 1, **Q1),
            make_deal("d", None, 1, year=None),
        ],
        ASSIGNMENTS: [make_assignment("P", "A", deal_id="gone")],
        HOURS: [
            make_logged_hours("P", "A", 1, report_id="r"),
            make_logged_hours("PROJ_UNKNOWN", "A", 1, report_id="r"),
        ],
    }

    checks = answer(audits.key_integrity_audit, inputs)

    assert checks.total() == 22
    assert {row for row in checks if row[-1]} == {
        (ROSTER.name, "null_key", 5, 2),
        (ROSTER.name, "repeated_key", 5, 2),
        (DEALS.name, "null_key", 3, 1),
        (DEALS.name, "unknown_consultant", 3, 1),
        (DEALS.name, "unknown_period", 3, 2),
        (ASSIGNMENTS.name, "unknown_deal", 1, 1),
        (HOURS.name, "repeated_key", 2, 1),
        (HOURS.name, "unknown_project", 2, 1),
    }


def test_period_mismatch_audit_allows_weeks_spanning_quarters(answer):
    inputs = {
        DEALS: [
            *[make_deal("early", "A", 1, close_date=MARCH_31)] * 2,
            make_deal("undated", "A", 1),
        ],
        HOURS: [
            make_logged_hours("P", "A", 1, week_start_date=week_start)
            for week_start in (date(2025, 3, 25), date(2025, 3, 26))
        ],
        SURVEYS: [
            make_rating("P", 5, satisfaction_id="s", survey_date=APRIL_7, quarter=None)
        ],
    }

    assert answer(audits.period_mismatch_audit, inputs) == Counter(
        [
            (DEALS.name, "early", MARCH_31, 2025, 2, 2),
            (HOURS.name, None, date(2025, 3, 25), 2025, 2, 1),
            (SURVEYS.name, "s", APRIL_7, 2025, None, 1),
        ]
    )


def test_deal_conflicts(answer):
    collaborator = {"participation_type": "Collaborator"}
    deals = [
        *(
            make_deal("fine", "A", 5),
            make_deal("fine", "B", 5, deal_name="Renamed", **collaborator),
        ),
        *(
            make_deal("priced", "A", 5),
            make_deal("priced", "B", 5.01, **collaborator),
            make_deal("priced", "C", None, **collaborator),
        ),
        *[make_deal("copied", "A", 7)] * 2,
        make_deal("ownerless", "B", None, **collaborator),
        *[make_deal(None, "A", 1)] * 2,
    ]

    assert answer(audits.deal_conflicts, {DEALS: deals}) == Counter(
        [
            ("priced", 3, 3, 1, 10.01, 5),
            ("copied", 2, 1, 2, 7, 0),
            ("ownerless", 1, 1, 0, None, None),
        ]
    )


def test_reconciliation_uses_latest_record_per_deal(answer):
    first_page = make_deal_page(
        1, deal_record("same"), deal_record("cent", "1000.01"), deal_record("lost")
    )
    second_page = make_deal_page(
        2,
        deal_record("lost", dealstage="lost"),
        deal_record("vague", "TBD"),
        deal_record("new", ""),
    )
    stored_deals = [
        make_deal(deal_id, "A", 1_000)
        for deal_id in ("same", "same", "cent", "lost", "vague", "unmentioned")
    ]

    assert answer(
        audits.reconcile_deal_feed,
        {DEAL_PAGES: [first_page, second_page], DEALS: stored_deals},
    ) == Counter(
        [
            ("same", "agrees", 1_000, 1_000, 2),
            ("cent", "amount_differs", 1_000.01, 1_000, 1),
            ("lost", "no_longer_won", 1_000, 1_000, 1),
            ("vague", "amount_differs", None, 1_000, 1),
            ("new", "not_loaded", 0, None, 0),
        ]
    )


def test_weekly_hours_are_grouped_by_period_within_a_week(answer):
    week = {"week_start_date": MARCH_31}
    hours = [
        *[make_logged_hours("P", "A", 1 / 3, week_number=14, **week)] * 3,
        make_logged_hours("P", "A", None, **week, **Q1),
        {},
    ]

    assert answer(delivery.weekly_hours, {HOURS: hours}) == Counter(
        [
            ("A", "P", MARCH_31, 2025, 2, None, 14, 1, 3),
            ("A", "P", MARCH_31, 2025, 1, None, None, None, 1),
        ]
        + [(*[None] * 8, 1)]
    )


def test_hours_outside_assignment_dates(answer):
    assignments = [
        make_assignment(
            "P", "A", planned_start_date=date(2025, 4, 13), actual_end_date=APRIL_14
        )
    ] * 2
    hours_by_week = {MARCH_31: 1, APRIL_7: 2, APRIL_14: 4, APRIL_21: 8, None: None}
    hours = [
        *(
            make_logged_hours("P", "A", logged_hours, week_start_date=week)
            for week, logged_hours in hours_by_week.items()
        ),
        make_logged_hours(None, "A", 16),
    ]

    assert answer(
        delivery.hours_outside_assignment, {ASSIGNMENTS: assignments, HOURS: hours}
    ) == Counter(
        (2025, 2, "A", *row)
        for row in [
            ("inside", 2, 6),
            ("outside", 2, 9),
            ("undated", 1, 0),
            ("unassigned", 1, 16),
        ]
    )


def test_staffing_load_prorates_hours_by_workday_and_reports_bench_weeks(answer):
    def make_planned_assignment(
        project_id, hours, start_day, end_day, consultant_id="A"
    ):
        dates = {
            "planned_start_date": start_day and date(2025, 4, start_day),
            "planned_end_date": end_day and date(2025, 4, end_day),
        }
        return make_assignment(
            project_id, consultant_id, assigned_sow_hours=hours, **dates
        )

    duplicates = [
        make_planned_assignment("thirds", 1, 4, None),
        make_planned_assignment("thirds", 10, 5, 8),
    ]
    boundary_cases = [
        make_planned_assignment("full", 40, 19, 27),
        make_planned_assignment("over", 40.001, 28, 28),
    ]
    ignored = [
        make_planned_assignment("weekend", 9, 12, 13),
        make_planned_assignment("reversed", 9, 16, 15),
        make_planned_assignment("free", 0, 14, 18),
    ]
    ignored += [
        make_planned_assignment(None, 9, 14, 18),
        make_planned_assignment("open", 9, 14, None),
        make_planned_assignment("nobody's", 9, 14, 18, None),
    ]
    weekly_hours = [
        (date(2025, 4, 20), 3),
        (APRIL_14, -1),
        (APRIL_21, None),
        (date(2025, 3, 30), 5),
        (None, 5),
    ]
    hours = [
        make_logged_hours("any", "A", logged_hours, week_start_date=week)
        for week, logged_hours in weekly_hours
    ]

    assert answer(
        delivery.staffing_load,
        {ASSIGNMENTS: duplicates + boundary_cases + ignored, HOURS: hours},
    ) == {
        ("A", MARCH_31, 1, 10 / 3, 0, "booked"): 1,
        ("A", APRIL_7, 1, 20 / 3, 0, "booked"): 1,
        ("A", APRIL_14, 0, 0, 2, "bench"): 1,
        ("A", APRIL_21, 1, 40, 0, "booked"): 1,
        ("A", date(2025, 4, 28), 1, 40.001, 0, "overbooked"): 1,
    }


def test_project_burn_flags_only_first_overrun(answer):
    budgets = [("A", 6), ("A", 4), (None, 4)]
    assignments = [
        *(
            make_assignment("P", consultant_id, assigned_sow_hours=sow_hours)
            for consultant_id, sow_hours in budgets
        ),
        make_assignment("Q", "A"),
    ]
    weekly_hours = [
        (MARCH_31, 5),
        (MARCH_31, 5),
        (APRIL_7, 1),
        (APRIL_14, -2),
        (APRIL_21, 3),
        (None, 50),
    ]
    hours = [
        make_logged_hours("P", "B", logged_hours, week_start_date=week)
        for week, logged_hours in weekly_hours
    ]
    hours += [
        make_logged_hours(project_id, "A", None, week_start_date=APRIL_7)
        for project_id in ("Q", "unlisted")
    ]

    assert answer(
        delivery.project_burn, {ASSIGNMENTS: assignments, HOURS: hours}
    ) == Counter(
        [
            ("P", MARCH_31, 10, 10, 10, 0, False),
            ("P", APRIL_7, 1, 11, 10, -1, True),
            ("P", APRIL_14, -2, 9, 10, 1, False),
            ("P", APRIL_21, 3, 12, 10, -2, False),
            ("Q", APRIL_7, 0, 0, None, None, False),
        ]
    )


def test_scorecard_avoids_join_fan_out(answer):
    inputs = {
        DEALS: [
            make_deal("d", "A", 900),
            make_deal("d", "B", 1_000),
            make_deal("idle", "A", None),
            make_deal("unstaffed", "A", 5),
        ],
        ASSIGNMENTS: [
            *(make_assignment(project_id, "A", deal_id="d") for project_id in "PPQ"),
            make_assignment("R", "A", deal_id="idle"),
        ],
        HOURS: [
            *[make_logged_hours("P", "A", 4)] * 2,
            make_logged_hours("Q", None, 2, **Q1),
        ],
        SURVEYS: [make_rating("P", 5), make_rating("Q", 0), make_rating("Q", None)],
    }

    assert answer(delivery.deal_delivery_scorecard, inputs) == Counter(
        [("d", 1_000, 2, 10, 100, 2, 2.5), ("idle", None, 1, 0, None, 0, None)]
    )


def test_consultant_satisfaction(answer):
    assignments = [
        make_assignment("P", "A"),
        make_assignment("P", "A", **Q1),
        make_assignment("Q", "B"),
        make_assignment("Q", None),
    ]
    ratings = [
        make_rating("P", 4),
        make_rating("P", 5),
        *[make_rating("Q", 5)] * 2,
        make_rating("Q", None),
        make_rating(None, 1),
    ]

    assert answer(
        delivery.consultant_satisfaction, {ASSIGNMENTS: assignments, SURVEYS: ratings}
    ) == Counter(
        [(2025, 2, "A", 2, 1, 4.5, 4, False), (2025, 2, "B", 2, 1, 5, 4, True)]
    )


def test_reads_responses_from_all_pulls(answer):
    offset_response = make_survey_response(
        "r", "a", "b", lastSubmittedTime="2025-05-05T23:30:00-05:00"
    )
    pulls = [
        make_survey_pull(1, offset_response, offset_response, form_body=None),
        make_survey_pull(2, {}),
        make_survey_pull(3, responses_body='{"responses":[{'),
    ]
    submitted_at = datetime(2025, 5, 6, 4, 30, tzinfo=UTC)

    assert answer(feeds.read_form_responses, {SURVEY_PULLS: pulls}) == Counter(
        [
            (1, 0, "form", "r", submitted_at, 2),
            (1, 1, "form", "r", submitted_at, 2),
            (2, 0, "form", None, None, 0),
        ]
    )


def test_form_questions_use_latest_parseable_definition(answer):
    question = '{"questionItem":{"question":{"questionId":"q"}}}'
    latest_valid_pull = make_survey_pull(
        2,
        form_body=f'{{"items":[{{"title":"Heading"}},{question},{question}]}}',
        responses_body=None,
    )

    assert answer(
        feeds.form_questions,
        {
            SURVEY_PULLS: [
                make_survey_pull(1),
                latest_valid_pull,
                make_survey_pull(3, form_body="<html>"),
            ]
        },
    ) == Counter([("form", 1, "q", None), ("form", 2, "q", None)])


def test_unmapped_identities(answer):
    unnormalized_user = {"user": {"email": " ANA@firm.example"}}
    entries = [
        make_time_entry("1", **unnormalized_user),
        make_time_entry("1", **unnormalized_user),
        make_time_entry("2", **unnormalized_user),
        make_time_entry("3", user=None),
        make_time_entry("4"),
    ]
    records = [
        deal_record("a", hubspot_owner_id="9"),
        deal_record("b", hubspot_owner_id="9", dealstage="proposal"),
    ]
    inputs = {
        TIME_PAGES: [building.time_page(1, *entries)],
        DEAL_PAGES: [make_deal_page(1, *records)],
    }

    assert answer(feeds.unmapped_identities, inputs) == Counter(
        [
            ("time", " ANA@firm.example", 2, "ANA"),
            ("time", None, 1, None),
            ("deals", "9", 1, None),
        ]
    )


def test_frequent_unmatched_tasks(answer):
    task_names = (
        ["Lunch"] * 992
        + ["EDGE"] * 2
        + ["edge"] * 3
        + ["rare"] * 3
        + ["Atlas review", None] * 20
    )
    page = building.time_page(
        1, *(make_time_entry("same id", task={"name": name}) for name in task_names)
    )

    assert answer(
        feeds.approx_frequent_unmatched_tasks, {TIME_PAGES: [page]}
    ) == Counter([("lunch", 992, 1_000), ("edge", 5, 1_000)])


def test_booking_sources(answer):
    deals = [
        make_deal("first", "A", None, client_name="Acme", **Q1),
        make_deal("nameless", "A", 0, client_name="", **Q1),
        make_deal("off calendar", "A", 9, client_name="Beta", year=2024),
        *(
            make_deal("again", "A", 300, client_name="Acme"),
            make_deal("again", "B", 300, client_name="Zed", channel="Web"),
        ),
        *[make_deal("new", "A", 200, client_name="Beta")] * 2,
        make_deal("refund", "A", -100, client_name=""),
    ]

    assert answer(sales.booking_sources, {DEALS: deals, CALENDAR: [Q1, Q2]}) == Counter(
        [
            *(
                (2025, 1, "client_name", client, 1, 0, 0, None)
                for client in ("Acme", "")
            ),
            *(
                (2025, 1, dimension, None, 2, 0, 0, None)
                for dimension in ("channel", "deal_type")
            ),
            (2025, 2, "client_name", "Acme", 1, 300, 300, 75),
            (2025, 2, "client_name", "Beta", 1, 200, 0, 50),
            (2025, 2, "client_name", "", 1, -100, 0, -25),
            (2025, 2, "channel", "Web", 1, 300, 300, 75),
            (2025, 2, "channel", None, 2, 100, 0, 25),
            (2025, 2, "deal_type", None, 3, 400, 300, 100),
        ]
    )


def test_commission_outlook(answer):
    def make_open_deal(deal_id, amount, probability, **overrides):
        return deal_record(
            deal_id,
            amount,
            **{
                "dealstage": "proposal",
                "hs_deal_stage_probability": probability,
                **overrides,
            },
        )

    records = [
        deal_record("won", "20000", hubspot_owner_id="8"),
        *(make_open_deal(deal_id, "10000", "1") for deal_id in "abc"),
        *(make_open_deal("d", "5000", "1.5"), make_open_deal("e", "5000", None)),
        *(
            make_open_deal("free", "0", "1"),
            make_open_deal("decided", "9", "1", dealstage=" ClosedWon"),
        ),
        make_open_deal(
            "later", "49999.99", "0.1", closedate="2025-07-01T00:00:00+02:00"
        ),
        make_open_deal("not in sales", "9", "1", hubspot_owner_id="8"),
    ]
    inputs = {
        ROSTER: [
            *[make_consultant("SELLER", "Sales")] * 2,
            make_consultant("HELPER", "Hybrid"),
        ],
        DEAL_PAGES: [make_deal_page(1, *records), make_deal_page(2, records[1])],
        DEAL_DETAILS: [building.make_deal_detail(1, "won", "7")],
    }

    assert answer(sales.commission_outlook, inputs) == Counter(
        [
            ("SELLER", 2025, 2, 5, 40_000, 20_000, 50_000, 500, 3),
            ("SELLER", 2025, 3, 1, 49_999.99, 0, 4_999.999, 0, None),
        ]
    )


def test_clients_are_resolved_by_deal_id_then_first_word_of_deal_name(answer):
    stored_deals = [
        *(
            make_deal("known", "A", 1, client_name=client)
            for client in ("b", "b", "B", "")
        ),
        *(
            make_deal(deal_id, "A", 1, deal_name="ACME audit", client_name="Acme SA")
            for deal_id in ("1", "2")
        ),
        *[make_deal("3", "A", 1, deal_name="Acme", client_name="Acme Inc")] * 3,
        make_deal("4", "A", 1, deal_name=" padded", client_name="Blank"),
    ]
    records = [
        deal_record("known", dealname="Acme audit", hs_analytics_source="REFERRAL"),
        deal_record("by name", dealname="acme rollout", hs_analytics_source="referral"),
        deal_record("unknown", dealname=" acme"),
    ]

    assert answer(
        jobs.resolve_clients_and_channels,
        {DEALS: stored_deals, DEAL_PAGES: [make_deal_page(1, *records)]},
    ) == Counter(
        [
            ("known", "B", "deal_id", 2, "Referral"),
            ("by name", "Acme SA", "name", 2, "referral"),
        ]
        + [("unknown", None, "none", 0, "")]
    )
