"""Test compensation queries on a small synthetic firm against hand-calculated results.

In 2025 Q2 the firm books exactly 300,000, which pays everyone 250. TWICE has a duplicate roster row and sells exactly
50,000; ALMOST is a cent short of that; ANA logs exactly 225 hours. There is no activity in 2024 Q4, and 2025 Q1 is
missing from the calendar.
"""

from collections import Counter
from dataclasses import replace

import pytest

from payladder import DEFAULT_PLAN, Period, Warehouse, periods
from payladder.jobs.calculation import calculate_bonuses
from payladder.queries import advisor, jobs, payouts, reports
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEALS,
    HOURS,
    RESULTS,
    ROSTER,
    TIME_PAGES,
)
from tests import building
from tests.building import (
    Q2,
    make_assignment,
    count_rows,
    make_consultant,
    make_deal,
    make_time_entry,
    write_input_files,
    make_logged_hours,
    rows_of,
    time_page,
)
from tests.comparing import get_physical_plan

PERIOD = Period(2025, 2)
Q4 = {"year": 2024, "quarter": 4}

CONTENT = {
    ROSTER: [
        *[make_consultant("TWICE", "Sales")] * 2,
        make_consultant("ALMOST", "Sales"),
        make_consultant("ANA", "Hybrid"),
        make_consultant("LOST", None),
        make_consultant("LEFT", "Sales", active=False),
    ],
    CALENDAR: [
        Q4,
        {
            **Q2,
            "company_booking_target": 200_000,
            "recurring_target_pct": 0.1,
            "active": True,
        },
        {**Q2, "company_booking_target": 900_000, "active": False},
    ],
    DEALS: [
        make_deal("a", "TWICE", 30_000, is_recurring_business=True),
        *[make_deal("b", "TWICE", 10_000)] * 2,
        make_deal("c", "TWICE", None),
        make_deal("d", "ALMOST", 49_999.99),
        make_deal("e", None, 210_000.01),
    ],
    ASSIGNMENTS: [make_assignment("ATLAS", "ANA", assigned_sow_hours=175)],
    HOURS: [
        make_logged_hours("ATLAS", "ANA", 224),
        make_logged_hours("ATLAS", "ANA", 1, report_id="CLK_1"),
        make_logged_hours("ATLAS", "ANA", None),
    ],
    TIME_PAGES: [
        time_page(1, make_time_entry("1", 2)),
        time_page(2, make_time_entry("1", 2)),
    ],
    **building.LOOKUPS,
}


@pytest.fixture(scope="module")
def firm(tmp_path_factory):
    return write_input_files(tmp_path_factory.mktemp("firm"), CONTENT)


def test_commission_by_deal_accounts_for_duplicate_roster_rows(spark, firm):
    commission_df = payouts.commission_by_deal(spark, firm).drop(
        "plan_type", "year", "quarter"
    )

    assert sorted(rows_of(commission_df)) == [
        ("ALMOST", "d", 49_999.99, 0, 1, 0),
        ("TWICE", "a", 30_000, 0.01, 2, 600),
        ("TWICE", "b", 20_000, 0.01, 2, 400),
        ("TWICE", "c", 0, 0.01, 2, 0),
    ]


def test_commission_by_deal_reconciles_with_totals_on_generated_tables(
    spark, dirty_tables
):
    def collect_totals(df, column):
        totals_df = (
            df.filter(f"{column} <> 0")
            .groupBy("consultant_id", "year", "quarter")
            .sum(column)
        )
        return {row[:3]: row[3] for row in rows_of(totals_df)}

    expected = collect_totals(
        payouts.individual_commission(spark, dirty_tables), "individual_commission"
    )

    assert collect_totals(
        payouts.commission_by_deal(spark, dirty_tables), "commission"
    ) == pytest.approx(expected)


def test_repeated_row_cost(spark, firm):
    assert sorted(rows_of(payouts.repeated_row_cost(spark, firm))) == [
        ("TWICE", 2024, 4, 1_000, 500, 500),
        ("TWICE", 2025, 2, 2_500, 750, 1_750),
    ]


def test_tier_bunching(spark, firm):
    assert sorted(rows_of(advisor.tier_bunching(spark, firm))) == [
        (2025, 2, "Hybrid", 225, 0, 1),
        (2025, 2, "Sales", 50_000, 1, 1),
    ]


def test_true_up_pays_difference_when_edit_crosses_tier_threshold(spark, firm):
    assert rows_of(payouts.bonus_true_up(spark, firm)) == [
        ("ANA", "Hybrid", 2025, 2, 950, 1_050, 100, 0, 100)
    ]


def test_sow_hours_are_consumed_in_period_order(spark, tmp_path):
    hours = [*CONTENT[HOURS], make_logged_hours("ATLAS", "ANA", 75, **Q4)]
    content = CONTENT | {HOURS: hours, ASSIGNMENTS: CONTENT[ASSIGNMENTS] * 2}

    assert sorted(
        rows_of(
            payouts.sow_capped_utilization(spark, write_input_files(tmp_path, content))
        )
    ) == [
        ("ANA", "Hybrid", 2024, 4, 75, 75, 0, 0),
        ("ANA", "Hybrid", 2025, 2, 225, 100, 300, 150),
    ]


def test_period_target_attainment(spark, firm):
    assert sorted(rows_of(payouts.period_target_attainment(spark, firm))) == [
        (2024, 4, 600_000, 0.2, None, None, 0, 0),
        (2025, 2, 200_000, 0.1, 300_000, 150, 750, 250),
    ]


def test_breakdown_keeps_zero_and_null_components(spark, firm):
    components = rows_of(advisor.bonus_breakdown(spark, firm))

    assert [row[3:] for row in components if row[0] == "TWICE"] == [
        (1_250, "Q2 2025", "Company Performance", "Company Booking Bonus", 250),
        (1_250, "Q2 2025", "Company Performance", "Recurring Business Bonus", 0),
        (1_250, "Q2 2025", "Individual Performance", "Individual Commission", 500),
        (1_250, "Q2 2025", "Individual Performance", "Utilization Bonus", 0),
        (1_250, "Q2 2025", "Individual Performance", "Efficiency Bonus", 0),
        (1_250, "Q2 2025", "Individual Performance", "Timeline Bonus", 0),
        (1_250, "Q2 2025", "Global Performance", "Customer Satisfaction Bonus", 0),
        (1_250, "Q2 2025", "Global Performance", "MBO Bonus", 500),
    ]
    assert [row[-1] for row in components if row[0] == "LOST"] == [
        250,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
    ]


def test_plan_dashboard(spark, firm):
    assert count_rows(advisor.plan_dashboard(spark, firm)) == Counter(
        [
            (2024, 4, "Sales", 3, 500, 500, 500, None, 0),
            (2024, 4, "Hybrid", 1, 250, 250, 250, None, 0),
            (2024, 4, None, 1, None, None, None, None, 0),
            (2025, 2, "Sales", 3, 3_250 / 3, 1_250, 750, 50, 0),
            (2025, 2, "Hybrid", 1, 950, 950, 950, 50, 100),
            (2025, 2, None, 1, None, None, None, 50, 0),
        ]
    )


def test_comparison_with_peers(spark, firm):
    def collect_comparison(**filters):
        comparison_df = advisor.compare_performance(spark, firm, PERIOD, **filters)
        return sorted(
            rows_of(
                comparison_df.drop("year", "quarter", "consultant_name", "plan_type")
            )
        )

    sales_peer_stats = (3_250 / 3, None, 149_999.99 / 3, 3)
    expected_almost_row = pytest.approx(
        ("ALMOST", 750, *sales_peer_stats, 900 / 13, False)
    )
    assert collect_comparison() == [
        expected_almost_row,
        ("ANA", 950, 950, 225, 0, 1, 100, False),
        ("LOST", None, None, None, 0, 1, None, None),
        *[pytest.approx(("TWICE", 1_250, *sales_peer_stats, 1_500 / 13, True))] * 2,
    ]
    assert collect_comparison(consultant_id="ALMOST") == [expected_almost_row]


def test_single_consultant_explanation_uses_mean_of_all_peers(spark, firm):
    ((text,),) = rows_of(
        advisor.advisor_explanations(spark, firm, "en", consultant_id="ALMOST"),
        "explanation",
    )

    assert "Your plan's mean is $1,083.33." in text


def test_leaderboard_deduplicates_consultants_and_breaks_ties_by_id(spark, firm):
    assert sorted(rows_of(advisor.bonus_leaderboard(spark, firm))) == [
        (2024, 4, "Hybrid", 1, "ANA", 250, 0),
        (2024, 4, "Sales", 1, "ALMOST", 500, 0),
        (2024, 4, "Sales", 2, "TWICE", 500, 0),
        (2025, 2, "Hybrid", 1, "ANA", 950, 225),
        (2025, 2, "Sales", 1, "TWICE", 1_250, 50_000),
        (2025, 2, "Sales", 2, "ALMOST", 750, 49_999.99),
    ]


def test_trend_has_no_previous_value_after_missing_quarter(spark, tmp_path):
    content = CONTENT | {
        CALENDAR: [Q4, Q2, {"year": 2025, "quarter": 3}, {"year": 2025, "quarter": 4}]
    }

    trend_df = advisor.bonus_trend(spark, write_input_files(tmp_path, content)).filter(
        "consultant_id IN ('TWICE', 'LOST')"
    )

    assert sorted(rows_of(trend_df)) == [
        ("TWICE", 2024, 4, 1_000, None, None, 1_000, 1_000),
        ("TWICE", 2025, 2, 2_500, None, None, 2_500, 3_500),
        ("TWICE", 2025, 3, 1_000, 2_500, -1_500, 3_500, 4_500),
        ("TWICE", 2025, 4, 1_000, 1_000, 0, 4_500, 4_500),
    ]


def test_cost_rollup_excludes_unpayable_bonuses(spark, firm):
    assert count_rows(
        advisor.payout_cost_rollup(spark, firm).filter("NOT year <=> 2024")
    ) == Counter(
        [
            ("plan", 2025, 2, "Sales", 3, 0, 750, 1_000, 1_500, 3_250),
            ("plan", 2025, 2, "Hybrid", 1, 0, 250, 450, 250, 950),
            ("plan", 2025, 2, None, 1, 1, 0, 0, 0, 0),
            ("quarter", 2025, 2, None, 5, 1, 1_000, 1_450, 1_750, 4_200),
            ("year", 2025, None, None, 5, 1, 1_000, 1_450, 1_750, 4_200),
            ("all", None, None, None, 10, 2, 1_000, 1_450, 3_500, 5_950),
        ]
    )


def test_roster_and_contract_values(spark, firm):
    roster = rows_of(reports.consultant_roster(spark, firm), "consultant_id")

    assert roster == [
        ("LOST",),
        ("ANA",),
        ("ALMOST",),
        ("LEFT",),
        ("TWICE",),
        ("TWICE",),
    ]
    assert rows_of(reports.tcv_by_consultant(spark, firm)) == [
        (2025, 2, None, 1, 210_000.01),
        (2025, 2, "TWICE", 3, 50_000),
        (2025, 2, "ALMOST", 1, 49_999.99),
    ]


def test_custom_plan_is_applied_or_rejected_but_never_ignored(spark, tmp_path):
    location = write_input_files(tmp_path, CONTENT)
    lower_target_plan = replace(DEFAULT_PLAN, booking_target=300_000)
    calculate_bonuses(
        Warehouse(spark, location), plan=DEFAULT_PLAN.with_goals_scaled(2)
    )

    def collect_total_bonus(**options):
        return rows_of(
            advisor.consultant_bonus(spark, location, "ALMOST", **options),
            "total_bonus",
        )

    assert (
        collect_total_bonus(),
        collect_total_bonus(plan=lower_target_plan),
        collect_total_bonus(stored=True),
    ) == ([(750,)], [(1_000,)], [(500,)])
    assert rows_of(
        advisor.next_tier_gap(spark, location, "ALMOST", stored=True), "next_threshold"
    ) == [(100_000,)]
    with pytest.raises(ValueError, match="cannot be applied to stored results"):
        reports.payout_statement(spark, location, plan=lower_target_plan, stored=True)


def test_calculation_date_uses_current_timestamp(spark, firm):
    recent_df = jobs.quarterly_bonuses(spark, firm).filter(
        "calculation_date > current_timestamp() - INTERVAL 1 HOUR"
    )

    assert recent_df.count() == 10


def test_results_match_when_calendar_is_too_large_to_collect(spark, firm, monkeypatch):
    def run_queries():
        queries = (
            jobs.quarterly_bonuses,
            advisor.consultant_bonus,
            reports.executive_summary,
        )
        return [
            count_rows(query(spark, firm).drop(RESULTS.schema.names[-1]))
            for query in queries
        ]

    expected = run_queries()
    monkeypatch.setattr(periods, "MAX_PERIODS", 1)

    assert isinstance(Warehouse(spark, firm).periods(), periods.PeriodTable)
    assert run_queries() == expected


def test_filters_are_pushed_down_to_scans(spark, firm):
    def get_scan_node(spec, df):
        return next(
            line
            for line in get_physical_plan(df).splitlines()
            if f"{spec.name}.parquet" in line
        )

    with building.settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(consultant_id,ANA)" in get_scan_node(
            HOURS, advisor.consultant_bonus(spark, firm, "ANA")
        )
        assert "EqualTo(year,2025)" in get_scan_node(
            ASSIGNMENTS, reports.sow_compliance(spark, firm).filter("year = 2025")
        )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(advisor.bonus_trend, 8), (reports.sow_compliance, 7), (reports.tcv_detail, 6)],
)
def test_shuffle_count_with_auto_broadcast_disabled(spark, firm, query, shuffles):
    with building.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(query(spark, firm)).count(" Exchange ") == shuffles
