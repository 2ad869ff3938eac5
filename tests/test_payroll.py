"""Test bonus restatements, payroll ledger postings and single-consultant lookups."""

from collections import Counter
from dataclasses import replace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from payladder import DEFAULT_PLAN, Landing, Period, Warehouse
from payladder.jobs import calculation, payroll, profiles, tables
from payladder.queries import advisor
from payladder.sources.schemas import (
    CALENDAR,
    DEAL_PAGES,
    DEALS,
    PAYROLL_BALANCES,
    PAYROLL_LEDGER,
    RESULTS,
    ROSTER,
)
from tests import building
from tests.building import (
    Q1,
    Q2,
    count_rows,
    make_consultant,
    make_deal,
    make_deal_page,
    deal_record,
    make_df,
    page,
    rows_of,
)
from tests.watching import killed_at, traffic

FIRST, SECOND = Period(2025, 1), Period(2025, 2)
CONTENT = {
    ROSTER: [
        make_consultant("SELLER", "Sales"),
        make_consultant("NEW", "Trainee"),
        make_consultant(None, "Sales"),
    ],
    CALENDAR: [Q1, Q2],
    DEALS: [make_deal("old", "SELLER", 60_000, **Q1)],
    DEAL_PAGES: [
        make_deal_page(10, deal_record("won", "50000.50")),
        make_deal_page(
            30, deal_record("old", dealstage="closedlost"), deal_record("won", "70000")
        ),
    ],
    **building.LOOKUPS,
}
EXPECTED_LEDGER = [
    (0, "SELLER", 2025, 1, 1_100, 1_100, 1_600),
    (0, "SELLER", 2025, 2, 500, 500, 1_600),
    (1, "SELLER", 2025, 2, 1_000.01, 500.01, 2_100.01),
    (3, "SELLER", 2025, 1, 500, -600, 1_700),
    (3, "SELLER", 2025, 2, 1_200, 199.99, 1_700),
]


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, building.write_input_files(tmp_path / "exports", CONTENT))


@pytest.fixture
def warehouse(spark, tmp_path, landing):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    tables.create_tables(warehouse, landing.location)
    return warehouse


def get_fetched_at(page_id):
    return page(page_id, None)["fetched_at"]


def test_back_pay_and_clawbacks_post_exactly_once_across_failures_and_reruns(
    landing, warehouse
):
    assert payroll.run_payroll(landing, warehouse, get_fetched_at(10)) == (
        1,
        [SECOND],
        1,
    )
    versions = warehouse.history()
    assert payroll.run_payroll(landing, warehouse, get_fetched_at(10)) == (1, [], 0)
    assert warehouse.history() == versions
    assert payroll.run_payroll(landing, warehouse, get_fetched_at(20)) == (2, [], 0)
    results = count_rows(warehouse.read(RESULTS))

    with killed_at(PAYROLL_LEDGER.name, times=2):
        payroll.run_payroll(landing, warehouse, get_fetched_at(30))
    assert (
        count_rows(payroll.read_postings(warehouse)),
        count_rows(warehouse.read(RESULTS)),
    ) == (Counter(EXPECTED_LEDGER[:3]), results)
    assert payroll.run_payroll(landing, warehouse, get_fetched_at(30)) == (
        3,
        [FIRST, SECOND],
        2,
    )

    assert count_rows(payroll.read_postings(warehouse)) == Counter(EXPECTED_LEDGER)
    assert rows_of(warehouse.read(PAYROLL_BALANCES)) == [("SELLER", 1_700)]
    assert count_rows(payroll.explain_restatement(warehouse, versions[-1].version)) == {
        ("SELLER", 2025, 1, "individual_commission", 600, 0, -600): 1,
        ("SELLER", 2025, 2, "individual_commission", 500.005, 700, 199.995): 1,
    }


def test_duplicate_rows_are_summed_before_rounding_and_deleted_results_are_reversed(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    result_rows = [
        {"consultant_id": "A", "total_bonus": total, **Q1}
        for total in (1.0025, 1.0025, None)
    ]
    warehouse.table(RESULTS).replace(make_df(spark, RESULTS.schema, result_rows))
    payroll.post_results(warehouse)

    warehouse.table(RESULTS).replace(warehouse.table(RESULTS).no_rows())
    payroll.post_results(warehouse)

    assert rows_of(payroll.read_consultant_account(warehouse, "A")[1]) == [
        (0, "A", 2025, 1, 2.01, 2.01, 2.01),
        (1, "A", 2025, 1, 0, -2.01, 0),
    ]


def test_period_is_restated_when_its_inputs_change(spark, warehouse):
    def append_and_restate(spec, row):
        warehouse.table(spec).append(make_df(spark, spec.schema, [row]))
        return calculation.restate_bonuses(warehouse)

    assert calculation.restate_bonuses(warehouse) == [FIRST, SECOND]
    assert append_and_restate(DEALS, make_deal("by hand", "SELLER", 1, **Q1)) == [FIRST]
    assert append_and_restate(DEALS, make_deal("unpaid", "SELLER", 1, year=1999)) == []
    assert append_and_restate(CALENDAR, {"year": 2025, "quarter": 3}) == [(2025, 3)]
    assert append_and_restate(ROSTER, make_consultant("LATE", "Sales")) == [
        FIRST,
        SECOND,
        (2025, 3),
    ]


def test_restatement_and_advice_use_plan_stored_for_each_period(
    spark, warehouse, tmp_path
):
    stricter_plan = DEFAULT_PLAN.from_json(
        DEFAULT_PLAN.to_json().replace("1000000", "3000000")
    )
    calculation.calculate_bonuses(
        warehouse, FIRST, plan=replace(DEFAULT_PLAN, booking_target=60_000)
    )
    warehouse.table(ROSTER).replace(
        make_df(spark, ROSTER.schema, [make_consultant("HEIR", "Sales")])
    )
    warehouse.table(DEALS).append(
        make_df(spark, DEALS.schema, [make_deal("big", "HEIR", 2_000_000)])
    )
    calculation.calculate_bonuses(warehouse, SECOND, plan=stricter_plan)

    gaps_df = advisor.next_tier_gap(spark, warehouse.location, stored=True)
    assert dict(rows_of(gaps_df, "consultant_id", "gap_to_top")) == {
        "SELLER": 940_000,
        "HEIR": 1_000_000,
    }
    profiles.export_advisor_profiles(warehouse, str(tmp_path))
    recommendations = dict(
        rows_of(
            profiles.read_advisor_profiles(spark, str(tmp_path)),
            "consultant_id",
            "recommendations",
        )
    )
    assert len(recommendations["HEIR"]) == 1

    assert calculation.restate_bonuses(warehouse) == [FIRST]
    assert rows_of(
        warehouse.read(RESULTS, FIRST), "consultant_id", "company_booking_bonus"
    ) == [("HEIR", 500)]
    assert calculation.restate_bonuses(warehouse, plan=stricter_plan) == [FIRST]
    assert rows_of(warehouse.read(RESULTS, FIRST), "company_booking_bonus") == [(0,)]


def test_consultant_lookup_skips_most_row_groups(spark, warehouse):
    roster_exprs = (
        "md5(string(id)) AS consultant_id",
        "'' AS consultant_name",
        "'Sales' AS plan_type",
    )
    warehouse.table(ROSTER).append(
        spark.range(60_000).selectExpr(
            *roster_exprs, "true eligible_for_comp", "true active"
        )
    )
    calculation.calculate_bonuses(warehouse)
    payroll.post_results(warehouse)

    with traffic(spark) as lookup_metrics:
        latest = rows_of(
            advisor.consultant_bonus(spark, warehouse.location, "SELLER", stored=True),
            "quarter",
        )
    with traffic(spark) as account_metrics:
        results, postings = (
            rows_of(df, "quarter")
            for df in payroll.read_consultant_account(warehouse, "SELLER")
        )

    assert (latest, results, postings) == ([(2,)], [(1,), (2,)], [(1,), (2,)])
    assert (
        lookup_metrics.rows_read < 120_000 / 20
        and account_metrics.rows_read < 240_000 / 20
    )
    footers = [
        pq.read_metadata(urlparse(path).path)
        for path in warehouse.read(RESULTS).inputFiles()
    ]
    row_group_stats = [
        footer.row_group(i).column(0).statistics
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert (
        sum(stats.min <= "SELLER" <= stats.max for stats in row_group_stats)
        <= len(row_group_stats) / 3
    )
