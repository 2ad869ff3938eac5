"""Tests for consecutive jobs on one warehouse, using synthetic data from JSON Lines files."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from payladder import Landing, Period, Warehouse
from payladder.jobs import calculation, intake, loads, publishing, tables, upkeep
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEAL_DETAILS,
    DEAL_PAGES,
    DEALS,
    FEEDS,
    HOURS,
    IDENTITIES,
    PROJECT_RULES,
    RESULTS,
    ROSTER,
    SURVEY_PULLS,
    SURVEYS,
    TIME_PAGES,
)
from tests import building
from tests.building import (
    Q1,
    Q2,
    count_rows,
    make_deal,
    make_deal_page,
    deal_record,
    make_time_entry,
    make_logged_hours,
    page,
    make_survey_pull,
    make_survey_response,
    time_page,
)
from tests.watching import around_every_write, killed_at, traffic

RUN_TIME = datetime(2025, 6, 30, 18, tzinfo=UTC)
PERIOD = Period(2025, 2)
JANUARY = "2025-01-15T10:00:00Z"

STORED_TABLES = {
    ROSTER: [
        building.make_consultant("SELLER", "Sales"),
        building.make_consultant("ANA", "Hybrid"),
    ],
    CALENDAR: [Q1, {**Q2, "company_booking_target": 200_000, "active": True}],
    ASSIGNMENTS: [building.make_assignment("ATLAS", "ANA")],
    DEALS: [
        make_deal("old", "SELLER", 60_000, deal_name="Audit", client_name="Acme", **Q1),
        make_deal("vague", "SELLER", 1, **Q1),
    ],
    HOURS: [
        make_logged_hours("ATLAS", "ANA", 2, report_id="CLK_moved", **Q1),
        make_logged_hours("ATLAS", "ANA", 5),
    ],
    SURVEYS: [{"satisfaction_id": "SAT_r", "satisfaction_stars": 5, **Q1}],
}
FIRST_BATCH = {
    DEAL_PAGES: [
        make_deal_page(
            1,
            deal_record("won", "300000"),
            deal_record("shaky"),
            deal_record("vague", "TBD"),
        )
    ],
    DEAL_DETAILS: [page(1, None)],
    TIME_PAGES: [
        time_page(
            1,
            make_time_entry("moved", 100),
            make_time_entry("spoilt", 3),
            make_time_entry(None),
        )
    ],
    SURVEY_PULLS: [
        make_survey_pull(
            1,
            make_survey_response("r", "Atlas", "Client", "1"),
            make_survey_response(None),
        )
    ],
}
SECOND_BATCH = {
    DEAL_PAGES: [
        make_deal_page(
            10,
            deal_record("shaky", dealstage="closedlost"),
            deal_record("late", closedate=JANUARY),
        )
    ],
    DEAL_DETAILS: [building.make_deal_detail(10, "won", "8")],
    TIME_PAGES: [
        time_page(
            10, make_time_entry("moved", 110), make_time_entry("spoilt", time="soon")
        )
    ],
    SURVEY_PULLS: [make_survey_pull(10, responses_body="{}")],
}


@pytest.fixture
def landing(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    land(landing, building.LOOKUPS | FIRST_BATCH)
    return landing


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    tables.create_tables(
        warehouse, building.write_input_files(tmp_path / "exports", STORED_TABLES)
    )
    return warehouse


@pytest.fixture
def parsed(monkeypatch):
    """Record the request IDs passed to each feed's parser."""
    request_ids_by_feed = {feed.name: [] for feed in FEEDS}
    for name, feed_config in intake._FEED_CONFIGS.items():

        def parse_spy(requests_df, name=name, parse=feed_config.parse):
            request_ids_by_feed[name] += sorted(row[0] for row in requests_df.collect())
            return parse(requests_df)

        monkeypatch.setitem(
            intake._FEED_CONFIGS, name, feed_config._replace(parse=parse_spy)
        )
    return request_ids_by_feed


def land(landing, rows_by_spec):
    for spec, rows in rows_by_spec.items():
        landing.deliver(
            spec, building.make_df(landing.spark, spec.schema, rows).coalesce(1)
        )


def test_close_and_publish_preserve_prior_ratings_and_bonuses(
    landing, warehouse, tmp_path
):
    def get_sales_bonuses():
        sales_df = warehouse.read(RESULTS).filter("plan_type = 'Sales'")
        return count_rows(sales_df, "quarter", "company_booking_bonus", "total_bonus")

    expected = Counter([(1, 0, 1_600.01), (2, 750, 750 + 3_010 + 500)])
    calculation.calculate_bonuses(warehouse, calendar_targets=True)

    upkeep.close_quarter(landing, warehouse, PERIOD, RUN_TIME, calendar_targets=True)
    assert get_sales_bonuses() == expected
    publishing.publish_validation_reports(
        warehouse, PERIOD, str(tmp_path / "reports"), calendar_targets=True
    )
    assert get_sales_bonuses() == expected
    calculation.calculate_bonuses(warehouse, calendar_targets=True)
    assert get_sales_bonuses() == expected
    assert count_rows(
        warehouse.read(SURVEYS), "quarter", "satisfaction_stars"
    ) == Counter([(1, 5), (2, 1)])


def test_second_close_parses_only_new_pages(landing, warehouse, parsed):
    upkeep.close_quarter(landing, warehouse, PERIOD, RUN_TIME)
    land(landing, SECOND_BATCH)
    loads.resolve_clients_and_channels(landing, warehouse)

    reports = upkeep.close_quarter(landing, warehouse, PERIOD, RUN_TIME)

    assert list(parsed.values()) == [[1, 10]] * 4
    assert reports == [(DEALS.name, 2, 2), (HOURS.name, 1, 2), (SURVEYS.name, 0, 1)]
    assert count_rows(warehouse.read(DEALS, PERIOD), "deal_id", "client_name") == {
        ("won", "Acme"): 2
    }
    assert count_rows(
        warehouse.read(RESULTS),
        "individual_tcv",
        "project_hours",
        "customer_satisfaction_score",
    ) == Counter([(300_000, None, 0), (0, 118, 0)])


@pytest.mark.parametrize("earlier_runs", [[], [page(5, None)["fetched_at"], RUN_TIME]])
def test_refresh_result_is_independent_of_earlier_runs(
    landing, warehouse, parsed, earlier_runs
):
    land(
        landing,
        SECOND_BATCH
        | {
            DEAL_PAGES: [
                *SECOND_BATCH[DEAL_PAGES],
                make_deal_page(9000, deal_record("not yet due")),
            ]
        },
    )

    for run_time in (*earlier_runs, RUN_TIME):
        upkeep.refresh_warehouse(landing, warehouse, run_time)

    assert list(parsed.values()) == [[1, 10]] * 4
    deal_counts = count_rows(warehouse.read(DEALS), "deal_id", "quarter")
    assert deal_counts == {
        ("old", 1): 1,
        ("vague", 1): 1,
        ("late", 1): 1,
        ("won", 2): 2,
    }
    assert count_rows(warehouse.read(HOURS), "quarter", "logged_hours") == Counter(
        [(2, 110), (2, 3), (2, 5)]
    )
    assert count_rows(warehouse.read(SURVEYS), "satisfaction_id", "quarter") == {
        ("SAT_r", 1): 1
    }
    assert count_rows(warehouse.read(TIME_PAGES.quarantine), "reason") == Counter(
        [("missing_id",), ("bad_time",)]
    )
    assert count_rows(warehouse.read(RESULTS), "quarter", "company_booking_total") == {
        (1, 61_001): 2,
        (2, 300_000): 2,
    }


def test_refresh_commits_all_tables_atomically(landing, warehouse):
    def get_fingerprints():
        snapshot = warehouse.as_of()
        return tuple(
            snapshot.table(spec).fingerprint()
            for spec in (DEALS, HOURS, SURVEYS, RESULTS)
        )

    before, observed = get_fingerprints(), []

    with around_every_write(lambda _: observed.append(get_fingerprints())):
        upkeep.refresh_warehouse(landing, warehouse, RUN_TIME)

    assert len(observed) > 30 and set(observed[:-1]) == {before}
    assert all(old != new for old, new in zip(before, observed[-1], strict=True))


def test_refresh_processes_only_new_data(spark, landing, warehouse):
    def get_calculation_dates():
        return set(count_rows(warehouse.read(RESULTS), "quarter", "calculation_date"))

    next_run_time = RUN_TIME.replace(month=7)
    upkeep.refresh_warehouse(landing, warehouse, RUN_TIME)
    versions = warehouse.history()

    with traffic(spark) as metrics:
        reports = upkeep.refresh_warehouse(landing, warehouse, next_run_time)
    quarantined_count = sum(report.quarantined for report in reports)
    file_count = len(building.LOOKUPS | FIRST_BATCH)
    assert (metrics.rows_read, metrics.rows_written) == (
        len(STORED_TABLES[CALENDAR]) + quarantined_count + file_count,
        0,
    )
    assert warehouse.history() == versions

    land(
        landing,
        {DEAL_PAGES: [make_deal_page(10, deal_record("late", closedate=JANUARY))]},
    )
    assert [
        report.loaded
        for report in upkeep.refresh_warehouse(landing, warehouse, next_run_time)
    ] == [1, 0, 0]
    assert get_calculation_dates() == {(1, next_run_time), (2, RUN_TIME)}


def test_lookup_change_reprocesses_only_affected_rows(landing, warehouse):
    unmapped_batch = {
        DEAL_PAGES: [make_deal_page(2, deal_record("unowned", hubspot_owner_id="9"))],
        DEAL_DETAILS: [building.make_deal_detail(2, "won", "9")],
        TIME_PAGES: [
            time_page(
                2,
                make_time_entry("who", user={"email": "bo"}),
                make_time_entry("what", task={"name": "Borealis"}),
            )
        ],
        SURVEY_PULLS: [
            make_survey_pull(
                2, make_survey_response("b", "Borealis", "Client", "4"), form_id="other"
            )
        ],
    }
    land(landing, unmapped_batch)
    upkeep.refresh_warehouse(landing, warehouse, RUN_TIME)
    rules = [(3, "time", "boreal", "BOREALIS"), (4, "survey", "boreal", "BOREALIS")]
    land(landing, {IDENTITIES: [("9", "BO"), ("bo", "BO")], PROJECT_RULES: rules})

    reports = upkeep.refresh_warehouse(landing, warehouse, RUN_TIME)

    assert [report.loaded for report in reports] == [3, 2, 1]
    assert count_rows(warehouse.read(DEALS, PERIOD), "consultant_id") == {
        ("SELLER",): 2,
        ("BO",): 2,
    }
    entry_counts = count_rows(warehouse.read(HOURS), "consultant_id", "project_id")
    assert entry_counts == {
        ("ANA", "ATLAS"): 3,
        ("BO", "ATLAS"): 1,
        ("ANA", "BOREALIS"): 1,
    }
    assert count_rows(warehouse.read(SURVEYS, PERIOD), "project_id") == {
        ("ATLAS",): 1,
        ("BOREALIS",): 1,
    }


def test_refresh_recovers_from_crash_late_arriving_file_and_lookup_change(
    landing, warehouse
):
    before = count_rows(warehouse.read(DEALS)), count_rows(warehouse.read(HOURS))
    with killed_at(RESULTS.name):
        upkeep.refresh_warehouse(landing, warehouse, RUN_TIME)
    assert (
        count_rows(warehouse.read(DEALS)),
        count_rows(warehouse.read(HOURS)),
    ) == before

    late_page = time_page(
        0,
        make_time_entry("moved", 1),
        make_time_entry("delayed", 7, user={"email": "bo@firm.example"}),
    )
    land(landing, {TIME_PAGES: [late_page]})
    upkeep.refresh_warehouse(landing, warehouse, RUN_TIME)
    land(landing, {IDENTITIES: [("bo@firm.example", "BO")]})
    upkeep.refresh_warehouse(landing, warehouse, RUN_TIME)

    entry_counts = count_rows(warehouse.read(HOURS), "consultant_id", "logged_hours")
    assert entry_counts == Counter([("ANA", 100), ("ANA", 3), ("ANA", 5), ("BO", 7)])
    assert warehouse.read(TIME_PAGES.quarantine).count() == 1
