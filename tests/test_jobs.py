"""Integration tests for the batch jobs: stored data, reports, idempotency and restart recovery."""

import csv
import json
import shutil
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from payladder import Landing, Period, Warehouse
from payladder.jobs import (
    calculation,
    loads,
    merges,
    profiles,
    publishing,
    tables,
    upkeep,
)
from payladder.operators.payouts import quarterly_bonuses
from payladder.sources import BatchRefused
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEAL_DETAILS,
    DEAL_PAGES,
    DEALS,
    HOURS,
    INPUT_TABLES,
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
    make_consultant,
    make_deal,
    deal_record,
    make_time_entry,
    write_input_files,
    make_logged_hours,
    page,
    rows_of,
)
from tests.comparing import get_physical_plan

RUN_TIME = datetime(2025, 6, 30, 18, tzinfo=UTC)
PERIOD = Period(2025, 2)

WON_DEAL = deal_record("won", "300000", hs_analytics_source="WEB_FORM")
ENTRIES = [
    make_time_entry("edited", 110),
    make_time_entry("a week ago", at="2025-06-23T18:00:00Z"),
    make_time_entry("late", at="2025-06-23T17:59:59Z"),
    make_time_entry("ahead", at="2025-06-30T18:00:01Z"),
    make_time_entry("garbled", time="1h 30m"),
]
CONTENT = {
    ROSTER: [
        make_consultant("SELLER", "Sales"),
        make_consultant("ANA", "Hybrid", consultant_name=' Ana\n"A", é '),
    ],
    CALENDAR: [Q1, {**Q2, "company_booking_target": 200_000, "active": True}],
    DEALS: [
        make_deal("old", "SELLER", 60_000, **Q1),
        make_deal("since lost", "SELLER", 1, channel=""),
    ],
    ASSIGNMENTS: [building.make_assignment("ATLAS", "ANA")],
    HOURS: [
        make_logged_hours("ATLAS", "ANA", 2, report_id="CLK_edited", **Q1),
        make_logged_hours("ATLAS", "ANA", 5, report_id="CLK_garbled"),
    ],
    SURVEYS: [{"satisfaction_id": "stored", "satisfaction_stars": 1, **Q2}],
    DEAL_PAGES: [
        building.make_deal_page(1, WON_DEAL, deal_record("bad", "TBD")),
        page(2, "<html>"),
    ],
    DEAL_DETAILS: [building.make_deal_detail(1, "won", "8"), page(2, None)],
    TIME_PAGES: [building.time_page(1, *ENTRIES), building.time_page(2, ENTRIES[0])],
    SURVEY_PULLS: [
        building.make_survey_pull(
            1,
            building.make_survey_response("r", "Atlas", "Client", "5"),
            building.make_survey_response(None),
        )
    ],
    **building.LOOKUPS,
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return Landing(
        spark, write_input_files(tmp_path_factory.mktemp("exports"), CONTENT)
    )


@pytest.fixture(scope="module")
def created(spark, tmp_path_factory, landing):
    location = str(tmp_path_factory.mktemp("created"))
    tables.create_tables(Warehouse(spark, location), exports=landing.location)
    return location


@pytest.fixture
def warehouse(spark, tmp_path, created):
    return Warehouse(spark, str(shutil.copytree(created, tmp_path / "warehouse")))


def test_create_tables_loads_exports_idempotently(warehouse, landing):
    tables.create_tables(warehouse, exports=landing.location)

    expected = []
    for spec in (*INPUT_TABLES, RESULTS):
        rows = CONTENT.get(spec, [])
        for position, field in enumerate(spec.schema, start=1):
            null_count = sum(row.get(field.name) is None for row in rows)
            expected.append(
                (
                    spec.name,
                    field.name,
                    position,
                    field.dataType.simpleString(),
                    len(rows),
                    null_count,
                )
            )
    assert len(expected) == 80
    assert count_rows(tables.describe_tables(warehouse)) == Counter(expected)


def test_invalid_export_leaves_all_tables_unchanged(warehouse, tmp_path):
    exports = write_input_files(tmp_path / "unfit", {})
    path = f"{exports}/{SURVEYS.name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns("survey_date"), path)

    with pytest.raises(BatchRefused, match="survey_date"):
        tables.create_tables(warehouse, exports)
    with pytest.raises(ValueError, match="onto themselves"):
        tables.create_tables(warehouse, f"file://{warehouse.location}/")

    assert warehouse.read(ROSTER).count() == 2


def test_deal_loads_overwrite_periods_or_full_table(landing, warehouse):
    assert loads.replace_deal_periods(landing, warehouse, PERIOD) == (DEALS.name, 2, 3)
    assert count_rows(warehouse.read(DEALS), "deal_id") == {("old",): 1, ("won",): 2}

    assert loads.sync_deals(
        landing, warehouse, RUN_TIME.date(), channels={"WEB_FORM": "Web"}
    ) == (DEALS.name, 2, 3)
    assert count_rows(warehouse.read(DEALS), "deal_id", "channel") == {
        ("won", "Web"): 2
    }


def test_weekly_load_appends_last_seven_days_idempotently(landing, warehouse):
    assert loads.sync_time_entries(landing, warehouse, RUN_TIME) == (HOURS.name, 1, 1)
    assert loads.sync_time_entries(landing, warehouse, RUN_TIME) == (HOURS.name, 0, 1)

    stored = count_rows(warehouse.read(HOURS), "report_id", "logged_hours")
    assert stored == Counter(
        [("CLK_edited", 2), ("CLK_garbled", 5), ("CLK_a week ago", 1)]
    )


def test_upsert_can_be_limited_to_newly_landed_pages(landing, warehouse):
    second_fetched_at = CONTENT[TIME_PAGES][1]["fetched_at"]

    assert loads.upsert_time_entries(
        landing, warehouse, landed_since=second_fetched_at
    ) == (HOURS.name, 1, 0)
    assert count_rows(warehouse.read(HOURS), "quarter", "logged_hours") == Counter(
        [(2, 110), (2, 5)]
    )


def test_incremental_load_preserves_quarantined_rows_without_duplicates(
    landing, warehouse
):
    for landed_page in (*CONTENT[TIME_PAGES], CONTENT[TIME_PAGES][0]):
        loads.upsert_time_entries(
            landing, warehouse, landed_since=landed_page["fetched_at"]
        )

        assert rows_of(warehouse.read(TIME_PAGES.quarantine), "entry_id") == [
            ("garbled",)
        ]


def test_loads_handle_empty_and_failed_feeds(spark, warehouse, tmp_path):
    failed_landing = Landing(
        spark,
        write_input_files(
            tmp_path / "failed",
            {SURVEY_PULLS: [building.make_survey_pull(1, responses_body=None)]},
        ),
    )
    empty_landing = Landing(
        spark,
        write_input_files(
            tmp_path / "withdrawn",
            {SURVEY_PULLS: [building.make_survey_pull(1, responses_body="{}")]},
        ),
    )

    loads.replace_deal_periods(failed_landing, warehouse, PERIOD)
    assert rows_of(warehouse.read(DEALS), "deal_id") == [("old",)]

    loads.backfill_time_entries(failed_landing, warehouse)
    assert count_rows(warehouse.table(HOURS).read_widened(), "description") == {
        (None,): 2
    }

    assert loads.sync_surveys(failed_landing, warehouse) == (SURVEYS.name, 0, 1)
    assert rows_of(warehouse.read(SURVEYS), "satisfaction_id") == [("stored",)]

    loads.sync_surveys(empty_landing, warehouse)
    assert warehouse.read(SURVEYS).count() == 0


def test_recalculation_overwrites_one_period_even_when_result_is_empty(warehouse):
    rerun_time = RUN_TIME + timedelta(days=1)
    calculation.calculate_bonuses(warehouse, run_time=RUN_TIME)
    calculation.calculate_bonuses(warehouse, PERIOD, rerun_time)
    assert count_rows(warehouse.read(RESULTS), "quarter", "calculation_date") == {
        (1, RUN_TIME): 2,
        (2, rerun_time): 2,
    }

    warehouse.table(ROSTER).replace(warehouse.table(ROSTER).no_rows())
    calculation.calculate_bonuses(warehouse, PERIOD, rerun_time)
    assert count_rows(warehouse.read(RESULTS), "quarter") == {(1,): 2}


def test_single_period_hours_scan_prunes_partitions_and_columns(spark, warehouse):
    with building.settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(quarterly_bonuses(warehouse.pay_inputs(), [PERIOD]))

    (scan,) = (line for line in plan.splitlines() if f"_data/{HOURS.name}" in line)
    assert "= 2025" in scan.split("PartitionFilters")[1]
    assert scan.endswith(
        "ReadSchema: struct<consultant_id:string,project_id:string,logged_hours:double>"
    )


def test_interrupted_quarter_close_writes_no_results_and_resumes_from_failed_step(
    landing, warehouse, monkeypatch
):
    def raise_error(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(loads, "sync_surveys", raise_error)
        upkeep.close_quarter(landing, warehouse, PERIOD, RUN_TIME)
    assert warehouse.read(RESULTS).count() == 0

    with monkeypatch.context() as patch:
        patch.setattr(merges, "merge_hours", raise_error)
        reports = upkeep.close_quarter(landing, warehouse, PERIOD, RUN_TIME)
    resumed_results = count_rows(warehouse.read(RESULTS))

    assert reports == [(DEALS.name, 2, 3), (HOURS.name, 0, 1), (SURVEYS.name, 1, 1)]
    assert count_rows(
        warehouse.read(RESULTS), "consultant_id", "project_hours", "total_bonus"
    ) == Counter(
        [
            ("SELLER", None, 250 + 3_000 + 500 + 500),
            ("ANA", 118, 250 + 150 + 150 + 250 + 250),
        ]
    )
    assert upkeep.close_quarter(landing, warehouse, PERIOD, RUN_TIME) == reports
    assert count_rows(warehouse.read(RESULTS)) == resumed_results


def test_published_reports_are_sorted_and_overwritten_on_rerun(warehouse, tmp_path):
    output_dir = tmp_path / "reports"
    publishing.publish_validation_reports(warehouse, PERIOD, str(output_dir))
    summary_df = publishing.publish_validation_reports(
        warehouse, Period(2025, 1), str(output_dir), file_format="csv"
    )
    counts = dict(rows_of(summary_df))

    statement = []
    for path in sorted(output_dir.glob("payout_statement/part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            statement += [
                (row["quarter"], row["consultant_name"], row["total_bonus"])
                for row in csv.DictReader(csv_file)
            ]
    assert statement == [
        ("1", ' Ana\n"A", é ', "400.0"),
        ("1", "Name SELLER", "1100.0"),
    ]
    assert (
        len(counts),
        counts["payout_statement"],
        counts["satisfaction_responses"],
    ) == (14, 2, 0)
    assert {path.name for path in output_dir.iterdir()} == set(counts)


def test_profiles_export_stored_results_as_nested_json(warehouse, tmp_path):
    calculation.calculate_bonuses(warehouse, run_time=RUN_TIME, calendar_targets=True)
    for _ in range(2):
        profiles.export_advisor_profiles(warehouse, str(tmp_path))

    lines = [
        line
        for path in Path(tmp_path).glob("advisor_profiles/part-*")
        for line in path.read_bytes().splitlines()
    ]
    ana, _ = sorted(
        map(json.loads, lines), key=lambda document: document["consultant_id"]
    )
    assert (ana["period"], ana["consultant_name"], ana["project_hours"]) == (
        "Q2 2025",
        ' Ana\n"A", é ',
        5,
    )
    assert ana["breakdown"]["Global Performance"] == {
        "Customer Satisfaction Bonus": 0,
        "MBO Bonus": 250,
    }
    assert len(ana["recommendations"]) == 1
    assert datetime.fromisoformat(ana["calculation_date"]) == RUN_TIME
