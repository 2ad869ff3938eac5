"""Test that incremental loads read only new files and produce the same result as a full load."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from payladder import Landing, Warehouse
from payladder.jobs import loads
from payladder.jobs.intake import FeedIngestion
from payladder.sources.schemas import (
    DEAL_DETAILS,
    DEAL_PAGES,
    DEALS,
    HOURS,
    SURVEY_PULLS,
    SURVEYS,
    TIME_PAGES,
)
from tests import building
from tests.building import (
    count_rows,
    make_deal_page,
    deal_record,
    make_deal_detail,
    make_time_entry,
    page,
    make_survey_pull,
    make_survey_response,
    rows_of,
    time_page,
)

RUN_TIME = datetime(2025, 6, 30, 18, tzinfo=UTC)


@pytest.fixture
def landing(spark, tmp_path):
    landing = Landing(spark, f"{tmp_path}/landed files")
    for spec, rows in building.LOOKUPS.items():
        land(landing, spec, *rows)
    return landing


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/step by step")


@pytest.fixture
def at_once(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/at once")


def land(landing, spec, *rows):
    landing.deliver(
        spec, building.make_df(landing.spark, spec.schema, rows).coalesce(1)
    )


def list_landed_files(landing, *feeds):
    return [
        path
        for feed in feeds
        for path in Path(landing.location).glob(f"{feed.name}.json/*.json")
    ]


def corrupt_files(paths):
    """Corrupt files while preserving size and mtime, so the change is only detectable by reading them."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"!" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def read_table_contents(warehouse, *specs):
    return [count_rows(warehouse.read(spec)) for spec in specs]


def test_incremental_deal_load_reads_only_new_files(landing, warehouse, at_once):
    deal_ids = ("kept", "lost", "spoilt", "repriced")
    land(
        landing,
        DEAL_PAGES,
        make_deal_page(5, *map(deal_record, deal_ids), deal_record("mended", "TBD")),
        page(6, "<html>"),
    )
    land(
        landing,
        DEAL_DETAILS,
        make_deal_detail(5, "kept", "8"),
        make_deal_detail(6, "repriced", "8"),
    )
    loads.sync_deals(landing, warehouse, RUN_TIME.date())
    old_files = list_landed_files(landing, DEAL_PAGES, DEAL_DETAILS)
    changes = [
        deal_record("lost", dealstage="closedlost"),
        deal_record("spoilt", "TBD"),
        deal_record("repriced", "7"),
    ]
    late_page = make_deal_page(1, deal_record("kept", "1"), deal_record("early", "2"))
    land(
        landing,
        DEAL_PAGES,
        make_deal_page(9, *changes, deal_record("mended", "3")),
        late_page,
    )
    land(
        landing,
        DEAL_DETAILS,
        make_deal_detail(9, "repriced", ""),
        make_deal_detail(1, "kept", "8;9"),
    )
    full_load_report = loads.sync_deals(landing, at_once, RUN_TIME.date())
    corrupt_files(old_files)

    assert (
        loads.sync_deals(landing, warehouse, RUN_TIME.date())
        == full_load_report
        == (DEALS.name, 5, 3)
    )

    assert read_table_contents(
        warehouse, DEALS, DEAL_PAGES.quarantine
    ) == read_table_contents(at_once, DEALS, DEAL_PAGES.quarantine)
    amounts = count_rows(warehouse.read(DEALS), "deal_id", "deal_amount")
    assert amounts == {
        ("kept", 1000): 2,
        ("repriced", 7): 1,
        ("mended", 3): 1,
        ("early", 2): 1,
    }
    assert FeedIngestion(warehouse, DEAL_PAGES).table.read().count() == 6


def test_superseded_survey_pulls_are_not_parsed_again(landing, warehouse, at_once):
    def make_rated_pull(number, form_id, *stars):
        return make_survey_pull(
            number,
            *(
                make_survey_response(f"{form_id}{n}", "Atlas", "Client", n)
                for n in stars
            ),
            form_id=form_id,
        )

    land(
        landing,
        SURVEY_PULLS,
        make_survey_pull(1, form_body=None),
        make_rated_pull(2, "edited", "1", "x"),
        make_rated_pull(3, "failing", "2", "y"),
    )
    loads.sync_surveys(landing, warehouse)
    old_files = list_landed_files(landing, SURVEY_PULLS)
    land(
        landing,
        SURVEY_PULLS,
        make_rated_pull(4, "edited", "5"),
        make_survey_pull(5, form_id="failing", responses_body="{"),
    )
    full_load_report = loads.sync_surveys(landing, at_once)
    corrupt_files(old_files)

    assert (
        loads.sync_surveys(landing, warehouse)
        == full_load_report
        == (SURVEYS.name, 2, 3)
    )

    assert read_table_contents(
        warehouse, SURVEYS, SURVEY_PULLS.quarantine
    ) == read_table_contents(at_once, SURVEYS, SURVEY_PULLS.quarantine)
    assert sorted(rows_of(warehouse.read(SURVEYS), "satisfaction_id")) == [
        ("SAT_edited5",),
        ("SAT_failing2",),
    ]


def test_future_dated_entry_loads_in_its_week_after_source_file_is_archived(
    landing, warehouse, tmp_path
):
    land(
        landing,
        TIME_PAGES,
        time_page(
            1,
            make_time_entry("now"),
            make_time_entry("ahead", at="2025-09-30T09:00:00Z"),
        ),
    )
    assert loads.sync_time_entries(landing, warehouse, RUN_TIME).loaded == 1
    for path in list_landed_files(landing, TIME_PAGES):
        path.rename(tmp_path / path.name)

    assert (
        loads.sync_time_entries(
            landing, warehouse, datetime(2025, 10, 2, tzinfo=UTC)
        ).loaded
        == 1
    )
    assert sorted(rows_of(warehouse.read(HOURS), "report_id")) == [
        ("CLK_ahead",),
        ("CLK_now",),
    ]


def test_redelivered_corrected_page_does_not_duplicate_rows_or_rejects(
    landing, warehouse
):
    land(
        landing,
        TIME_PAGES,
        time_page(
            1,
            make_time_entry("same", 5),
            make_time_entry("corrected", 1),
            make_time_entry("bad", user=None),
        ),
    )
    assert loads.upsert_time_entries(landing, warehouse) == (HOURS.name, 2, 1)
    (original,) = list_landed_files(landing, TIME_PAGES)
    original.with_name("copy [1] 100%+{x}.json").write_bytes(
        original.read_bytes().replace(b"3600000", b"7200000")
    )

    assert loads.upsert_time_entries(landing, warehouse) == (HOURS.name, 2, 1)
    assert count_rows(warehouse.read(HOURS), "report_id", "logged_hours") == {
        ("CLK_same", 5): 1,
        ("CLK_corrected", 2): 1,
    }


def test_file_is_reread_only_when_cutoff_includes_unread_pages(landing):
    land(landing, TIME_PAGES, *map(time_page, (1, 2, 8)))
    file_state, page_ids_per_run = {}, []

    for hour in (0, 2, 2, 7, 1, 8, 99):
        requests_df, files_opened, file_state = landing.unread(
            TIME_PAGES, file_state, page(hour, None)["fetched_at"]
        )
        page_ids_per_run.append(
            sorted(row.page_id for row in requests_df.collect())
            if files_opened
            else None
        )

    assert page_ids_per_run == [[], [1, 2], None, None, None, [8], None]
