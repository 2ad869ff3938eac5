"""Test streaming jobs across multiple JSON file deliveries, including recovery from a failure just before commit."""

import json
import os
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from payladder import Landing, Warehouse
from payladder.sources import batches, files
from payladder.sources.schemas import (
    ASSIGNMENTS,
    DEAL_DETAILS,
    DEAL_PAGES,
    HOURS,
    SURVEYS,
    TIME_PAGES,
)
from payladder.streaming import Schedule, deals, hours, satisfaction
from tests.building import (
    LOOKUPS,
    Q1,
    Q2,
    make_assignment,
    count_rows,
    make_deal_page,
    deal_record,
    make_deal_detail,
    make_time_entry,
    make_df,
    make_logged_hours,
    page,
    rows_of,
    time_page,
)


class StreamingEnvironment:
    """A landing directory and a warehouse for running streaming jobs in tests."""

    def __init__(self, spark, path, monkeypatch):
        self.landing = Landing(spark, f"{path}/landing")
        self.warehouse = Warehouse(spark, f"{path}/warehouse")
        self.monkeypatch = monkeypatch
        for spec, rows in LOOKUPS.items():
            self.land(spec, *rows)

    def land(self, spec, *rows):
        self.landing.deliver(
            spec, make_df(self.landing.spark, spec.schema, rows).coalesce(1)
        )

    def run(self, job, **schedule_options):
        job(
            self.landing, self.warehouse, Schedule(**schedule_options)
        ).awaitTermination()

    def run_with_a_stop(self, job):
        """Fail the job after a micro-batch is fully applied but before it is committed, then restart it."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, apply_batch):
            def apply_then_fail(batch_df, batch_id):
                apply_batch(batch_df, batch_id)
                raise RuntimeError("stopped")

            return original_foreach_batch(writer, apply_then_fail)

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self.run(job)
        self.run(job)


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    return StreamingEnvironment(spark, tmp_path, monkeypatch)


def test_time_entries_are_deduplicated_keeping_first_valid_record(site):
    site.land(
        TIME_PAGES,
        time_page(
            1,
            make_time_entry("a", 1),
            make_time_entry("a", 9),
            make_time_entry("b", user=None),
        ),
        page(2, "<html>"),
    )
    site.run(hours.stream_time_entries)
    late_entry = make_time_entry("c", 3, "2020-01-01T00:00:00Z")
    site.land(
        TIME_PAGES,
        time_page(
            3,
            make_time_entry("a", 9),
            make_time_entry("b", 2),
            late_entry,
            make_time_entry(None),
        ),
    )
    site.run_with_a_stop(hours.stream_time_entries)

    stored_entries = count_rows(site.warehouse.read(HOURS), "report_id", "logged_hours")
    quarantine_reasons = count_rows(
        site.warehouse.read(TIME_PAGES.quarantine), "reason"
    )
    assert stored_entries == Counter([("CLK_a", 1), ("CLK_b", 2), ("CLK_c", 3)])
    assert quarantine_reasons == Counter(
        [("missing_user",), ("unreadable_page",), ("missing_id",)]
    )


def test_weekly_hours_use_latest_record_per_entry(site):
    def collect_weekly_totals():
        totals_df = site.warehouse.read(hours.WEEKLY_HOURS)
        return sorted(
            rows_of(totals_df, "week_start_date", "entry_count", "logged_hours")
        )

    site.land(
        TIME_PAGES,
        time_page(
            5,
            make_time_entry("moved", 1, "2025-01-08T09:00:00Z"),
            make_time_entry("kept", 2),
            make_time_entry("spoilt", 4),
        ),
    )
    site.run(hours.stream_weekly_hours)
    assert collect_weekly_totals() == [
        (date(2025, 1, 6), 1, 1),
        (date(2025, 6, 23), 2, 6),
    ]

    stale_page = time_page(1, make_time_entry("kept", 100))
    site.land(
        TIME_PAGES,
        time_page(6, make_time_entry("moved", 8), make_time_entry("spoilt", task=None)),
        stale_page,
    )
    site.run_with_a_stop(hours.stream_weekly_hours)
    assert collect_weekly_totals() == [(date(2025, 6, 23), 2, 10)]


def test_company_booking_reflects_won_repriced_and_lost_deals(site):
    january_close = {"closedate": "2025-01-15T10:00:00Z"}
    site.land(
        DEAL_PAGES,
        make_deal_page(
            1,
            deal_record("a", "299999.99"),
            deal_record("b", "450000", **january_close),
        ),
    )
    site.land(DEAL_PAGES, make_deal_page(2, deal_record("a", dealstage="negotiation")))
    site.run(deals.stream_company_booking, files_per_batch=1)
    assert rows_of(site.warehouse.read(deals.COMPANY_BOOKING)) == [
        (2025, 1, 1, 450_000, 0, 375)
    ]

    renewal_deal = deal_record("a", "300000", dealname="Renewal")
    site.land(
        DEAL_PAGES,
        make_deal_page(
            3, renewal_deal, deal_record("b", dealstage="closedlost", **january_close)
        ),
    )
    site.run_with_a_stop(deals.stream_company_booking)
    assert rows_of(site.warehouse.read(deals.COMPANY_BOOKING)) == [
        (2025, 2, 1, 300_000, 300_000, 250)
    ]


@pytest.mark.parametrize("fan_in", [2, batches.FAN_IN])
def test_stream_join_keeps_all_matches_when_either_source_lags(
    site, monkeypatch, fan_in
):
    monkeypatch.setattr(batches, "FAN_IN", fan_in)
    out_of_window_detail = make_deal_detail(
        35,
        "a",
        "8",
        fetched_at=page(34, None)["fetched_at"] + timedelta(microseconds=1),
    )
    site.land(
        DEAL_PAGES,
        make_deal_page(
            10,
            deal_record("a"),
            deal_record("a", dealstage="proposal"),
            deal_record("a"),
        ),
    )
    site.land(
        DEAL_DETAILS, make_deal_detail(9, "a", "8"), make_deal_detail(10, "a", None)
    )
    site.run(deals.stream_deal_collaborators)
    site.land(
        DEAL_DETAILS,
        make_deal_detail(34, "a", "8; 8;9"),
        out_of_window_detail,
        make_deal_detail(900, "b", "8"),
        make_deal_detail(5000, "c", "8"),
    )
    site.run(deals.stream_deal_collaborators)
    site.land(DEAL_PAGES, make_deal_page(899, deal_record("b")))
    site.run_with_a_stop(deals.stream_deal_collaborators)

    assert sorted(rows_of(site.warehouse.read(deals.DEAL_COLLABORATORS))) == [
        (10, 0, 10, "a", 0),
        (10, 0, 34, "a", 2),
        (10, 2, 10, "a", 0),
        (10, 2, 34, "a", 2),
        (899, 0, 900, "b", 1),
    ]


def test_sow_alerts_are_opened_updated_and_cleared(spark, site):
    def collect_alerts():
        return count_rows(
            site.warehouse.read(hours.SOW_ALERTS), "consultant_id", "hours_over"
        )

    assignments = [
        make_assignment("P", name, assigned_sow_hours=10)
        for name in ("grows", "corrected", "idle", "exact")
    ]
    assignments += [
        make_assignment("P", "grows", assigned_sow_hours=5, **Q1),
        make_assignment("P", "unlimited"),
    ]
    site.warehouse.table(ASSIGNMENTS).replace(
        make_df(spark, ASSIGNMENTS.schema, assignments)
    )

    site.land(
        HOURS,
        *(
            make_logged_hours("P", name, 11)
            for name in ("grows", "corrected", "idle", "unlimited", "unassigned")
        ),
    )
    site.run(hours.stream_sow_alerts)
    assert collect_alerts() == Counter([("grows", 1), ("corrected", 1), ("idle", 1)])

    site.land(
        HOURS,
        make_logged_hours("P", "grows", 2),
        make_logged_hours("P", "corrected", -1),
        *[make_logged_hours("P", "exact", 1 / 3)] * 30,
    )
    site.run_with_a_stop(hours.stream_sow_alerts)
    assert collect_alerts() == Counter([("grows", 3), ("idle", 1)])


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (hours.stream_sow_alerts, HOURS),
        (satisfaction.stream_satisfaction_score, SURVEYS),
    ],
)
def test_mutable_tables_are_rejected_as_streaming_sources(spark, site, job, spec):
    site.warehouse.table(spec).append(make_df(spark, spec.schema, [Q2]))

    with pytest.raises(ValueError, match="cannot be streamed"):
        job(Landing(spark, site.warehouse.location), site.warehouse)


def test_batch_skips_ledger_rows_outside_its_id_range(site):
    for page_number in range(1, 5):
        site.land(
            TIME_PAGES,
            time_page(
                page_number,
                *(make_time_entry(f"{page_number}0{index}") for index in range(5)),
            ),
        )
        site.run(hours.stream_weekly_hours)
    # Corrupt the two middle batches but keep their Parquet footers, so reading any of their rows would fail.
    for path in Path(site.warehouse.location).glob(
        "_streams/weekly_hours/ledger/batch=[12]/*.parquet"
    ):
        content = path.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        files.write_bytes(
            site.landing.spark,
            str(path),
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:],
        )

    site.land(
        TIME_PAGES, time_page(5, make_time_entry("100", 11), make_time_entry("500"))
    )
    site.run(hours.stream_weekly_hours)

    assert rows_of(
        site.warehouse.read(hours.WEEKLY_HOURS), "entry_count", "logged_hours"
    ) == [(21, 31)]


def test_updates_retract_versions_from_compacted_batches(site, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    site.land(
        TIME_PAGES,
        time_page(
            2,
            make_time_entry("edited", 1),
            make_time_entry("spoilt", 2),
            make_time_entry("kept", 4),
        ),
    )
    site.land(TIME_PAGES, time_page(3, make_time_entry("edited", 8)))
    site.land(TIME_PAGES, time_page(4, make_time_entry("spoilt", task=None)))
    site.land(TIME_PAGES, time_page(5))
    site.run(hours.stream_weekly_hours, files_per_batch=1)
    # Corrupt the batches that have already been compacted, so even opening them would fail.
    for path in Path(site.warehouse.location).glob(
        "_streams/weekly_hours/ledger/batch=[01]/*.parquet"
    ):
        files.write_bytes(site.landing.spark, str(path), b"no table")

    site.land(
        TIME_PAGES,
        time_page(6, make_time_entry("edited", 16)),
        time_page(1, make_time_entry("spoilt", 32)),
    )
    site.run_with_a_stop(hours.stream_weekly_hours)

    assert rows_of(
        site.warehouse.read(hours.WEEKLY_HOURS), "entry_count", "logged_hours"
    ) == [(2, 20)]


def test_late_rating_updates_its_original_period(site):
    site.land(SURVEYS, {"satisfaction_stars": 5, **Q1}, {"satisfaction_stars": 5, **Q2})
    site.run(satisfaction.stream_satisfaction_score)
    site.land(SURVEYS, {"satisfaction_stars": 4, **Q1}, Q2, {})
    site.run_with_a_stop(satisfaction.stream_satisfaction_score)

    assert count_rows(site.warehouse.read(satisfaction.SATISFACTION_SCORES)) == Counter(
        [
            (2025, 1, 2, 2, 4.5, False),
            (2025, 2, 2, 1, 5, True),
            (None, None, 1, 0, None, False),
        ]
    )


def test_running_stream_ingests_files_regardless_of_modification_time(site):
    site.land(SURVEYS, {"satisfaction_stars": 5, **Q2})
    query = satisfaction.stream_satisfaction_score(
        site.landing, site.warehouse, Schedule(every="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        restored_file = Path(site.landing.location, "restored")
        restored_file.write_text(json.dumps({"satisfaction_stars": 3, **Q2}))
        os.utime(restored_file, (0, 0))
        restored_file.rename(
            restored_file.with_name(f"{SURVEYS.name}.json") / "restored.json"
        )
        # The first call may return after a trigger that listed the directory before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert rows_of(
        site.warehouse.read(satisfaction.SATISFACTION_SCORES), "avg_stars"
    ) == [(4,)]
