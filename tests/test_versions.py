"""Tests for warehouse versioning: multi-table transactions, concurrent jobs, time travel and restore."""

from collections import Counter
from contextlib import nullcontext
from datetime import date
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from payladder import Landing, Warehouse
from payladder.jobs import housekeeping, loads, recovery
from payladder.jobs.parallel import run_in_parallel
from payladder.sources import files
from payladder.sources.schemas import DEAL_PAGES, DEALS, HOURS, INPUT_TABLES, SURVEYS
from tests.building import (
    LOOKUPS,
    Q1,
    count_rows,
    make_deal,
    make_deal_page,
    deal_record,
    write_input_files,
    make_df,
    make_logged_hours,
    rows_of,
)
from tests.watching import killed_at, traffic


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/the warehouse")
    with warehouse.change("start") as txn:
        add(
            txn,
            DEALS,
            make_deal("old", "A", 0.1, **Q1),
            make_deal("old", "A", 0.2, **Q1),
            {},
        )
        add(txn, HOURS, make_logged_hours("P", "A", 1))
    return warehouse


def add(warehouse, spec, *rows):
    warehouse.table(spec).append(make_df(warehouse.spark, spec.schema, rows))


def sizes(warehouse):
    return warehouse.read(DEALS).count(), warehouse.read(HOURS).count()


def test_transaction_reads_own_writes_and_is_isolated_until_commit(warehouse):
    with warehouse.change("outer") as txn:
        add(txn, DEALS, {})
        with txn.change("inner") as nested_txn:
            add(nested_txn, HOURS, {})
        assert (sizes(txn), sizes(warehouse)) == ((4, 2), (3, 1))

    assert sizes(warehouse) == (4, 2)
    assert [(commit.job, commit.tables) for commit in warehouse.history()[1:]] == [
        ("outer", [HOURS.name, DEALS.name])
    ]


def test_failed_dry_run_and_empty_transactions_leave_no_versions_or_files(warehouse):
    files_before = set(Path(warehouse.location).rglob("*.parquet"))

    with pytest.raises(ZeroDivisionError), warehouse.change("failing") as txn:
        add(txn, DEALS, {})
        raise ZeroDivisionError
    with warehouse.trial() as dry_run:
        add(dry_run, HOURS, {})
        assert sizes(dry_run) == (3, 2)
    add(warehouse, DEALS)

    assert len(warehouse.history()) == 1
    assert set(Path(warehouse.location).rglob("*.parquet")) == files_before


def test_concurrent_commits_get_consecutive_versions_without_lost_updates(
    spark, warehouse
):
    def make_update_task(spec):
        return lambda: [
            warehouse.table(spec).note(count=count) for count in range(1, 6)
        ]

    run_in_parallel(spark, {spec.name: make_update_task(spec) for spec in INPUT_TABLES})

    assert [commit.version for commit in warehouse.history()] == list(range(31))
    assert all(warehouse.table(spec).notes() == {"count": 5} for spec in INPUT_TABLES)


def test_write_once_succeeds_for_exactly_one_writer_without_shared_lock(
    spark, tmp_path, monkeypatch
):
    original_claim, barrier = files._claim, Barrier(4)

    def claim_after_barrier(*args):
        barrier.wait(30)
        return original_claim(*args)

    monkeypatch.setattr(files, "_RENAMING", nullcontext())
    monkeypatch.setattr(files, "_claim", claim_after_barrier)

    for attempt in range(25):
        path = f"{tmp_path}/a name {attempt}"
        succeeded = run_in_parallel(
            spark,
            {
                name: partial(files.write_once, spark, path, name.encode())
                for name in "abcd"
            },
        )
        assert [name for name in succeeded if succeeded[name]] == [
            files.read_bytes(spark, path).decode()
        ]
    assert not list(tmp_path.glob("*unfinished*"))


def test_version_diff_returns_net_changes_and_reads_only_changed_files(
    spark, warehouse
):
    add(warehouse, DEALS, *[make_deal("settled", "A", 1, year=2020)] * 2_000)
    updated_rows = [
        make_deal("old", "A", 0.1, **Q1),
        make_deal("old", "A", 0.3, **Q1),
        make_deal("old", "A", 0.3, **Q1),
        {},
    ]
    warehouse.table(DEALS).replace_periods(make_df(spark, DEALS.schema, updated_rows))
    add(warehouse, SURVEYS, {})
    recovery.restore_table(warehouse, DEALS, 1)

    with traffic(spark) as metrics:
        changes = count_rows(
            recovery.diff_table_versions(warehouse, DEALS, 1, 2),
            "deal_amount",
            "change",
        )

    assert changes == {(0.2, -1): 1, (0.3, 2): 1} and metrics.rows_read == 7
    assert count_rows(
        recovery.diff_table_versions(warehouse, DEALS, 2), "deal_amount", "change"
    ) == {(0.2, 1): 1, (0.3, -2): 1}
    assert count_rows(recovery.diff_table_versions(warehouse, DEALS, 1)) == {}
    assert rows_of(recovery.diff_table_versions(warehouse, SURVEYS, 0), "change") == [
        (1,)
    ]


def test_snapshots_preserve_rows_and_schema_and_are_read_only(warehouse):
    warehouse.table(HOURS).append(
        warehouse.read(HOURS).selectExpr("*", "'text' AS description")
    )

    assert recovery.read_as_of(warehouse, HOURS, 0).columns == HOURS.schema.names
    assert count_rows(recovery.read_as_of(warehouse, HOURS), "description") == {
        (None,): 1,
        ("text",): 1,
    }
    with pytest.raises(ValueError, match="read-only"):
        add(warehouse.as_of(0), HOURS, {})
    with pytest.raises(ValueError, match="has no version 2"):
        warehouse.as_of(2)
    for recovery_fn in (recovery.read_as_of, recovery.restore_table):
        with pytest.raises(ValueError, match="has no table"):
            recovery_fn(warehouse, SURVEYS, 0)


def test_compaction_merges_small_files_and_preserves_rows(warehouse):
    for amount in (1, 2, 2):
        add(warehouse, HOURS, make_logged_hours("P", "A", amount))
        add(warehouse, DEAL_PAGES.quarantine, {"page_id": amount})
    add(warehouse, HOURS, make_logged_hours("P", "A", 4, **Q1))
    before = [
        count_rows(warehouse.read(spec)) for spec in (HOURS, DEAL_PAGES.quarantine)
    ]

    assert housekeeping.compact_warehouse(warehouse, small_bytes=100, min_files=3) == {}
    assert housekeeping.compact_warehouse(warehouse, min_files=3) == {
        HOURS.name: 4,
        DEAL_PAGES.quarantine.name: 3,
    }

    assert [
        count_rows(warehouse.read(spec)) for spec in (HOURS, DEAL_PAGES.quarantine)
    ] == before
    assert [
        len(warehouse.read(spec).inputFiles())
        for spec in (HOURS, DEAL_PAGES.quarantine)
    ] == [2, 1]


def test_files_expire_when_no_retained_version_references_them(warehouse):
    (original_hours_file,) = Path(warehouse.table(HOURS).data_path).rglob("*.parquet")
    for spec in (HOURS, DEALS):
        warehouse.table(spec).replace(warehouse.read(spec))
    recovery.restore_table(warehouse, DEALS, 0)

    assert housekeeping.list_expired_files(warehouse, 0) == []
    assert housekeeping.list_expired_files(warehouse, 2) == [str(original_hours_file)]
    with pytest.raises(ValueError, match="has no version 4"):
        housekeeping.list_expired_files(warehouse, 4)


def test_full_overwrite_and_restore_are_idempotent(spark, warehouse, tmp_path):
    landing = Landing(
        spark,
        write_input_files(
            tmp_path / "landing",
            {DEAL_PAGES: [make_deal_page(1, deal_record("new"))], **LOOKUPS},
        ),
    )
    original_deals = count_rows(warehouse.read(DEALS))

    with killed_at(DEALS.name, times=2):
        loads.sync_deals(landing, warehouse, date(2025, 6, 30))
    assert {
        loads.sync_deals(landing, warehouse, date(2025, 6, 30)) for _ in range(2)
    } == {(DEALS.name, 1, 0)}
    add(warehouse, HOURS, make_logged_hours("P", "A", -1 / 3))
    assert [recovery.restore_table(warehouse, DEALS, 0) for _ in range(2)] == [3, 3]

    assert count_rows(warehouse.read(DEALS)) == original_deals
    old_deals = [(DEALS.name, 2025, 1, 2, 0.3), (DEALS.name, None, None, 1, 0)]
    new_deals = [(DEALS.name, 2025, 2, 1, 1000)]
    old_hours = [(HOURS.name, 2025, 2, 1, 1)]
    new_hours = [(HOURS.name, 2025, 2, 2, 2 / 3)]
    totals_by_version = [
        old_deals + old_hours,
        new_deals + old_hours,
        new_deals + new_hours,
        old_deals + new_hours,
    ]
    expected = Counter(
        (version, *row)
        for version, rows in enumerate(totals_by_version)
        for row in rows
    )
    assert count_rows(recovery.compute_control_totals(warehouse)) == expected

    loads.sync_deals(landing, warehouse, date(2025, 6, 30))
    assert rows_of(warehouse.read(DEALS), "deal_id") == [("new",)]
