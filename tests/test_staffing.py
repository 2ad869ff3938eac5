"""Test that roster and assignment edits restate only the affected periods, and that tables can be deduplicated."""

import random
from datetime import date
from pathlib import Path

import pytest

from payladder import Period, Warehouse
from payladder.jobs import calculation, housekeeping, payroll, repeats, tables
from payladder.operators.payouts import quarterly_bonuses
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEALS,
    HOURS,
    RESULTS,
    ROSTER,
)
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
)
from tests.watching import killed_at, traffic

FIRST, SECOND, THIRD = PERIODS = [Period(2025, quarter) for quarter in (1, 2, 3)]
ON_TIME_DATES = {
    "planned_end_date": date(2025, 3, 2),
    "actual_end_date": date(2025, 3, 1),
}
CONTENT = {
    ROSTER: [make_consultant("ANA", "Hybrid"), make_consultant("BO", "Delivery")],
    CALENDAR: [period._asdict() for period in PERIODS],
    ASSIGNMENTS: [make_assignment("ATLAS", "ANA", **Q1)],
    HOURS: [
        make_logged_hours("ATLAS", "ANA", 60, **Q1),
        make_logged_hours("BOREAS", "ANA", 120),
        make_logged_hours("ATLAS", "BO", 250, quarter=3),
    ],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    tables.create_tables(warehouse, write_input_files(tmp_path / "exports", CONTENT))
    calculation.calculate_bonuses(warehouse)
    return warehouse


def add(warehouse, spec, *rows):
    warehouse.table(spec).append(make_df(warehouse.spark, spec.schema, rows))


def replace_assignments(warehouse, *rows):
    warehouse.table(ASSIGNMENTS).replace(
        make_df(warehouse.spark, ASSIGNMENTS.schema, rows)
    )


def assert_results_up_to_date(warehouse):
    expected_df = quarterly_bonuses(warehouse.pay_inputs(), PERIODS)
    assert count_rows(warehouse.read(RESULTS).drop("calculation_date")) == count_rows(
        expected_df.drop("calculation_date")
    )


def test_edits_restate_only_affected_periods(warehouse):
    def append_and_restate(spec, row):
        add(warehouse, spec, row)
        return calculation.restate_bonuses(warehouse)

    assert append_and_restate(ASSIGNMENTS, make_assignment("PLANNED", "ANA")) == []
    assert append_and_restate(
        ASSIGNMENTS, make_assignment("BOREAS", "ANA", year=None)
    ) == [SECOND]
    assert append_and_restate(
        ASSIGNMENTS, make_assignment("ATLAS", "BO", **Q1, **ON_TIME_DATES)
    ) == [FIRST, THIRD]
    assert (
        append_and_restate(
            ROSTER, make_consultant("INTERN", "Hybrid", eligible_for_comp=False)
        )
        == []
    )
    assert_results_up_to_date(warehouse)
    assert append_and_restate(ROSTER, make_consultant("ANA", "Hybrid")) == PERIODS


def test_edit_without_staffing_change_skips_hours_scan_and_is_checked_once(
    spark, warehouse
):
    add(warehouse, HOURS, *[make_logged_hours("ATLAS", "ANA", 0.01)] * 5_000)
    calculation.restate_bonuses(warehouse)
    fingerprint = warehouse.table(RESULTS).fingerprint()
    replace_assignments(
        warehouse,
        make_assignment(
            "ATLAS", "ANA", project_status="On Hold", assigned_sow_hours=80, **Q2
        ),
    )

    with traffic(spark) as first_run_metrics:
        assert calculation.restate_bonuses(warehouse) == []
    version = warehouse.version
    with traffic(spark) as second_run_metrics:
        assert calculation.restate_bonuses(warehouse) == []

    assert first_run_metrics.rows_read < 100 and second_run_metrics.rows_read == len(
        PERIODS
    )
    assert (warehouse.version, warehouse.table(RESULTS).fingerprint()) == (
        version,
        fingerprint,
    )


def test_restates_all_periods_when_previous_staffing_files_have_expired(warehouse):
    with warehouse.change("edit and restate") as transaction:
        replace_assignments(transaction, make_assignment("BOREAS", "ANA"))
        assert calculation.restate_bonuses(transaction) == [FIRST, SECOND]
    replace_assignments(warehouse, make_assignment("ATLAS", "BO"))
    assert calculation.restate_bonuses(warehouse) == [SECOND, THIRD]

    replace_assignments(warehouse)
    for path in housekeeping.list_expired_files(warehouse, warehouse.version):
        Path(path).unlink()

    assert calculation.restate_bonuses(warehouse) == PERIODS
    assert_results_up_to_date(warehouse)


def test_restating_random_edits_matches_full_recompute_with_deferred_periods(warehouse):
    rng = random.Random(3)
    rows = list(CONTENT[ASSIGNMENTS])
    for step in range(4):
        rows.pop(rng.randrange(len(rows)))
        for _ in range(2):
            assignment_key = rng.choice(["ATLAS", "BOREAS", None]), rng.choice(
                ["ANA", "BO", None]
            )
            rows.append(
                make_assignment(
                    *assignment_key,
                    quarter=rng.choice([1, 2, 3, None]),
                    **rng.choice([{}, ON_TIME_DATES]),
                )
            )
        replace_assignments(warehouse, *rows)
        calculation.restate_bonuses(
            warehouse, among=PERIODS if step % 2 else [rng.choice(PERIODS)]
        )
        if step % 2:
            assert_results_up_to_date(warehouse)


def test_deduplication_reverses_overpayment_in_single_commit(spark, warehouse):
    add(warehouse, ASSIGNMENTS, *CONTENT[ASSIGNMENTS], {}, {})
    add(warehouse, ROSTER, {}, {}, {})
    # Rows that differ only in which column is null, or in an added column, are not duplicates.
    add(warehouse, DEALS, {"deal_id": "x"}, {"consultant_id": "x"})
    deals_with_notes_df = make_df(
        spark, DEALS.schema, [make_deal("d", "ANA", 1)]
    ).selectExpr("*", "explode(array('a', 'b')) AS note")
    warehouse.table(DEALS).append(deals_with_notes_df)
    warehouse.table(ROSTER).note(kept_by="hand")
    calculation.restate_bonuses(warehouse)
    version = warehouse.version

    with killed_at(RESULTS.name, times=2):
        repeats.deduplicate_tables(warehouse)
    assert repeats.deduplicate_tables(warehouse) == (
        {ROSTER.name: 2, ASSIGNMENTS.name: 2},
        [FIRST],
    )
    assert repeats.deduplicate_tables(warehouse) == ({}, [])

    (commit,) = warehouse.history()[version + 1 :]
    assert commit.tables == [ROSTER.name, ASSIGNMENTS.name, RESULTS.name]
    assert warehouse.table(ROSTER).notes() == {"kept_by": "hand"}
    changes_df = payroll.explain_restatement(warehouse, version)
    assert count_rows(changes_df) == {
        ("ANA", 2025, 1, "utilization_bonus", 150, 0, -150): 1
    }
    assert_results_up_to_date(warehouse)
