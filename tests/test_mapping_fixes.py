"""Test accepting mapping fixes and backfilling the affected hours and bonuses."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from payladder import Landing, Warehouse
from payladder.jobs import calculation, loads, tables, upkeep
from payladder.jobs.mapping_fixes import (
    Fixes,
    apply_mapping_fixes,
    suggest_mapping_fixes,
)
from payladder.sources import BatchRefused
from payladder.sources.schemas import (
    ACCEPTED_IDENTITIES,
    ACCEPTED_TASKS,
    ASSIGNMENTS,
    CALENDAR,
    HOURS,
    RESULTS,
    ROSTER,
    TIME_PAGES,
)
from tests import building
from tests.building import (
    Q1,
    Q2,
    count_rows,
    make_time_entry,
    make_df,
    make_logged_hours,
    rows_of,
    time_page,
)
from tests.watching import killed_at

LOADED, FIXED = (datetime(2025, month, 30, tzinfo=UTC) for month in (6, 7))
SHOUTED = {"user": {"email": "ANA@firm.example "}}
MISSPELT = {"task": {"name": "Atlsa Review"}}
ENTRIES = [
    make_time_entry("person", 60, **SHOUTED),
    make_time_entry("project", 50, **MISSPELT),
    make_time_entry("both", -1 / 3, **SHOUTED, **MISSPELT),
    make_time_entry("shared login", 7, user={"email": "desk@firm.example"}, **MISSPELT),
    make_time_entry("hopeless", 3, task={"name": "Lunch"}),
    make_time_entry("spoilt", 9, **SHOUTED),
    make_time_entry("spoilt", time="soon", **SHOUTED),
]
CONTENT = {
    ROSTER: [building.make_consultant("ANA", "Hybrid")] * 2,
    CALENDAR: [Q1, Q2],
    ASSIGNMENTS: [building.make_assignment("ATLAS", "ANA")],
    HOURS: [
        make_logged_hours("PROJ_UNKNOWN", "UNKNOWN", 1, report_id="CLK_spoilt"),
        make_logged_hours("PROJ_UNKNOWN", "UNKNOWN", 2, **Q1),
    ],
    TIME_PAGES: [time_page(1, *ENTRIES)],
    **building.LOOKUPS,
}


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, building.write_input_files(tmp_path / "exports", CONTENT))


@pytest.fixture
def warehouse(spark, tmp_path, landing):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    tables.create_tables(warehouse, landing.location)
    return warehouse


def fixes(spark, identities=(), tasks=()):
    return Fixes(
        make_df(spark, ACCEPTED_IDENTITIES.schema, identities),
        make_df(spark, ACCEPTED_TASKS.schema, tasks),
    )


def test_suggested_fixes_backfill_idempotently_and_apply_to_later_loads(
    spark, landing, warehouse, tmp_path
):
    loads.upsert_time_entries(landing, warehouse)
    calculation.calculate_bonuses(warehouse, run_time=LOADED)
    suggestions = suggest_mapping_fixes(landing, warehouse)
    version_count = len(warehouse.history())
    assert list(map(rows_of, suggestions)) == [
        [("ANA@firm.example ", "ANA")],
        [("atlsa review", "ATLAS")],
    ]

    with killed_at(RESULTS.name, times=2):
        apply_mapping_fixes(warehouse, suggestions, FIXED)
    impact, rerun_impact = (
        count_rows(apply_mapping_fixes(warehouse, suggestions, FIXED)) for _ in range(2)
    )

    assert impact == Counter(
        [
            ("ANA", 2025, 2, 2, 2, 329 / 3, 500, 1_100),
            ("UNKNOWN", 2025, 2, 0, 1, 7, None, None),
        ]
    )
    assert not rerun_impact and len(warehouse.history()) == version_count + 1
    assert count_rows(warehouse.read(HOURS), "consultant_id", "project_id") == {
        ("ANA", "ATLAS"): 3,
        ("UNKNOWN", "ATLAS"): 1,
        ("ANA", "PROJ_UNKNOWN"): 1,
        ("UNKNOWN", "PROJ_UNKNOWN"): 2,
    }
    assert count_rows(warehouse.read(RESULTS), "quarter", "calculation_date") == {
        (1, LOADED): 2,
        (2, FIXED): 2,
    }
    assert list(map(rows_of, suggest_mapping_fixes(landing, warehouse))) == [[], []]

    new_page = time_page(
        2,
        make_time_entry("new", 11, **SHOUTED, **MISSPELT),
        make_time_entry("longer", 12, task={"name": "Atlsa review 2"}),
    )
    building.write_input_files(
        tmp_path / "exports", CONTENT | {TIME_PAGES: [*CONTENT[TIME_PAGES], new_page]}
    )
    loads.upsert_time_entries(landing, warehouse)
    new_hours_df = (
        warehouse.read(HOURS).filter("logged_hours IN (11, 12)").orderBy("logged_hours")
    )
    assert rows_of(new_hours_df, "consultant_id", "project_id") == [
        ("ANA", "ATLAS"),
        ("ANA", "PROJ_UNKNOWN"),
    ]


def test_fixes_preserve_existing_mappings_and_reject_conflicts(
    spark, landing, warehouse
):
    with pytest.raises(ValueError, match="no time entries"):
        apply_mapping_fixes(warehouse, fixes(spark))
    upkeep.refresh_warehouse(landing, warehouse, LOADED)
    identities = [("ANA@firm.example ", "BO")] * 2 + [
        ("ana@firm.example", "BO"),
        (None, "BO"),
        ("desk@firm.example", None),
    ]

    impact_df = apply_mapping_fixes(
        warehouse,
        fixes(spark, identities, [("LUNCH", "CANTEEN"), ("atlas review", "OTHER")]),
    )

    assert count_rows(
        impact_df, "consultant_id", "identity_rows", "project_rows"
    ) == Counter([("BO", 3, 0), ("ANA", 0, 1)])
    with pytest.raises(
        BatchRefused, match="'lunch' would have more than one project_id"
    ):
        apply_mapping_fixes(
            warehouse, fixes(spark, [("new", "BO")], [("Lunch", "PICNIC")])
        )
    assert warehouse.read(ACCEPTED_IDENTITIES).count() == 2
