import json
from dataclasses import replace

import pytest

from payladder import DEFAULT_PLAN, Plan, cli
from payladder.queries.catalog import QUERIES
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEAL_PAGES,
    ROSTER,
    TIME_PAGES,
)
from tests.building import (
    LOOKUPS,
    Q2,
    make_assignment,
    make_consultant,
    make_deal_page,
    deal_record,
    make_time_entry,
    write_input_files,
    rows_of,
    time_page,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_cli(command):
        cli.main(command.split())
        return capsys.readouterr().out

    return run_cli


def test_calculates_consultant_bonus_from_exports(spark, run, tmp_path):
    pages = [make_deal_page(1, deal_record("1", "50000"))]
    inputs = {
        ROSTER: [make_consultant("SELLER", "Sales")],
        CALENDAR: [Q2],
        DEAL_PAGES: pages,
        **LOOKUPS,
    }
    exports = write_input_files(tmp_path / "in", inputs)
    warehouse = tmp_path / "warehouse"
    plan_path = tmp_path / "plan.json"
    output_path = tmp_path / "out"
    plan_path.write_text(
        replace(DEFAULT_PLAN, booking_target=50_000).to_json(), encoding="utf-8"
    )

    run(f"create-tables --warehouse {warehouse} --exports {exports}")
    sync_output = run(
        f"sync-deals --landing {exports} --warehouse {warehouse} --run-time 2025-06-30"
    )
    run(f"calculate --warehouse {warehouse} --year 2025 --quarter 2 --plan {plan_path}")
    run(
        f"query --name consultant_bonus --stored --location {warehouse} --year 2025 --quarter 2 --output {output_path}"
    )

    assert json.loads(sync_output) == {
        "table": "deals_report",
        "loaded": 1,
        "quarantined": 0,
    }
    assert rows_of(
        spark.read.parquet(str(output_path)), "company_booking_bonus", "total_bonus"
    ) == [(500, 1_500)]


def test_closes_quarter_from_manual_tables_and_feeds(run, tmp_path):
    inputs = {
        TIME_PAGES: [
            time_page(1, make_time_entry("1", 60)),
            time_page(2, make_time_entry("1", 120), make_time_entry("2", 5)),
        ],
        **LOOKUPS,
    }
    landing = write_input_files(tmp_path / "landing", inputs)
    warehouse = tmp_path / "warehouse"
    location_args = f"--landing {landing} --warehouse {warehouse}"
    manual_rows = {
        ROSTER.name: "ANA,Ana,Hybrid,true,true",
        ASSIGNMENTS.name: "ATLAS,ANA,,,,,,,,,,2,2025",
    }

    run(f"create-tables --warehouse {warehouse}")
    for table, line in manual_rows.items():
        (tmp_path / table).write_text(line)
        run(
            f"insert-text --warehouse {warehouse} --table {table} --files {tmp_path / table}"
        )
    run(f"stream --job time-entries {location_args}")
    sync_output = run(
        f"sync-time-entries {location_args} --run-time 2025-06-30 --landed-since 2025-06-01T00:00:00Z"
    )
    close_output = run(f"close {location_args} --year 2025 --quarter 2")
    run(f"export-profiles --warehouse {warehouse} --output {tmp_path}")
    query_output = run(
        f"query --name advisor_explanations --stored --location {warehouse} --language en"
    )

    assert json.loads(sync_output)["loaded"] == 0
    assert [json.loads(line)["loaded"] for line in close_output.splitlines()] == [
        0,
        2,
        0,
    ]
    assert (tmp_path / "advisor_profiles" / "_SUCCESS").exists()
    assert "Your bonus for Q2 2025 is $550.00." in query_output


def test_payroll_mapping_fixes_and_restore_workflow(spark, run, tmp_path):
    mistyped_entry = make_time_entry(
        "1", 120, user={"email": " Ana@firm.example"}, task={"name": "Atlsa review"}
    )
    staffing_inputs = {
        ROSTER: [make_consultant("ANA", "Hybrid")],
        ASSIGNMENTS: [make_assignment("ATLAS", "ANA")],
        CALENDAR: [Q2],
    }
    exports = write_input_files(
        tmp_path / "in",
        {**staffing_inputs, TIME_PAGES: [time_page(1, mistyped_entry)], **LOOKUPS},
    )
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    run(f"create-tables {warehouse_arg} --exports {exports}")

    payroll_output = run(
        f"run-payroll --landing {exports} {warehouse_arg} --run-time 2025-06-30"
    )
    run(f"suggest-fixes --landing {exports} {warehouse_arg} --output {tmp_path}/fixes")
    run(
        f"apply-fixes {warehouse_arg} --fixes {tmp_path}/fixes --output {tmp_path}/effects"
    )
    restore_output = run(
        f"restore {warehouse_arg} --table consultant_report --version 2"
    )

    assert json.loads(payroll_output) == {
        "run_number": 1,
        "periods": [[2025, 2]],
        "postings": 0,
    }
    assert rows_of(spark.read.parquet(f"{tmp_path}/effects")) == [
        ("ANA", 2025, 2, 1, 1, 120, 250, 550)
    ]
    assert json.loads(restore_output) == {"version": 4}
    assert json.loads(run(f"restate {warehouse_arg}")) == {"restated": [[2025, 2]]}
    jobs = [
        json.loads(line)["job"] for line in run(f"history {warehouse_arg}").splitlines()
    ]
    assert jobs[1:] == [
        "payroll without feeds",
        "payroll",
        "apply mapping fixes",
        "restore to version 2",
        "restate",
    ]
    assert "ATLAS" in run(
        f"read-table {warehouse_arg} --table consultant_report --version 3"
    )
    assert "efficiency_bonus" in run(f"explain-restatement {warehouse_arg} --version 3")
    assert "120.0" in run(f"version-totals {warehouse_arg} --version 2")
    assert "ATLAS" in run(
        f"table-changes {warehouse_arg} --table consultant_report --version 2 --until 3"
    )
    assert json.loads(
        run(f"drop-repeats {warehouse_arg} --table consultant_report")
    ) == {"dropped": {}, "restated": []}
    results, postings = map(
        json.loads, run(f"account {warehouse_arg} --consultant-id ANA").splitlines()
    )
    assert (
        results["results"][0]["total_bonus"]
        == postings["postings"][0]["balance"]
        == 250
    )


def test_query_channel_assignee_and_date_range_options(run, tmp_path):
    entries = [
        make_time_entry("mine"),
        make_time_entry("early", at="2025-06-01T00:00:00Z"),
        make_time_entry("theirs", user={"email": "bo"}),
    ]
    pages = [make_deal_page(1, deal_record("1", hs_analytics_source="WEB"))]
    location = write_input_files(
        tmp_path, {TIME_PAGES: [time_page(1, *entries)], DEAL_PAGES: pages}
    )

    query_output = run(
        f"query --name read_time_entries --location {location} --start 2025-06-20 --assignee ana@firm.example"
    )

    assert [entry_id in query_output for entry_id in ("mine", "early", "theirs")] == [
        True,
        False,
        False,
    ]
    assert "Online" in run(
        f"query --name resolve_clients_and_channels --location {location} --channels WEB=Online"
    )


def test_list_queries_and_show_plan(run):
    assert [line.split()[0] for line in run("list-queries").splitlines()] == list(
        QUERIES
    )
    assert Plan.from_json(run("show-plan")) == DEFAULT_PLAN


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("calculate --warehouse {path} --year 2025", "go together"),
        ("calculate --warehouse {path}", "PATH_NOT_FOUND"),
        (
            "insert-text --warehouse {path} --table payroll_ledger --files {path}",
            "not kept by hand",
        ),
        ("unneeded-files --warehouse {path} --version 3", "has no version 3"),
        ("sync-surveys --landing {path} --warehouse {path}", "Neither"),
        (
            "query --name deal_conflicts --location {path} --consultant-id C1",
            "takes no consultant_id",
        ),
    ],
)
def test_invalid_commands_exit_with_error_message(run, tmp_path, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command.format(path=tmp_path))
