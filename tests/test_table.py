"""Test table write operations, including recovery from interrupted writes."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from payladder import Period, Warehouse
from payladder.jobs.tables import insert_text_rows
from payladder.sources import BatchRefused
from payladder.sources.delimited import write_delimited
from payladder.sources.schemas import (
    ASSIGNMENTS,
    HOURS,
    INTEGER,
    TEXT,
    TableSpec,
    columns,
)
from tests.building import (
    make_assignment,
    count_rows,
    write_input_files,
    make_df,
    rows_of,
)
from tests.watching import around_every_write, killed_at, traffic

NOTES = TableSpec(
    "notes", columns(id=TEXT, year=INTEGER, quarter=INTEGER, note=TEXT), by_period=True
)
STORED_ROWS = [("a", 2025, 1, "old")] * 2 + [
    ("b", 2025, 2, "old"),
    ("c", None, 2, "old"),
    (None, 2024, 4, ""),
]


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.schema, rows)


@pytest.fixture
def table(spark, tmp_path, notes):
    table = Warehouse(spark, str(tmp_path)).table(NOTES)
    table.replace(notes(*STORED_ROWS))
    return table


def get_data_files(table, path_filter=""):
    return {path for path in table.read().inputFiles() if path_filter in path}


def test_append_evolves_schema_without_rewriting_files(table, notes):
    files_before = get_data_files(table)
    batch_df = notes(("d", 2025, 2, "new"))

    table.append(batch_df.selectExpr("7L AS `added one`", "*"))

    assert files_before < get_data_files(table)
    assert table.read_widened().columns == [*NOTES.schema.names, "added one"]
    assert count_rows(table.read_widened()) == Counter(
        [*((*row, None) for row in STORED_ROWS), ("d", 2025, 2, "new", 7)]
    )
    with pytest.raises(BatchRefused, match="added one must be bigint but is string"):
        table.append(batch_df.selectExpr("*", "'7' AS `added one`"))


def test_batch_with_missing_column_or_type_mismatch_is_rejected(table, notes):
    files_before = get_data_files(table)
    batch_df = notes(("d", 2025, 2, "new"))

    for write in (
        table.append,
        table.replace,
        table.replace_periods,
        lambda df: table.merge(df, ["id"]),
    ):
        with pytest.raises(BatchRefused, match="note must be string but is missing"):
            write(batch_df.drop("note"))
        with pytest.raises(BatchRefused, match="year must be bigint but is int"):
            write(batch_df.selectExpr("id", "2025 AS year", "quarter", "note"))
    assert get_data_files(table) == files_before


def test_replace_periods_clears_partitions_without_new_rows(table, notes):
    table.replace_periods(
        notes(("d", 2025, 2, "new")),
        [Period(2025, 1), Period(None, 2), Period(1999, 1)],
    )

    assert count_rows(table.read()) == Counter(
        [("d", 2025, 2, "new"), (None, 2024, 4, "")]
    )


def test_failed_write_leaves_table_unchanged(table, notes):
    failing_df = (
        notes(("d", 2025, 2, "new"))
        .repartition(2)
        .selectExpr("* EXCEPT (note)", "string(raise_error(id)) note")
    )

    for write in (table.replace_periods, table.replace):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(failing_df)

    assert count_rows(table.read()) == Counter(STORED_ROWS)
    assert len(list(Path(table.data_path).iterdir())) == 1


@pytest.mark.parametrize(
    ("change", "kept"),
    [
        (lambda table, batch_df: table.append(batch_df), STORED_ROWS),
        (lambda table, batch_df: table.replace(batch_df), []),
        (
            lambda table, batch_df: table.replace_periods(batch_df, [Period(2025, 1)]),
            STORED_ROWS[3:],
        ),
        (lambda table, batch_df: table.merge(batch_df, ["id"]), STORED_ROWS[2:]),
    ],
)
def test_readers_see_consistent_snapshots_during_writes(table, notes, change, kept):
    batch_rows = [("a", 2025, 2, "moved"), ("d", 2025, 3, "new")]
    snapshots = []
    pre_write_df = table.read()

    with around_every_write(lambda _: snapshots.append(count_rows(table.read()))):
        change(table, notes(*batch_rows))

    assert snapshots == [Counter(STORED_ROWS)] * 5 + [Counter(kept + batch_rows)]
    assert count_rows(pre_write_df) == Counter(STORED_ROWS)


def test_replace_writes_each_row_once_and_can_read_from_target_table(spark, table):
    with traffic(spark) as metrics:
        table.replace(
            table.read().selectExpr("id", "year", "quarter", "upper(note) AS note")
        )

    assert metrics.rows_written == len(STORED_ROWS)
    assert count_rows(table.read(), "note") == {("OLD",): 4, ("",): 1}


def test_merge_rewrites_only_affected_files(table, notes):
    files_before = get_data_files(table)
    table.append(notes(("d", 2025, 2, "new"), ("e", 2025, 2, "new")))
    table.append(notes(("f", 2025, 2, "new")))

    table.merge(notes(("d", 2025, 2, "edited"), ("f", 2025, 1, "moved")), ["id"])

    expected_new_rows = [
        ("d", 2025, 2, "edited"),
        ("e", 2025, 2, "new"),
        ("f", 2025, 1, "moved"),
    ]
    assert count_rows(table.read()) == Counter([*STORED_ROWS, *expected_new_rows])
    assert files_before < get_data_files(table)


def test_merge_moves_rows_across_partitions_and_preserves_unmatched_rows(table, notes):
    table.append(notes(("wide", 2025, 2, "old")).selectExpr("*", "'kept' AS extra"))
    insert_only_partition_files = get_data_files(table, "year=2024")
    batch_df = notes(
        ("a", 2025, 2, "moved"),
        ("b", 2025, 2, "withdrawn"),
        ("c", 2025, 3, "dated"),
        (None, 2024, 4, "new"),
    )

    table.merge(batch_df, ["id"], keep="note <> 'withdrawn'")

    assert count_rows(table.read_widened()) == Counter(
        [
            ("a", 2025, 2, "moved", None),
            ("c", 2025, 3, "dated", None),
            ("wide", 2025, 2, "old", "kept"),
            (None, 2024, 4, "", None),
            (None, 2024, 4, "new", None),
        ]
    )
    assert insert_only_partition_files < get_data_files(table, "year=2024")


@pytest.mark.parametrize(
    ("place", "times"), [("_data", 1), ("_data", 2), (".unfinished", 2)]
)
def test_data_from_interrupted_write_is_never_visible(table, notes, place, times):
    with killed_at(place, times):
        table.merge(
            notes(("a", 2025, 2, "moved")).selectExpr("*", "1 AS extra"), ["id"]
        )
    assert count_rows(table.read_widened()) == Counter(STORED_ROWS)

    table.append(notes(("d", 2025, 2, "new")))

    assert count_rows(table.read_widened()) == Counter(
        [*STORED_ROWS, ("d", 2025, 2, "new")]
    )


def test_fingerprints_change_only_for_modified_periods(table, notes):
    periods = [*table.periods(), Period(2025, 3), Period(1999, 1)]
    fingerprints_before = table.fingerprints(periods)

    table.merge(notes(("a", 2025, 3, "moved")), ["id"])

    assert set(periods[:-2]) == {row[1:3] for row in STORED_ROWS}
    assert {
        period
        for period, _ in fingerprints_before.items()
        - table.fingerprints(periods).items()
    } == {(2025, 1), (2025, 3)}


def test_append_only_table_rejects_replace_and_restore(spark, tmp_path, notes):
    ledger = Warehouse(spark, str(tmp_path)).table(replace(NOTES, append_only=True))
    ledger.append(notes(STORED_ROWS[0]))
    ledger.append(notes(STORED_ROWS[0]))

    for write in (ledger.replace, ledger.replace_periods, lambda _: ledger.restore(0)):
        with pytest.raises(ValueError, match="can only be added"):
            write(notes(STORED_ROWS[0]))
    assert ledger.read().count() == 2


def test_plain_exports_are_read_only_and_missing_tables_raise(spark, tmp_path):
    warehouse = Warehouse(spark, write_input_files(tmp_path, {}))

    with pytest.raises(ValueError, match="read-only"):
        warehouse.table(HOURS).append(warehouse.read(HOURS))
    with pytest.raises(ValueError, match="read-only"):
        warehouse.table(HOURS).replace(warehouse.table(HOURS).no_rows())
    with pytest.raises(AnalysisException):
        warehouse.read(NOTES)


def test_delimited_round_trip_preserves_all_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        ' "x" ',
        "\\",
        '\\"',
    ]
    texts += ["a\nb", "a\r\nb", "\r", "\n"]
    texts += [
        "#hash",
        "null",
        "\\N",
        "007",
        "1e3",
        "商事 😀",
        "tab\t",
        "a\x00b",
        "\u2028",
        "x" * 100_000,
    ]
    typed_fields = {
        "assigned_sow_hours": 1 / 3,
        "planned_start_date": date(1500, 3, 1),
        "actual_end_date": date(2025, 6, 30),
    }
    rows = [
        make_assignment(text, text, deal_id=text, **typed_fields) for text in texts
    ] + [{}, {}]
    original_df = make_df(spark, ASSIGNMENTS.schema, rows)
    table = Warehouse(spark, str(tmp_path)).table(ASSIGNMENTS)

    write_delimited(original_df, str(tmp_path / "text"))
    insert_text_rows(table, str(tmp_path / "text"))

    assert count_rows(table.read()) == count_rows(original_df)


def test_delimited_round_trip_preserves_leading_bom_in_first_value(spark, tmp_path):
    original_df = make_df(spark, ASSIGNMENTS.schema, [make_assignment("\ufeffP", "")])
    table = Warehouse(spark, str(tmp_path)).table(ASSIGNMENTS)

    write_delimited(original_df, str(tmp_path / "text"))
    insert_text_rows(table, str(tmp_path / "text"))

    assert count_rows(table.read()) == count_rows(original_df)


def test_text_batch_with_one_malformed_line_is_rejected(spark, tmp_path):
    line = "P1,C1,Name,Client,40,2025-04-01,2025-06-30,,,Active,D1,2,2025"
    table = Warehouse(spark, str(tmp_path)).table(ASSIGNMENTS)
    (tmp_path / "sound.csv").write_bytes(f"{line}\r\n".encode())
    insert_text_rows(table, str(tmp_path / "sound.csv"), line_end="\r\n")

    for index, malformed_line in enumerate(
        [
            line + ",1",
            line[:-5],
            line.replace("40", "forty"),
            line.replace("06-30", "06-31"),
        ]
    ):
        (tmp_path / f"{index}.csv").write_text(f"{line}\n{malformed_line}\n")
        with pytest.raises(BatchRefused):
            insert_text_rows(table, str(tmp_path / f"{index}.csv"))

    assert rows_of(table.read(), "planned_end_date", "actual_end_date", "year") == [
        (date(2025, 6, 30), None, 2025)
    ]


def test_insert_text_rows_is_idempotent(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(ASSIGNMENTS)
    csv_path = tmp_path / "rows.csv"
    csv_path.write_text("P1,C1,,,,,,,,,,2,2025\n" * 2)

    assert [insert_text_rows(table, str(csv_path)) for _ in range(2)] == [True, False]
    csv_path.write_text("P2,C1,,,,,,,,,,2,2025\n")
    assert insert_text_rows(table, str(csv_path))

    assert count_rows(table.read(), "project_id") == {("P1",): 2, ("P2",): 1}
