"""Test index lookups on random IDs, where min/max statistics cannot be used to skip files."""

import random
from collections import Counter
from hashlib import md5
from statistics import median

from payladder import Landing, Warehouse
from payladder.jobs import loads, merges
from payladder.sources import id_index
from payladder.sources.schemas import HOURS, TIME_PAGES
from payladder.streaming import Schedule, hours
from tests.building import (
    LOOKUPS,
    count_rows,
    make_time_entry,
    make_df,
    make_logged_hours,
    time_page,
)
from tests.watching import traffic


def random_id(number):
    return md5(str(number).encode()).hexdigest()


def history(spark, start, end):
    """Build logged hours spread over all four quarters, with IDs that match ``random_id``."""
    template_df = make_df(spark, HOURS.schema, [make_logged_hours("P", "A", 1)]).drop(
        "report_id", "quarter"
    )
    ids_df = spark.range(start, end).selectExpr(
        "'CLK_' || md5(string(id)) AS report_id", "id % 4 + 1 AS quarter"
    )
    return ids_df.join(template_df)


def make_hours_batch(spark, numbers):
    return make_df(
        spark,
        HOURS.schema,
        [
            make_logged_hours("P", "A", 2, report_id=f"CLK_{random_id(n)}")
            for n in numbers
        ],
    )


def get_index_runs(warehouse):
    return warehouse.as_of().snapshot.manifest(HOURS.name).index


def test_rows_read_stay_bounded_as_table_grows(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(HOURS)
    rows_read = []

    for previous_size, size in ((0, 50_000), (50_000, 500_000)):
        table.append(history(spark, previous_size, size))
        assert loads.append_new_hours(table, make_hours_batch(spark, [0])) == 0
        with traffic(spark) as metrics:
            existing_ids, new_ids = range(size - 20, size), range(-size, 60 - size)
            assert (
                loads.append_new_hours(
                    table, make_hours_batch(spark, [*existing_ids, *new_ids])
                )
                == 60
            )
        rows_read.append(metrics.rows_read)

    assert (
        max(rows_read) < 2 * 80 * id_index.PAGE_ROWS
        and rows_read[1] < 1.3 * rows_read[0]
    )


def test_stream_reads_stay_bounded_and_late_entries_are_kept(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_index, "TAIL_ROWS", 100)
    landing = Landing(spark, f"{tmp_path}/landing")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.table(HOURS).append(history(spark, -100_000, 0))
    for spec, rows in LOOKUPS.items():
        landing.deliver(spec, make_df(spark, spec.schema, rows).coalesce(1))
    for page_id in range(20):
        ids = map(
            random_id,
            [-1 - page_id, 10 * page_id, *range(20 * page_id, 20 * page_id + 20)],
        )
        page = time_page(
            page_id,
            *(make_time_entry(entry_id, at="2019-01-01T00:00:00Z") for entry_id in ids),
        )
        landing.deliver(
            TIME_PAGES, make_df(spark, TIME_PAGES.schema, [page]).coalesce(1)
        )
    rows_read = []

    def append_with_metrics(table, batch_df):
        with traffic(spark) as metrics:
            loads.append_new_hours(table, batch_df)
        rows_read.append(metrics.rows_read)

    monkeypatch.setattr(hours, "append_new_hours", append_with_metrics)
    hours.stream_time_entries(
        landing, warehouse, Schedule(files_per_batch=1)
    ).awaitTermination()

    assert count_rows(
        warehouse.read(HOURS).filter("year = 2019"), "report_id"
    ) == count_rows(make_hours_batch(spark, range(400)), "report_id")
    assert (
        len(rows_read) == 20
        and max(rows_read[1:]) < 6_000
        and median(rows_read[-5:]) < 1.3 * median(rows_read[1:6])
    )
    assert len(get_index_runs(warehouse)) <= 3


def test_appends_merges_and_restores_match_in_memory_model(
    spark, tmp_path, monkeypatch
):
    for name, value in {"TAIL_ROWS": 12, "PAGE_ROWS": 2, "_PROBES_PER_SCAN": 5}.items():
        monkeypatch.setattr(id_index, name, value)
    warehouse = Warehouse(spark, str(tmp_path))
    rng = random.Random(3)
    ids = [*map(random_id, range(40)), "", "it's \\ ${odd}", "商事" * 99]
    table, expected, snapshots = (
        warehouse.table(HOURS),
        [(None, 1, 0), *[(key, 1, 0) for key in ids[30:] * 2]],
        {},
    )

    def make_hours_df(rows):
        return make_df(
            spark,
            HOURS.schema,
            [
                make_logged_hours("P", "A", h, report_id=key, quarter=q)
                for key, q, h in rows
            ],
        )

    table.append(make_hours_df(expected))
    for step, action in enumerate(
        ["append", "merge", "append", "clear", "append", "restore", "merge", "append"],
        1,
    ):
        snapshots[step] = len(warehouse.history()) - 1, expected
        batch = [
            (key, rng.randint(1, 3), step)
            for key in rng.sample(ids, 30 if step == 7 else 12)
        ]
        if action == "append":
            loads.append_new_hours(table, make_hours_df(batch))
            expected = expected + [
                row for row in batch if row[0] not in {key for key, *_ in expected}
            ]
        elif action == "merge":
            merges.merge_hours(table, make_hours_df(batch))
            expected = batch + [
                row for row in expected if row[0] not in {key for key, *_ in batch}
            ]
        elif action == "clear":
            table.replace_periods(table.no_rows(), [(2025, 1)])
            expected = [row for row in expected if row[1] != 1]
        else:
            version, expected = snapshots[3]
            table.restore(version)
        assert count_rows(
            table.read(), "report_id", "quarter", "logged_hours"
        ) == Counter(expected)
    assert get_index_runs(warehouse)
