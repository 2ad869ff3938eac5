"""Performance tests for large batches and tables: rows read, shuffled and written, and task skew."""

import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from payladder import Landing, Warehouse
from payladder.jobs import merges
from payladder.operators import audits
from payladder.relational import grouping
from payladder.sources.schemas import HOURS, INPUT_TABLES, TIME_PAGES
from payladder.sources.scratch import counted
from tests.building import make_df, make_logged_hours
from tests.watching import traffic

SERIAL = "string(1000000 + id)"
RANDOM = "md5(string(id))"


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast threshold so a few thousand IDs exceed it, as millions would on a cluster."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, "32k")
    yield
    spark.conf.set(config_key, original_threshold)


def timesheets(spark, start, end, id_expr=SERIAL, hours=1):
    """Generate one timesheet row per ID in [start, end), spread across all four quarters of a year."""
    template_df = make_df(
        spark, HOURS.schema, [make_logged_hours("P", "A", hours)]
    ).drop("report_id", "quarter")
    ids_df = spark.range(start, end).selectExpr(
        f"{id_expr} AS report_id", "id % 4 + 1 AS quarter"
    )
    return ids_df.join(template_df.hint("broadcast"))


def count_rows_by_hours(df):
    return dict(df.groupBy("logged_hours").count().collect())


def test_merge_skips_index_build_when_batch_is_too_large_to_probe(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(HOURS)
    table.append(timesheets(spark, 0, 40_000, RANDOM))

    with traffic(spark) as metrics:
        merges.merge_hours(table, timesheets(spark, 25_000, 50_000, RANDOM, hours=2))

    assert count_rows_by_hours(table.read()) == {1: 25_000, 2: 25_000}
    assert metrics.rows_written == 50_000


def test_due_requests_are_balanced_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    landing = Landing(spark, str(tmp_path))
    ledger = {}
    # Generate pages with dummy payloads. Each file covers one contiguous time range.
    page_exprs = (
        "id AS page_id",
        "timestamp_seconds(id) AS fetched_at",
        "repeat('x', 2200) AS body",
    )
    landing.deliver(
        TIME_PAGES, spark.range(4_000, numPartitions=4).selectExpr(*page_exprs)
    )

    for start, end in ((0, 800), (800, 1_600)):
        requests_df, _, ledger = landing.unread(
            TIME_PAGES, ledger, datetime.fromtimestamp(end - 1, UTC)
        )
        rows = requests_df.selectExpr(
            "page_id", "spark_partition_id() AS task"
        ).collect()

        assert sorted(row.page_id for row in rows) == list(range(start, end))
        assert max(Counter(row.task for row in rows).values()) < 300


def test_merge_shuffles_new_ids_once_for_lookup_and_once_for_write(
    spark, tmp_path, small_broadcasts
):
    table = Warehouse(spark, str(tmp_path)).table(HOURS)
    table.append(timesheets(spark, 0, 10_000))

    with traffic(spark) as metrics:
        merges.merge_hours(table, timesheets(spark, 9_900, 40_000, hours=2))

    assert count_rows_by_hours(table.read()) == {1: 9_900, 2: 30_100}
    assert metrics.rows_shuffled < 30_100 + 40_000 + 1_000


def test_bulk_lookup_of_sequential_ids_uses_single_scan(
    spark, tmp_path, small_broadcasts
):
    table = Warehouse(spark, str(tmp_path)).table(HOURS)
    table.append(timesheets(spark, 0, 30_000))
    table.append(timesheets(spark, 30_000, 60_000, hours=2))

    with counted(timesheets(spark, 35_000, 65_000)) as (keys_df, _), traffic(
        spark
    ) as metrics:
        assert count_rows_by_hours(table.rows_for(keys_df, ["report_id"])) == {
            2: 25_000
        }

    assert (
        metrics.rows_read < 31_000 and metrics.rows_shuffled < 30_000 + 25_000 + 1_000
    )


def test_key_audit_scales_partitions_with_table_size_and_preaggregates_hot_keys(
    spark, monkeypatch, capsys
):
    monkeypatch.setitem(vars(grouping), "KEYS_PER_TASK", 2_000)
    tables = {
        spec.name: make_df(spark, spec.schema, []).limit(0) for spec in INPUT_TABLES
    }
    id_expr = "CASE WHEN id < 10000 THEN NULL WHEN id < 25000 THEN 'hot' ELSE string(id % 14900) END"
    tables[HOURS.name] = timesheets(spark, 0, 40_000, id_expr)

    checks_df = audits.key_integrity_audit(tables)
    checks_df.explain()
    with traffic(spark) as metrics:
        counts_by_check = {
            check: tuple(counts)
            for table, check, *counts in checks_df.collect()
            if table == HOURS.name
        }

    assert (counts_by_check["null_key"], counts_by_check["repeated_key"]) == (
        (40_000, 10_000),
        (40_000, 14_999 + 100),
    )
    assert re.search(r"hashpartitioning\(report_id#\d+, 20\)", capsys.readouterr().out)
    assert metrics.rows_shuffled < 16_000
