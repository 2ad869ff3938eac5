"""Tests for batch logs and the compaction of their batches into sorted runs."""

from pathlib import Path

import pytest

from payladder.sources import batches, files
from payladder.sources.batches import BatchLog, iter_covering_ranges
from payladder.sources.schemas import INTEGER, columns
from tests.building import count_rows


@pytest.fixture
def log(spark, tmp_path, monkeypatch):
    """Return a five-batch log with a merge fan-in of 2, including an empty batch, a null key and a duplicate row."""
    monkeypatch.setattr(batches, "FAN_IN", 2)
    log = BatchLog(spark, str(tmp_path), columns(key=INTEGER))
    for batch_id, keys in enumerate(["3, 1", "", "NULL, 3, 3", "2", "1"]):
        log.write(
            spark.sql(f"SELECT explode(CAST(array({keys}) AS ARRAY<BIGINT>)) AS key"),
            batch_id,
        )
    return log


def get_input_dirs(df):
    return {Path(file).parent.name for file in df.inputFiles()}


@pytest.mark.parametrize(
    ("count", "runs"),
    [(0, 0), (1, 1), (7, 7), (8, 1), (9, 2), (63, 14), (64, 1), (100_000, 12)],
)
def test_covering_ranges_include_each_batch_once_in_few_runs(count, runs):
    ranges = list(iter_covering_ranges(count))

    assert [batch_id for batch_range in ranges for batch_id in batch_range] == list(
        range(count)
    )
    assert len(ranges) == runs


def test_merged_runs_preserve_batch_rows(log):
    for batch_id in range(6):
        assert count_rows(log.merged_before(batch_id, "key")) == count_rows(
            log.before(batch_id)
        )

    assert get_input_dirs(log.merged_before(5, "key")) == {
        *get_input_dirs(log.merged_before(4, "key")),
        "batch=4",
    }
    assert len(get_input_dirs(log.merged_before(4, "key"))) == 1


def test_interrupted_merge_is_retried(log, monkeypatch):
    def fail_write(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "write_note", fail_write)
        log.merged_before(4, "key")

    assert count_rows(log.merged_before(4, "key")) == count_rows(log.before(4))


def test_merge_applies_reducer_to_merged_runs(log):
    merged_df = log.merged_before(5, "key", lambda df: df.distinct())

    assert count_rows(merged_df) == {(None,): 1, (1,): 2, (2,): 1, (3,): 1}
