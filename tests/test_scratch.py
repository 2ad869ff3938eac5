"""Test scratch directory placement. Sessions with other masters are mocked because only one can run at a time."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from payladder.sources.scratch import create_scratch_dir


def make_stub_session(spark, master, checkpoint_dir):
    session = Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )
    context = session.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return session


def test_scratch_dirs_are_unique_and_under_cluster_checkpoint_dir(spark, tmp_path):
    cluster_session = make_stub_session(spark, "yarn", str(tmp_path))

    scratch_dirs = {Path(create_scratch_dir(cluster_session)) for _ in range(2)}

    assert len(scratch_dirs) == 2
    assert scratch_dirs == set(tmp_path.iterdir())
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_falls_back_to_temp_dir_only_in_local_mode(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))

    assert Path(
        create_scratch_dir(make_stub_session(spark, "local[2]", None))
    ).is_relative_to(tmp_path)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(make_stub_session(spark, "yarn", None))
