from pathlib import Path
from unittest.mock import Mock

import pytest

from tillroll.workspace import (
    CHECKPOINT_DIR_CONFIG_KEY,
    cached,
    generate_temp_path,
    ensure_checkpoint_dir,
)


def make_session(master, conf):
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_temp_path_uses_configured_checkpoint_dir():
    session = make_session("yarn", {CHECKPOINT_DIR_CONFIG_KEY: "hdfs:///shared/"})
    assert generate_temp_path(session, "job").startswith("hdfs:///shared/tillroll/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        ensure_checkpoint_dir(make_session("yarn", {}))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    assert Path(ensure_checkpoint_dir(make_session("local[2]", {}))).is_dir()


def test_nested_cached_unpersists_only_on_outermost_exit(spark):
    df = spark.range(5)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
