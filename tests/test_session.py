"""The shared work folder follows the session's checkpoint setting."""

from __future__ import annotations

import pytest

from parcelspark.session import CHECKPOINT_DIR_KEY, LOCAL_DIR_KEY, shared_dir, work_path


def test_work_paths_live_under_the_configured_folder(spark):
    configured = shared_dir(spark)
    setting = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if setting:
        assert configured == setting.rstrip("/")
    first, second = work_path(spark, "job"), work_path(spark, "job")
    assert first.startswith(configured + "/job-") and second.startswith(configured + "/job-")
    assert first != second


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    master = "local[2]"

    def __init__(self, checkpoint=None):
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, values, checkpoint=None):
        self.conf = _Conf(values)
        self.sparkContext = _Context(checkpoint)


def test_a_configured_folder_is_used_and_not_changed():
    session = _Session({CHECKPOINT_DIR_KEY: "hdfs://shared/checkpoints/"}, "hdfs://shared/checkpoints/x")
    assert shared_dir(session) == "hdfs://shared/checkpoints"
    assert session.conf.values == {CHECKPOINT_DIR_KEY: "hdfs://shared/checkpoints/"}


def test_without_a_setting_one_local_folder_is_made_and_kept():
    session = _Session({})
    first = shared_dir(session)
    assert session.conf.get(LOCAL_DIR_KEY) == first
    assert session.sparkContext.getCheckpointDir() == first
    assert shared_dir(session) == first


def test_a_cluster_needs_the_setting():
    session = _Session({})
    session.sparkContext.master = "spark://host:7077"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_dir(session)
