"""The shared work folder: taken from the session, or made only for local sessions."""

import pytest

from feedhouse.session import fresh_dir, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = f"file:{path}/run"


class _Session:
    def __init__(self, master, value=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    assert shared_dir(_Session("yarn", "hdfs:///shared/ckpt/")) == "hdfs:///shared/ckpt"


def test_local_session_without_setting_gets_its_own_folder():
    s = _Session("local[2]")
    first = shared_dir(s)
    assert first.startswith("file:/") and shared_dir(s) == first
    assert fresh_dir(s, "x") != fresh_dir(s, "x")


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("spark://master:7077"))
