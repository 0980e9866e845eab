import pytest

from clickpulse.session import checkpoint_root, new_work_dir


class StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("core settings cannot be changed at run time")


class StubContext:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/ctx"


class StubSession:
    def __init__(self, master, values=None):
        self.conf = StubConf(values or {})
        self.sparkContext = StubContext(master)


def test_uses_the_configured_folder():
    s = StubSession("yarn", {"spark.checkpoint.dir": "hdfs://nn/ck/"})
    assert checkpoint_root(s) == "hdfs://nn/ck"
    assert new_work_dir(s, "job").startswith("hdfs://nn/ck/job-")


def test_local_session_without_setting_gets_one_folder():
    s = StubSession("local[2]")
    first = checkpoint_root(s)
    assert first.endswith("/ctx") and checkpoint_root(s) == first


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(ValueError):
        checkpoint_root(StubSession("yarn"))
