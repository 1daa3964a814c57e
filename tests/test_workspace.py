"""Where job outputs go: the shared checkpoint folder, never a machine-local one on a cluster."""

import pytest

from plinth.workspace import fingerprint, job_folder, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master = master
        self.applicationId = "app-1"
        self._conf = _Conf(values)
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, values):
        self.sparkContext = _Context(master, values)
        self.conf = _Conf(values)


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("yarn", {}))


def test_cluster_uses_the_configured_shared_folder():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert shared_root(session) == "hdfs://nn/shared/ckpt"
    assert session.sparkContext.checkpoint == "hdfs://nn/shared/ckpt/rdd-checkpoints"
    folder = job_folder(session, "some job", "/data")
    assert folder.startswith("hdfs://nn/shared/ckpt/plinth/") and folder.endswith(
        "/some_job/" + fingerprint("/data"))


def test_local_mode_falls_back_once_per_application():
    session = _Session("local[2]", {})
    assert shared_root(session) == shared_root(session)
