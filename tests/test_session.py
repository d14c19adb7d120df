"""Where jobs put their files: the shared checkpoint folder, never a local one on a cluster."""

from __future__ import annotations

import pytest

from storagebench import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder + "/generated-subfolder"


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_wins():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert session.shared_root(s) == "hdfs://nn/shared/ckpt"
    assert session.work_dir(s, "bench", "x") == "hdfs://nn/shared/ckpt/storagebench/bench/x"


def test_context_checkpoint_folder_is_used_when_conf_is_missing():
    s = _Session("k8s://api", checkpoint="s3a://bucket/ckpt/2f1c")
    assert session.shared_root(s) == "s3a://bucket/ckpt"


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        session.shared_root(_Session("yarn"))


def test_local_session_gets_its_own_folder_once():
    s = _Session("local[4]")
    first = session.shared_root(s)
    assert first == session.shared_root(s)
    assert s.sparkContext.getCheckpointDir().startswith(first)
    assert session.new_run_dir(s, "job") != session.new_run_dir(s, "job")
