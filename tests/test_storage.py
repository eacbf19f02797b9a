"""Where intermediate tables go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ledgerlake import storage


class _Context:
    """A stand-in for a session's context without a checkpoint folder."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def _session(master):
    return SimpleNamespace(sparkContext=_Context(master), conf=SimpleNamespace(get=lambda key, default: default))


def test_a_single_process_gets_a_folder_of_its_own():
    spark = _session("local[4]")
    assert storage.checkpoint_root(spark) == storage.checkpoint_root(spark) == spark.sparkContext.folder


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_must_name_a_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(_session(master))
