import pytest

from cardsentry.session import run_dir, work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path + "/registered"


class _Session:
    def __init__(self, value, master):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_setting_wins():
    session = _Session("/shared/ckpt/", "spark://cluster:7077")
    assert work_dir(session) == "/shared/ckpt"
    assert session.sparkContext.folder.startswith("/shared/ckpt")


def test_unset_on_a_cluster_is_an_error():
    with pytest.raises(RuntimeError):
        work_dir(_Session(None, "spark://cluster:7077"))


def test_unset_locally_gets_a_temporary_folder_once():
    session = _Session(None, "local[2]")
    first = work_dir(session)
    assert first.endswith("/registered") and work_dir(session) == first
    assert run_dir(session, "x").startswith(first + "/x-")
