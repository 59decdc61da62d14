import pytest

from radlens.session import checkpoint_root, job_folder


def test_job_folders_live_under_the_shared_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a = job_folder(spark, "patient_timeline", "/data/feed-a")
    b = job_folder(spark, "patient_timeline", "/data/feed-b")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert a == job_folder(spark, "patient_timeline", "/data/feed-a/")  # stable per input


def test_missing_checkpoint_folder_is_an_error():
    class NoCheckpoints:
        class conf:
            @staticmethod
            def get(key, default=None):
                return default

        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(RuntimeError):
        checkpoint_root(NoCheckpoints())
