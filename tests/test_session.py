import os

from cadence.session import ensure_checkpoint_dir, fresh_folder, shared_folder


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_folder(spark) == configured.rstrip("/")


def test_fresh_folders_are_new_and_under_the_shared_folder(spark):
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    base = shared_folder(spark)
    assert a != b and a.startswith(base + "/x-") and b.startswith(base + "/x-")
    local = a[len("file:"):] if a.startswith("file:") else a
    assert not os.path.exists(local)


def test_checkpoint_dir_is_kept_when_set(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) == before or before is None
