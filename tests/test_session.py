"""The shared work folder comes from the session's checkpoint setting."""

from kestrel.session import checkpoint_dir, work_path


def test_checkpoint_dir_is_the_sessions(spark):
    folder = checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == folder
    assert checkpoint_dir(spark) == folder


def test_work_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_dir(spark) + "/") and b.startswith(checkpoint_dir(spark) + "/")
