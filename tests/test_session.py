"""Stored tables go to fresh folders below the configured shared folder."""

from riskfold.session import new_run_dir, shared_dir


def test_run_folders_are_fresh_and_shared(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
