"""Where jobs write: fresh folders under the session's checkpoint folder."""

from __future__ import annotations

import os

from pointcluster.session import run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "demo"), run_dir(spark, "demo")
    assert a != b
    assert a.startswith(base) and b.startswith(base)
    assert os.path.isdir(a.removeprefix("file:"))
    assert spark.sparkContext.getCheckpointDir()
