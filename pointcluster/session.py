"""Where jobs keep their outputs and checkpoints.

Every job that writes (staged text, clean tables, stream checkpoints) writes
under the shared folder the cluster names in ``spark.checkpoint.dir``, so that
outputs and checkpoints survive the loss of any executor. Each run takes a
fresh sub-folder and never removes anything it did not create.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNS = "pointcluster-runs"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be on shared storage.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    one (a single machine, as in tests) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a unique sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="pointcluster-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/{_RUNS}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
