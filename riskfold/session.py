"""Session helpers: where jobs store the tables they write.

Jobs that must store a table write it below the cluster's shared
checkpoint folder (``spark.checkpoint.dir`` or the folder given to
``SparkContext.setCheckpointDir``), each run in a fresh sub-folder, so a
run never overwrites or removes data it did not write itself.  Only a
local-mode session without such a folder gets a scratch folder of its
own, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured(spark: SparkSession) -> str | None:
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    return path or spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; on a cluster it must be configured."""
    path = _configured(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskfold-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/riskfold/{job}/{uuid.uuid4().hex}"
