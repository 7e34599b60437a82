"""Session-level settings the jobs rely on: shared work folders and logging."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("edgewise")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Saved rank vectors, stream state and default job outputs all live below
    it, so that any executor can read what another one wrote.  Only a
    single-machine session (``local`` master) without the setting gets a
    fresh temporary folder; anywhere else the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="edgewise-work-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on HDFS or S3)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work folder, unique to one run."""
    return f"{shared_dir(spark)}/edgewise/{purpose}/run-{uuid.uuid4().hex}"

