"""Where jobs keep their intermediate and published data.

Jobs write staging copies, published tables and extracts under the shared
folder the cluster names in ``spark.checkpoint.dir``. The session owns that
setting; a local session without one uses its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job data: the session's checkpoint directory."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/widthwise-work")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def extract_path(spark: SparkSession, name: str) -> str:
    """Where a named extract is published; each run replaces the one before."""
    return f"{work_root(spark)}/extracts/{name}"
