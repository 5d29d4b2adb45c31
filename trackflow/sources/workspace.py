"""Where jobs write: folders under the cluster's shared checkpoint directory.

Every job writes its outputs (catalogue versions, snapshots, published files) before it hands
back a DataFrame that reads them, so results never depend on recomputing a long lineage. The root
is the session's ``spark.checkpoint.dir``, which a cluster points at shared storage. Only a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set on local sessions that lack one."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running trackflow jobs")
        root = tempfile.mkdtemp(prefix="trackflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one run of ``job``."""
    return f"{shared_root(spark)}/trackflow/{job}/{uuid.uuid4().hex}"
