"""Shared storage for intermediate tables, checkpoints and streaming state.

Everything is placed under the session's checkpoint folder, which a cluster
names in ``spark.checkpoint.dir`` (a shared file system). Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local folder only in unconfigured local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {_CONF} to a shared folder for intermediate tables")
            configured = tempfile.mkdtemp(prefix="crease-")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
