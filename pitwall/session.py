"""Where jobs keep intermediate tables.

Every intermediate table (prepared entries, loop state, finished ledgers) is
written under the shared folder the cluster names in ``spark.checkpoint.dir``.
Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); a single-machine
    ``local`` session without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/pitwall/{label}-{uuid.uuid4().hex[:12]}"


def home_dir(spark: SparkSession, label: str, data_dir: str) -> str:
    """The one folder for a kind of table made from ``data_dir``; its versions replace each other."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/pitwall/{label}-of-{name}"
