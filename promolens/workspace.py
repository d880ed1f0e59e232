"""Where jobs put the folders they create.

Jobs write tables, reports, checkpoints and models under the shared folder
that the cluster names in ``spark.checkpoint.dir``, never under a
machine-local temporary folder: every executor and a restarted driver must
see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every node can reach."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/promolens/{label}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, label: str, *parts: str) -> str:
    """A folder path that is the same on every call with the same arguments."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, "/".join(parts)).hex[:12]
    return f"{shared_root(spark)}/promolens/{label}-{key}"
