"""Listing a landing folder as a table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F


def file_inventory(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per file directly in ``folder`` whose name matches ``pattern``.

    Columns ``path``, ``size`` (bytes) and ``modified_at``, as the file system
    reports them in one listing, empty files and names that begin with ``_``
    or ``.`` included. No content is read. Files in subfolders are left out.
    """
    jvm = spark.sparkContext._jvm
    literal = re.sub(r"([\\\[\]{}*?^])", r"\\\1", folder)  # only names are matched
    found = jvm.org.apache.hadoop.fs.Path(literal, pattern)
    entries = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or []
    rows = [(e.getPath().toString(), e.getLen(), e.getModificationTime()) for e in entries if e.isFile()]
    return (spark.createDataFrame(rows, "path string, size long, millis long")
            .select("path", "size", F.timestamp_millis("millis").alias("modified_at")))
