"""File-system paths, qualified the way Spark reports them."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession, functions as F


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path)).rstrip("/")


def _normal(uri: str) -> str:
    # file:/a, file:///a and /a name the same local file.
    for prefix in ("file://", "file:"):
        if uri.startswith(prefix):
            uri = uri[len(prefix):]
            break
    return "/" + uri.lstrip("/").rstrip("/")


def is_inside(path: str, folder: str) -> bool:
    """True when ``path`` is ``folder`` or lies below it."""
    p, f = _normal(path), _normal(folder)
    return p == f or p.startswith(f + "/")


def file_fingerprint(spark: SparkSession, roots: list[str]) -> str:
    """A digest of every file under ``roots``: location, size and
    modification time, to tell whether inputs changed since a table was
    derived from them. Spark lists the files and adds up their hashes; no
    content is read."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(roots)
               .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    files, total = listing.agg(F.count("*"), F.sum("file")).first()
    return f"{files}-{total}"


def foreign_file(spark: SparkSession, folder: str, own: str) -> str | None:
    """A name directly in ``folder`` that the pattern ``own`` does not match;
    None when there is none or no such folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not re.fullmatch(own, name):
            return name
    return None


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
