"""Helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import SparkSession

#: Text handed to one call of a batch function, in bytes.
BATCH_BYTES = 4 << 20


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file's content (a tokenizer), from any store Spark reads."""
    if "://" not in path:
        path = "file://" + os.path.abspath(path)
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of a text column, or
    one row if that row alone is larger. Rows keep their order."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch[column]).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
