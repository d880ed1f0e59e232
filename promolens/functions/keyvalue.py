"""Lookups in ``array<struct<key, value>>`` columns, as the run log stores
its tags, parameters and metrics."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def kv_lookup(column: str, key: str) -> Column:
    """Value of the first entry whose key equals ``key``; null when absent."""
    return F.get(F.filter(F.col(column), lambda e: e["key"] == F.lit(key)), 0)["value"]


def kv_int(column: str, key: str) -> Column:
    """``kv_lookup`` read as an integer; null when absent or not a number."""
    return kv_lookup(column, key).try_cast("int")
