"""Column expressions over words: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WHITE = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"


def trimmed(text: Column) -> Column:
    return F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE))


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    inner = trimmed(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAP))


def runs(items: Column, length: int) -> Column:
    """Every run of `length` consecutive items as a struct, in order. `items`
    must be a plain column: the expression names it often."""
    count = F.greatest(F.size(items) - (length - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(items, k + 1, count) for k in range(length)])


def run_hashes(items: Column, length: int) -> Column:
    """A 64-bit hash of each run of `length` consecutive items."""
    return F.transform(runs(items, length), lambda run: F.xxhash64(run))
