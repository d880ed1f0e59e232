"""Delivery checks on the live feed's part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from promolens.operators.ranking import exclusive_scan

RESENT_SUFFIX = "-resent.csv"


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """One row per delivered file: ``landed_at``, ``row_count``,
    ``conversions``, ``late`` and ``resent``.

    A file is late when some file whose name sorts after it (by code point)
    landed strictly earlier: the earliest landing among later names comes
    from a parallel scan over the files in descending name order. A file is
    resent when its name ends in ``-resent.csv``.
    """
    per_file = feed.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("row_count"),
        F.count_if(F.col("conversion") == 1).alias("conversions"))
    scanned = exclusive_scan(per_file, [F.col("source_file").desc()],
                             {"_earliest_after": ("min", "landed_at")})
    return scanned.select(
        "source_file", "landed_at", "row_count", "conversions",
        F.coalesce(F.col("_earliest_after") < F.col("landed_at"), F.lit(False)).alias("late"),
        F.col("source_file").endswith(RESENT_SUFFIX).alias("resent"))


def feed_landing_gaps(feed: DataFrame) -> DataFrame:
    """Per delivered file: ``previous_file`` (the file just before it in
    name order, null for the first) and ``gap_seconds``, how long after that
    file it landed, negative when it landed first.

    The previous name is the largest earlier name, from a parallel scan over
    the files in name order; its landing time is joined back one row per
    file on each side.
    """
    per_file = feed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    scanned = exclusive_scan(per_file, [F.col("source_file").asc()],
                             {"previous_file": ("max", "source_file")})
    previous = per_file.select(F.col("source_file").alias("previous_file"),
                               F.col("landed_at").alias("_previous_landed_at"))
    return scanned.join(previous, "previous_file", "left").select(
        "source_file", "landed_at", "previous_file",
        ((F.unix_micros("landed_at") - F.unix_micros("_previous_landed_at")) / F.lit(1_000_000.0))
        .alias("gap_seconds"))
