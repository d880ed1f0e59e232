"""One spelling per category, so that strays do not split the reports' groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from promolens.operators.joins import left_join
from promolens.operators.transform import deal_out, drop_duplicates

#: Per column, values (trimmed, lower-case) that mean another one.
SYNONYMS = {"customer_location": {"suburbs": "suburban"}, "channel": {}}
# Up to so many spellings to be replaced are sent to every task.
FEW = 10_000


def spelling_key(value: Column, synonyms: Mapping[str, str]) -> Column:
    """What all spellings of a category share: the text in lower case, without
    Unicode white space at its ends, and with synonyms replaced."""
    key = F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+\z", ""))
    for other, meant in synonyms.items():
        key = F.when(key == other, F.lit(meant)).otherwise(key)
    return key


def harmonize_spellings(df: DataFrame, synonyms: Mapping[str, Mapping[str, str]] = SYNONYMS) -> DataFrame:
    """Replace each value of the columns in ``synonyms`` by the most frequent
    stored spelling of its category (ties go to the first by code point), then
    remove whole-row repeats. Nulls stay.

    Spellings are counted before they are compared, and only those to be
    replaced are joined to the rows. As a category can hold most of the rows, the
    rows stay where they are while the spellings to be replaced are few.
    """
    out = df
    for name, same in synonyms.items():
        counted = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_stray")).agg(
            F.count("*").alias("_rows")).withColumn("_key", spelling_key(F.col("_stray"), same))
        best = counted.groupBy("_key").agg(
            F.min(F.struct((-F.col("_rows")).alias("order"), F.col("_stray").alias("spelling"))).alias("_best"))
        strays = counted.join(best, "_key").select("_stray", F.col("_best.spelling").alias("_usual")).where(
            F.col("_stray") != F.col("_usual"))
        found = strays.limit(FEW + 1).collect()
        if len(found) > FEW:
            joined = left_join(out, strays, name, "_stray")
        else:
            few = df.sparkSession.createDataFrame(found, strays.schema)
            joined = out.join(F.broadcast(few), F.col(name) == F.col("_stray"), "left")
        out = joined.withColumn(name, F.coalesce("_usual", name)).select(*df.columns)
    return drop_duplicates(deal_out(out, df.count(), *df.columns))
