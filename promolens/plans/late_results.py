"""Merging a late delivery of results into the published campaign table.

Only customers in the late delivery are prepared again, from their details and
all their results so far; everyone else's rows are taken over as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from promolens.operators.joins import left_join
from promolens.operators.transform import deal_out
from promolens.plans.prepare import prepare_campaigns, store
from promolens.schemas import FEED_COLUMNS
from promolens.sources.tables import read_table, register_table


def merge_late_results(published: DataFrame, web: DataFrame, app: DataFrame, results: DataFrame,
                       late: DataFrame) -> DataFrame:
    """The campaign table over all ``results`` (the ``late`` ones included), plus
    ``revised``: whether ``published`` held no row equal on all eleven columns.

    Merging a delivery again changes no row. Late results of customers without
    details add nothing.
    """
    customers = late.select(F.col("customer_id").alias("_late")).distinct().withColumn("_named", F.lit(True))
    # left_join spreads customers with very many rows
    theirs = left_join(results, customers, "customer_id", "_late", matched_only=True).drop("_named")
    renewed = prepare_campaigns(web, app, theirs, matched_only=True).select(*FEED_COLUMNS)
    held = left_join(published.select(*FEED_COLUMNS), customers, "customer", "_late")
    # Equal rows of both versions meet once; each row stays as often as its version has it.
    both = held.select(*FEED_COLUMNS, F.lit(1).alias("_old"), F.when(F.col("_named"), 0).otherwise(1).alias("_kept")).unionByName(
        renewed.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_kept")))
    merged = deal_out(both, published.count(), *FEED_COLUMNS).groupBy(*FEED_COLUMNS).agg(
        F.sum("_kept").cast("int").alias("_copies"), (F.max("_old") == 0).alias("revised")).where("_copies > 0")
    return merged.select(*FEED_COLUMNS, "revised", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).drop("col")


def publish_late_results(spark: SparkSession, name: str, web: DataFrame, app: DataFrame, results: DataFrame,
                         late: DataFrame, path: str) -> DataFrame:
    """Merge ``late`` into the table registered as ``name``, write the new
    version at ``path``, bind the name to it and return it."""
    store(merge_late_results(spark.table(name), web, app, results, late), path)
    register_table(spark, name, path)
    return read_table(spark, path)
