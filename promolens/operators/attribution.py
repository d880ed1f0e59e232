"""Spend of each customer, split over the records that targeted them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from promolens.functions.money import round_money


def attributed_spend(details: DataFrame, results: DataFrame, dims: tuple[str, ...] = ("channel", "campaign")) -> DataFrame:
    """Per group of ``dims`` among the distinct ``details``: ``records``, and its
    share of the customers' ``conversions`` and ``spend``.

    Each distinct result counts once: it is split equally over its customer's
    records. One more row (``targeted`` false) takes the results of customers
    without a record, so the totals equal those of the results. A shared
    account with many records is one row per group before anything is joined.
    """
    records = details.withColumn("previous_spend", round_money("previous_spend")).distinct()
    held = records.groupBy("customer", *dims).agg(F.count("*").alias("_held"))
    totals = held.groupBy("customer").agg(F.sum("_held").alias("_records"))
    bought = (results.select("customer_id", "conversion", round_money("spend").alias("spend")).distinct()
              .groupBy("customer_id").agg(F.count_if(F.col("conversion") == 1).cast("double").alias("conversions"),
                                          F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("spend")))
    per_record = totals.join(bought, F.col("customer") == F.col("customer_id")).select(
        F.col("customer").alias("_customer"), (F.col("conversions") / F.col("_records")).alias("_conversions"),
        (F.col("spend") / F.col("_records")).alias("_spend"))

    def share(name: str):
        return F.coalesce(F.sum(F.col(f"_{name}") * F.col("_held")), F.lit(0.0)).alias(name)

    targeted = (held.join(per_record, F.col("customer") == F.col("_customer"), "left").groupBy(*dims)
                .agg(F.sum("_held").alias("records"), share("conversions"), share("spend")))
    others = bought.join(totals, F.col("customer_id") == F.col("customer"), "left_anti").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("conversions", "spend")])
    nobody = others.select(F.lit(False).alias("targeted"), *[F.lit(None).cast(details.schema[d].dataType).alias(d) for d in dims],
                           F.lit(0).cast("long").alias("records"), "conversions", "spend")
    return targeted.select(F.lit(True).alias("targeted"), *dims, "records", "conversions", "spend").unionByName(nobody)
