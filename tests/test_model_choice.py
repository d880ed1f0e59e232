"""Choosing between models and settings, on customers made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from promolens.ml import  retrain
from promolens.operators.intervals import report_intervals
from promolens.schemas import CAMPAIGN


def customers(spark, n: int, buys: str, seed: int):
    """`n` campaign rows whose chance of buying is the SQL expression `buys`."""
    traits = spark.range(n).withColumns({
        "customer": F.col("id") + seed * 1000000, "last_purchase": F.lit("1 month"),
        "previous_spend": (F.rand(seed) * 500).cast("decimal(10,0)"), "mens": (F.rand(seed + 1) * 2).cast("int"),
        "womens": (F.rand(seed + 2) * 2).cast("int"), "newbie": (F.rand(seed + 3) * 2).cast("int"),
        "customer_location": F.when(F.rand(seed + 4) < 0.5, "Urban").otherwise("Rural"), "channel": F.lit("Web"),
        "campaign": F.lit(5) * (1 + (F.rand(seed + 5) * 5).cast("int"))})
    return traits.withColumn("conversion", (F.rand(seed + 6) < F.expr(buys)).cast("int")).withColumn(
        "spend", (F.col("conversion") * 20).cast("decimal(10,0)")).select(*CAMPAIGN.fieldNames()).checkpoint()


def test_dates_are_split_exactly(spark):
    start = datetime(2026, 1, 1)
    dated = spark.createDataFrame([(start + timedelta(seconds=s),) for s in (0, 69, 70, 71, 100)], "landed_at timestamp")
    early, late = retrain.split_by_date(dated)
    assert (early.count(), late.count()) == (3, 2)


def test_intervals_cover_known_rates(spark):
    """95 % intervals of 120 groups of 500 customers with one known rate, each customer in two rows."""
    once = spark.range(120 * 500).select(
        F.col("id").alias("customer"), (F.col("id") % 120).alias("campaign"), (F.rand(5) < 0.3).cast("int").alias("conversion"),
        (F.rand(6) * 100).alias("spend")).checkpoint()
    rows = once.withColumn("channel", F.explode(F.array(F.lit("Web"), F.lit("App"))))
    got = report_intervals(rows, copies=200).collect()
    assert len(got) == 120 and all(r.known_outcomes == 1000 for r in got)
    assert 0.88 <= sum(r.conversion_rate_low <= 0.3 <= r.conversion_rate_high for r in got) / 120 <= 0.995
    assert 0.88 <= sum(r.average_spend_low <= 50 <= r.average_spend_high for r in got) / 120 <= 0.995
