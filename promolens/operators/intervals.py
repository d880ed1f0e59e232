"""How sure the reports' rates and averages are.

A bootstrap repeats a report on many resampled copies of the table. Here
customers are first dealt to a fixed number of cells by a hash and summed up,
in one pass; the copies then draw cells instead of rows. Their cost depends on
the number of cells and groups alone, not on the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from promolens.functions.customers import customer_hash
from promolens.operators.reports import converted


def _poisson(*keys: str) -> Column:
    """A repeatable draw from the Poisson distribution of mean 1 for each value of ``keys``."""
    uniform = F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / F.lit(float(1 << 40))
    below = [sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(12)]
    return F.size(F.filter(F.array(*[F.lit(b) for b in below]), lambda b: b <= uniform))


def report_intervals(campaigns: DataFrame, dims: Iterable[str] = ("campaign",), confidence: float = 0.95,
                     cells: int = 500, copies: int = 400) -> DataFrame:
    """Per group of ``dims``: ``known_outcomes`` (rows with a known outcome),
    ``conversion_rate`` and ``average_spend`` per conversion, each with the
    bounds ``..._low`` and ``..._high`` of its confidence interval.

    All rows of a customer fall into one cell, as their outcomes belong together.
    A null in ``dims`` is a group. A rate without known outcomes, or an average
    without a conversion, is null with its bounds. Groups of fewer than about 30
    conversions get intervals that are too narrow.
    """
    dims = list(dims)
    spent = converted() & F.col("spend").isNotNull()
    sums = campaigns.groupBy(*dims, F.pmod(customer_hash(campaigns), F.lit(cells)).alias("_cell")).agg(
        F.count("conversion").alias("_known"), F.count_if(converted()).alias("_won"), F.count_if(spent).alias("_paid"),
        F.coalesce(F.sum(F.when(spent, F.col("spend").cast("double"))), F.lit(0.0)).alias("_spend"))
    # copy 0 is the table itself
    drawn = (sums.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies))))
             .withColumn("_times", F.when(F.col("_copy") == 0, 1).otherwise(_poisson("_cell", "_copy"))))
    total = lambda name: F.sum(F.col("_times") * F.col(name))
    reports = drawn.groupBy(*dims, "_copy").agg(
        total("_known").alias("_known"), F.try_divide(total("_won").cast("double"), total("_known")).alias("conversion_rate"),
        F.try_divide(total("_spend"), total("_paid")).alias("average_spend"))
    itself, tail = F.col("_copy") == 0, (1 - confidence) / 2

    def with_bounds(name: str) -> list[Column]:
        copy = F.when(~itself, F.col(name))
        return [F.max(F.when(itself, F.col(name))).alias(name), F.percentile(copy, F.lit(tail)).alias(f"{name}_low"),
                F.percentile(copy, F.lit(1 - tail)).alias(f"{name}_high")]

    return reports.groupBy(*dims).agg(F.max(F.when(itself, F.col("_known"))).alias("known_outcomes"),
                                      *with_bounds("conversion_rate"), *with_bounds("average_spend"))
