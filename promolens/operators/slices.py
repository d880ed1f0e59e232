"""Slices of customers for whom a lower discount does better.

Testing every combination of traits finds some such slices by chance alone, so
each is tested for significance and the results are adjusted for their number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from promolens.operators.ranking import exclusive_scan

TRAITS = ("mens", "womens", "customer_location", "newbie", "channel")
MEASURES = ("conversion", "spend")
EXACT = "decimal(38,0)"


def compare_discounts(campaigns: DataFrame, traits: Sequence[str] = TRAITS, measures: Sequence[str] = MEASURES,
                      threshold: int = 15, least_rows: int = 30) -> DataFrame:
    """Per slice and measure, the mean under discounts below ``threshold`` and
    from it up, and ``z``, their difference in standard errors.

    A slice fixes any subset of ``traits``, even none; ``fixed_columns`` names
    them. Rows with a null measure or campaign are left out. Both sides need
    ``least_rows`` rows, and one of them differing values. Measures are whole
    numbers: they are added up exactly, once per combination of all traits, and
    every coarser slice is added up from these few rows.
    """
    low = F.col("campaign") < threshold
    sums = {}
    for m in measures:
        value = F.col(m).cast("decimal(10,0)")
        for side, there in (("low", low), ("high", ~low)):
            kept = F.when(there, value)
            sums |= {f"{m}_{side}_n": F.count(kept), f"{m}_{side}_s": F.sum(kept.cast(EXACT)),
                     f"{m}_{side}_q": F.sum((kept * kept).cast(EXACT))}
    finest = campaigns.groupBy(*traits).agg(*[F.coalesce(e, F.lit(0)).cast(EXACT).alias(n) for n, e in sums.items()])
    cubed = finest.cube(*traits).agg(*[F.sum(n).cast(EXACT).alias(n) for n in sums],
                                     *[F.grouping(t).alias(f"_any_{t}") for t in traits])
    fixed = F.concat_ws(",", *[F.when(F.col(f"_any_{t}") == 0, F.lit(t)) for t in traits])
    sides = ("low", "high")
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), *[
        F.col(f"{m}_{side}_{part}").alias(f"{side}_{part}") for side in sides for part in "nsq"]) for m in measures]))
    rows = cubed.select(fixed.alias("fixed_columns"), *traits, each.alias("of")).select("fixed_columns", *traits, "of.*")
    rows = rows.where((F.col("low_n") >= least_rows) & (F.col("high_n") >= least_rows))

    def mean(side: str):
        return F.col(f"{side}_s").cast("double") / F.col(f"{side}_n").cast("double")

    def squared_error(side: str):  # sample variance over the number of rows
        n, s, q = (F.col(f"{side}_{part}") for part in "nsq")
        spread = (n * q).cast(EXACT) - (s * s).cast(EXACT)
        return spread.cast("double") / (n * n * (n - 1)).cast("double")

    return (rows.withColumn("_error", squared_error("low") + squared_error("high")).where(F.col("_error") > 0)
            .select("fixed_columns", *traits, "measure", mean("low").alias("low_mean"), mean("high").alias("high_mean"),
                    ((mean("low") - mean("high")) / F.sqrt("_error")).alias("z")))


def adjust_for_chance(tests: DataFrame, p_value: str = "p_value", q_value: str = "q_value") -> DataFrame:
    """Add ``q_value``, the p-value adjusted by Benjamini and Hochberg's
    procedure over all rows. Equal p-values are adjusted alike."""
    tied = tests.groupBy(F.col(p_value).alias("_p")).agg(F.count("*").alias("_n"))
    ranked = exclusive_scan(tied, [F.col("_p").asc()], {"_less": ("sum", "_n")}, totals=True).withColumn(
        "_own", F.col("_p") * F.col("_less_all") / (F.col("_less") + F.col("_n")))
    adjusted = exclusive_scan(ranked.select("_p", "_own"), [F.col("_p").desc()], {"_above": ("min", "_own")})
    return tests.join(adjusted.select("_p", F.least("_own", "_above", F.lit(1.0)).alias(q_value)),
                      F.col(p_value) == F.col("_p")).drop("_p")


def lower_discount_wins(campaigns: DataFrame, most_false: float = 0.05, **options) -> DataFrame:
    """``compare_discounts`` with ``p_value`` (chance of a larger ``z`` without
    any difference), ``q_value`` and ``lower_wins``. Of the slices marked as won
    by the lower discount, a share of ``most_false`` is expected to be chance."""
    @F.arrow_udf("double")
    def upper_tail(z: pa.Array) -> pa.Array:
        return pa.array([math.erfc(x / math.sqrt(2)) / 2 for x in z.to_pylist()], pa.float64())

    tests = compare_discounts(campaigns, **options).withColumn("p_value", upper_tail("z")).checkpoint()
    return adjust_for_chance(tests).withColumn("lower_wins", F.col("q_value") <= most_false)
