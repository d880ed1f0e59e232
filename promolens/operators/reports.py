"""Spend and conversion reports over the campaign table.

Every report is a grouping with a map-side partial aggregate: each task sends
at most one row per group to the shuffle, however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from promolens.operators.transform import sort_key

def converted():
    """Rows with conversion = 1; a null outcome is not a conversion."""
    return F.col("conversion") == 1


def spend_by(df: DataFrame, dims: Iterable[str], measure: str = "spend") -> DataFrame:
    """Total of ``measure`` per group of ``dims``, lowest first.

    Groups are the stored values (a null is a group); the sum skips nulls and
    is null when all are null. Money in ``decimal(10,0)`` sums to
    ``decimal(20,0)``.
    """
    dims = list(dims)
    return (df.groupBy(*dims).agg(F.sum(measure).alias(measure))
            .orderBy(sort_key(measure)))


def spend_by_channel(df: DataFrame) -> DataFrame:
    return spend_by(df, ["channel"])


def spend_by_campaign(df: DataFrame) -> DataFrame:
    return spend_by(df, ["campaign"])


def average_spend_per_conversion(df: DataFrame) -> DataFrame:
    """Mean spend of converted rows per discount amount, ``average_spend``.

    The mean of ``decimal(10,0)`` is ``decimal(14,4)``, rounded half away
    from zero. Campaigns without a conversion are absent.
    """
    return df.where(converted()).groupBy("campaign").agg(F.avg("spend").alias("average_spend"))


def discount_slices(df: DataFrame, dims: Iterable[str] = ("customer_location", "newbie"),
                    threshold: int = 15) -> DataFrame:
    """Per slice, discounts below ``threshold`` against the rest.

    ``low_rate``/``high_rate``: share converted among rows with a known
    outcome; ``low_spend_per_conversion``/``high_spend_per_conversion``: mean
    spend of converted rows; ``lower_wins_rate`` and ``lower_wins_spend``
    flag where the lower discount does better (null when a side is missing).
    Rows with a null campaign are on neither side.
    """
    low = F.col("campaign") < threshold
    high = F.col("campaign") >= threshold
    known = F.col("conversion").isNotNull()

    def rate(side):
        return F.try_divide(F.count_if(side & converted()).cast("double"),
                            F.count_if(side & known).cast("double"))

    def per_conversion(side):
        return F.avg(F.when(side & converted(), F.col("spend").cast("double")))

    out = df.groupBy(*dims).agg(
        F.when(F.count_if(low & known) > 0, rate(low)).alias("low_rate"),
        F.when(F.count_if(high & known) > 0, rate(high)).alias("high_rate"),
        per_conversion(low).alias("low_spend_per_conversion"),
        per_conversion(high).alias("high_spend_per_conversion"))
    return out.withColumns({
        "lower_wins_rate": F.col("low_rate") > F.col("high_rate"),
        "lower_wins_spend": F.col("low_spend_per_conversion") > F.col("high_spend_per_conversion"),
    })


def campaign_scorecard(df: DataFrame) -> DataFrame:
    """One line per discount amount: rows, known outcomes, conversions,
    conversion rate, total spend and average spend per conversion."""
    return scorecard(df, ["campaign"])


def scorecard(df: DataFrame, dims: Iterable[str], *extra) -> DataFrame:
    """The scorecard columns per group of ``dims``, plus any ``extra``
    aggregate columns."""
    return df.groupBy(*dims).agg(
        F.count("*").alias("row_count"),
        F.count("conversion").alias("labelled"),
        F.count_if(converted()).alias("conversions"),
        F.try_divide(F.count_if(converted()).cast("double"), F.count("conversion").cast("double"))
        .alias("conversion_rate"),
        F.sum("spend").alias("total_spend"),
        F.avg(F.when(converted(), F.col("spend"))).alias("average_spend"),
        *extra)
