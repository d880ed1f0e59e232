"""How far the live feed's rows have moved from the past campaign's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from promolens.operators.ranking import exclusive_scan

CATEGORIES = ("mens", "womens", "customer_location", "newbie", "channel", "campaign", "conversion")
AMOUNT = "previous_spend"


def _amount_drift(past: DataFrame, live: DataFrame) -> DataFrame:
    """Per day, the largest distance between the two distributions of amounts.

    Between two amounts of a day only the past share grows, so the distance is
    largest at one of the day's amounts or just below one. Amounts are whole
    units and counted first, so a day has few of them."""
    old = past.where(F.col("value").isNotNull()).select("value", F.col("n").alias("_past"), F.lit(0).alias("_live"))
    new = live.where(F.col("value").isNotNull())
    values = old.union(new.select("value", F.lit(0), F.lit(1)).distinct()).groupBy("value").agg(F.sum("_past").alias("_past"))
    below = exclusive_scan(values, [F.col("value").asc()], {"_below": ("sum", "_past")}, totals=True)
    day = Window.partitionBy("landing_date")
    so_far = day.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    joined = new.join(below, "value").withColumns({"_upto": F.sum("n").over(so_far), "_all": F.sum("n").over(day)})
    apart = lambda past_rows, live_rows: F.abs(F.try_divide(past_rows, F.col("_below_all")) - live_rows / F.col("_all"))
    largest = F.greatest(apart(F.col("_below") + F.col("_past"), F.col("_upto")), apart(F.col("_below"), F.col("_upto") - F.col("n")))
    return joined.groupBy("landing_date").agg(F.max(largest).alias("drift"),
                                              F.sum(F.when(F.col("_past") == 0, F.col("n")).otherwise(0)).alias("unseen_rows"))


def _category_drift(past: DataFrame, live: DataFrame) -> DataFrame:
    """Per day and column, half the summed distance between the shares of each value."""
    known = past.withColumn("_all_past", F.sum("n").over(Window.partitionBy("column_name"))).select(
        F.col("column_name").alias("_column"), F.col("value").alias("_value"), (F.col("n") / F.col("_all_past")).alias("_share"))
    has_past = known.select("_column").distinct().withColumnRenamed("_column", "column_name").withColumn("_any", F.lit(True))
    own = F.col("n") / F.sum("n").over(Window.partitionBy("landing_date", "column_name"))
    joined = live.withColumn("_own", own).join(
        known, (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left")
    share = F.coalesce("_share", F.lit(0.0))
    # past values that a day lacks differ by their whole share
    apart = (F.sum(F.abs(share - F.col("_own"))) + 1 - F.sum(share)) / 2
    unseen = F.col("_share").isNull() & F.col("value").isNotNull()
    found = joined.groupBy("landing_date", "column_name").agg(apart.alias("_drift"), F.sum(F.when(unseen, F.col("n")).otherwise(0)).alias("unseen_rows"))
    return found.join(has_past, "column_name", "left").select(
        "landing_date", "column_name", F.when(F.col("_any"), F.greatest("_drift", F.lit(0.0))).alias("drift"), "unseen_rows")


def feed_drift(past: DataFrame, live: DataFrame) -> DataFrame:
    """One row per day of ``landed_at`` and column: ``live_rows``, ``drift`` from
    0 (as in the past) to 1, and ``unseen_rows`` with a value the past never had.

    Only rows with a known outcome count. Categories are compared value by
    value, null included; ``previous_spend`` by its distribution, nulls left
    out. Drift is null where a side has no rows to compare. Both tables are
    reduced to counts per value before anything is joined.
    """
    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        columns = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                      for c in CATEGORIES]))
        return rows.select(*keys, columns.alias("_c")).groupBy(*keys, "_c.column_name", "_c.value").agg(F.count("*").alias("n"))

    def amounts(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, F.col(AMOUNT).alias("value")).agg(F.count("*").alias("n"))

    past = past.where(F.col("conversion").isNotNull())
    live = live.where(F.col("conversion").isNotNull()).withColumn("landing_date", F.to_date("landed_at"))
    days = live.groupBy("landing_date").agg(F.count("*").alias("live_rows"))
    by_amount = _amount_drift(amounts(past), amounts(live, "landing_date")).withColumn("column_name", F.lit(AMOUNT))
    found = _category_drift(counted(past), counted(live, "landing_date")).unionByName(by_amount)
    names = F.explode(F.array(*[F.lit(c) for c in (AMOUNT, *CATEGORIES)]))
    return days.withColumn("column_name", names).join(found, ["landing_date", "column_name"], "left").select(
        "landing_date", "column_name", "live_rows", "drift", F.coalesce("unseen_rows", F.lit(0)).cast("long").alias("unseen_rows"))
