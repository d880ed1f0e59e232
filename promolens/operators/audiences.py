"""How many customers two audience slices share, from stored summaries.

Each slice of each delivery keeps a theta sketch of its customers. Sketches of
later deliveries are added beside the earlier ones and merged when asked, so
no delivery is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SLICED = ("mens", "womens", "customer_location", "newbie", "channel", "campaign")
#: A sketch keeps up to 2^16 customers; its standard error is 0.4 % of the two slices' customers together.
PRECISION = 16


def add_deliveries(rows: DataFrame, path: str, delivery: str | Column, sliced: tuple[str, ...] = SLICED,
                   customer: str = "customer") -> None:
    """Append to the table at ``path`` one summary per ``delivery`` and slice,
    a slice being all rows with one non-null value in one of the columns."""
    columns = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in sliced]))
    key = F.col(delivery) if isinstance(delivery, str) else delivery
    (rows.select(key.alias("delivery"), F.col(customer).alias("_customer"), columns.alias("slice")).where("slice.value is not null")
     .groupBy("delivery", "slice.column", "slice.value").agg(F.theta_sketch_agg("_customer", F.lit(PRECISION)).alias("customers"))
     .write.mode("append").parquet(path))


def audience_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Per pair of different slices in the stored summaries: the customers of
    each and those in both. Slice a comes first by column, then by value.

    Only the summaries are read. Their number follows from the distinct values
    of a few columns, not from the customers. Copies of a delivery change nothing."""
    slices = spark.read.parquet(path).groupBy("column", "value").agg(
        F.theta_union_agg("customers", F.lit(PRECISION)).alias("customers")).checkpoint()
    side = lambda s: slices.select(*[F.col(c).alias(f"{c}_{s}") for c in ("column", "value", "customers")])
    pairs = side("a").join(side("b"), F.struct("column_a", "value_a") < F.struct("column_b", "value_b"))
    size = lambda sketch: F.theta_sketch_estimate(sketch)
    return pairs.select("column_a", "value_a", "column_b", "value_b", size("customers_a").alias("customers_a"),
                        size("customers_b").alias("customers_b"),
                        size(F.theta_intersection("customers_a", "customers_b")).alias("customers_both"))
