"""The preparation job: targeting records plus results into one cleaned
campaign table.

Steps, in order: give web ``dm_campaign`` the app's text type; append app
rows to web rows; left-join the month's results on the customer; round money
to whole units; remove whole-row repeats over all twelve columns; recode
``Suburbs`` to ``Suburban``; drop ``dm_campaign``. Repeats are removed before
the recode and the drop, so rows that become equal only through those steps
both remain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from promolens.operators.joins import left_join
from promolens.operators.quality import reconcile_counts
from promolens.operators.transform import (
    cast_money, drop_columns, drop_duplicates, recode_values, union_sources)
from promolens.schemas import DETAILS_COLUMNS
from promolens.sources.tables import register_table, write_table

# The two spellings of one location in the exports; the first becomes the second.
LOCATION_RECODE = {"Suburbs": "Suburban"}
MONEY_COLUMNS = ["previous_spend", "spend"]
# Tells apart the parts in which the join handles a customer with very many rows.
PART = "_part"


def conform_details(web: DataFrame, app: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both details sources with the ten details columns and ``dm_campaign`` as text."""
    def shape(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast("string").alias(c) if c == "dm_campaign" else F.col(c)
                           for c in DETAILS_COLUMNS])
    return shape(web), shape(app)


def combined_details(web: DataFrame, app: DataFrame) -> DataFrame:
    """Every web row, then every app row, repeats kept."""
    return union_sources(conform_details(web, app))


def joined_rows(web: DataFrame, app: DataFrame, results: DataFrame, **join_options) -> DataFrame:
    """Details joined to results with money rounded: the rows just before
    repeats are removed (twelve columns). Money is rounded before the join, so
    that rows equal after it meet in one task."""
    details, outcomes = combined_details(web, app), results.select("customer_id", "conversion", "spend")
    return left_join(cast_money(details, MONEY_COLUMNS[:1]), cast_money(outcomes, MONEY_COLUMNS[1:]),
                     "customer", "customer_id", **join_options)


def distinct_rows(web: DataFrame, app: DataFrame, results: DataFrame, **join_options) -> DataFrame:
    """Joined rows after removing whole-row repeats, before recode and drop."""
    return drop_duplicates(joined_rows(web, app, results, part=PART, **join_options)).drop(PART)


def counted_rows(web: DataFrame, app: DataFrame, results: DataFrame, **join_options) -> DataFrame:
    """The same rows with ``copies``, how often each stood in the joined rows."""
    joined = joined_rows(web, app, results, part=PART, **join_options)
    return joined.groupBy(*joined.columns).agg(F.count("*").alias("copies")).drop(PART)


def finish(distinct: DataFrame) -> DataFrame:
    """Recode the location spelling and drop ``dm_campaign``."""
    return drop_columns(recode_values(distinct, "customer_location", LOCATION_RECODE), ["dm_campaign"])


def prepare_campaigns(web: DataFrame, app: DataFrame, results: DataFrame, **join_options) -> DataFrame:
    """The cleaned campaign table as one lazy plan (eleven columns)."""
    return finish(distinct_rows(web, app, results, **join_options))


def store(table: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the campaign table, replacing what is at ``path``.

    Rows are sorted within each output file by outcome and discount (a local
    sort, no shuffle), so the file statistics let a scan for converted rows
    skip the rest.
    """
    write_table(table.sortWithinPartitions("conversion", "campaign"), path, fmt=fmt)


@dataclass(frozen=True)
class Published:
    """What the publishing job wrote and checked."""

    table: DataFrame
    name: str
    path: str
    web_rows: int
    app_rows: int
    union_rows: int
    joined_rows: int
    distinct_rows: int

    @property
    def repeated_rows(self) -> int:
        return self.joined_rows - self.distinct_rows


def join_row_count(details: DataFrame, results: DataFrame) -> DataFrame:
    """Rows a left join of details to results produces, counted per key.

    Both sides are first reduced to one row per customer, so the count costs
    a shuffle of keys, not of rows, and a heavy key is one row.
    """
    d = details.groupBy(F.col("customer").alias("_k")).agg(F.count("*").alias("_d"))
    r = results.groupBy(F.col("customer_id").alias("_k")).agg(F.count("*").alias("_r"))
    return (d.join(r, "_k", "left")
            .agg(F.coalesce(F.sum(F.col("_d") * F.coalesce(F.col("_r"), F.lit(1))), F.lit(0))
                 .cast("long").alias("joined_rows")))


def publish_campaigns(spark: SparkSession, web: DataFrame, app: DataFrame, results: DataFrame,
                      path: str, name: str = "campaigns", fmt: str = "parquet",
                      **join_options) -> Published:
    """Run the preparation job: check, write and register the campaign table.

    Checks that the union keeps every web and app row and counts the
    repeats it removes, then writes the table at ``path`` (replacing what is
    there, and refusing a location that is also an input) and binds
    ``name`` to it, replacing an earlier binding. With a new ``path`` for each
    run, readers of the earlier version keep their files; ``name`` itself is
    absent for the moment between its two bindings.
    """
    web_c, app_c = conform_details(web, app)
    counts = reconcile_counts({"web": web_c, "app": app_c}, union_sources([web_c, app_c])).first()
    if not counts["balanced"]:
        raise AssertionError(f"union lost or gained rows: {counts.asDict()}")
    joined = join_row_count(union_sources([web_c, app_c]), results).first()["joined_rows"]

    table = prepare_campaigns(web, app, results, **join_options)
    store(table, path, fmt=fmt)
    register_table(spark, name, path, fmt=fmt)
    published = spark.table(name)
    distinct = published.count()
    return Published(published, name, path, counts["web_rows"], counts["app_rows"],
                     counts["union_rows"], joined, distinct)
