"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables and returns a DataFrame. Queries over "the campaign table" read the
table the preparation job publishes from the landed tables (publishing it
first when needed), so their work grows with them.
Queries that write (the published table, reports, models, run logs) put
their folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from promolens.ml import effects, features, retrain, what_if
from promolens.operators import (
    attribution, audiences, contacts, drift, feed_files, intervals, quality, reports, runs, slices, spelling)
from promolens.operators.ranking import exact_auc, exact_quantiles
from promolens.operators.transform import cast_money, preview, recode_values, union_sources
from promolens.plans import prepare
from promolens.plans.report import campaign_report_job as report_job
from promolens.plans.report import report_csv_round_trip as report_round_trip
from promolens.schemas import DETAILS, FEED, FEED_COLUMNS, RESULTS
from promolens.functions.money import round_money
from promolens.sources.landed import (
    DETAILS_APP, DETAILS_WEB, FEED as FEED_TABLE, RESULTS as RESULTS_TABLE, Sources, landed_path, landed_stream)
from promolens.sources.paths import exists, file_fingerprint, qualify
from promolens.sources.tables import read_table, register_table, table_row_count
from promolens.streaming import feed as streams, overdue
from promolens.workspace import fresh_dir, stable_dir

CAMPAIGN_TABLE = "campaigns"


def _sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


# Stored de-duplicated stages of this process: (application, input fingerprint) -> location.
_stages: dict[tuple[str, str], str] = {}


def campaign_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned campaign table, as a lazy plan over the landed tables."""
    s = _sources(spark, folder)
    return prepare.prepare_campaigns(s.web, s.app, s.results)


def counted_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The joined, rounded and de-duplicated rows (twelve columns, before the
    recode and the drop) and the number of ``copies`` of each, stored once per session for a given state of the
    input files (paths, sizes, modification times).

    This is the expensive part of the preparation (the join and the
    de-duplication); the campaign table and the quality checks of the
    de-duplicated rows all read it. When the inputs change, the next call
    stores a new version.
    """
    s = _sources(spark, folder)
    key = _input_key(spark, s)
    path = _stages.get(key)
    if path is None or not exists(spark, f"{path}/_SUCCESS"):
        path = fresh_dir(spark, "campaign-stage")
        prepare.store(prepare.counted_rows(s.web, s.app, s.results), path)
        _stages[key] = path
    return read_table(spark, path)


def distinct_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The stored de-duplicated rows without their numbers of copies."""
    return counted_stage(spark, folder).drop("copies")


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign table for the landed tables in ``folder``: the stored
    de-duplicated stage with the location recoded and ``dm_campaign``
    dropped (a projection, so scans still prune columns and push filters)."""
    return prepare.finish(distinct_stage(spark, folder))


def _input_key(spark: SparkSession, s: Sources) -> tuple[str, str]:
    roots = [landed_path(s.folder, name) for name in (DETAILS_WEB, DETAILS_APP, RESULTS_TABLE)]
    return spark.sparkContext.applicationId, file_fingerprint(spark, roots)


def publish(spark: SparkSession, folder: str, name: str = CAMPAIGN_TABLE) -> prepare.Published:
    """Run the preparation job and bind ``name`` to the new table.

    Each run writes a new version folder and then re-points the name, so the
    name never stands for a partial table and readers of the previous version
    keep their files.
    """
    s = _sources(spark, folder)
    return prepare.publish_campaigns(spark, s.web, s.app, s.results, fresh_dir(spark, "campaign-table"), name)


# Sources, sinks and the published table

def prepare_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare, check, write and register the campaign table; its rows."""
    return publish(spark, folder).table


def harmonize_campaign_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the campaign table with one spelling per location and channel,
    as ``campaigns_harmonized``; its rows."""
    path = fresh_dir(spark, "campaign-table-harmonized")
    prepare.store(spelling.harmonize_spellings(campaigns(spark, folder)), path)
    register_table(spark, f"{CAMPAIGN_TABLE}_harmonized", path)
    return read_table(spark, path)


def campaign_table_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the published table, by SQL on its registered name."""
    published = publish(spark, folder)
    return table_row_count(spark, published.name)


def campaign_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report, written to its folder (replacing the last run) and read back."""
    out = stable_dir(spark, "campaign-report", qualify(spark, folder))
    return report_job(spark, campaigns(spark, folder), out)


def report_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The report as headerless part files in a new folder, read back untyped."""
    return report_round_trip(spark, campaigns(spark, folder), fresh_dir(spark, "report-parts"))


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed table's columns against its declared schema."""
    s = _sources(spark, folder)
    return quality.schema_check(spark, {
        "campaign_details_web": (s.web, DETAILS),
        "campaign_details_app": (s.app, DETAILS),
        "campaign_results": (s.results, RESULTS),
        "campaign_feed": (s.feed, FEED),
    })


# Data quality

def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per column of the landed tables and of the de-duplicated joined rows."""
    s = _sources(spark, folder)
    return quality.null_profile({
        "campaign_details_web": s.web,
        "campaign_details_app": s.app,
        "campaign_results": s.results,
        "campaign_feed": s.feed,
        "campaigns_distinct": distinct_stage(spark, folder),
    })


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row repeats per landed table and in the joined rows before
    de-duplication, whose stored distinct rows carry their number of copies."""
    s = _sources(spark, folder)
    landed = quality.duplicate_count({
        "campaign_details_web": (s.web, None),
        "campaign_details_app": (s.app, None),
        "campaign_results": (s.results, None),
        "campaign_feed": (s.feed, FEED_COLUMNS),
    })
    joined = counted_stage(spark, folder).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("total_rows"), F.count("*").alias("distinct_rows")).select(
        F.lit("campaigns_joined").alias("table_name"), "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"))
    return landed.unionByName(joined)


def union_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Web plus app rows against the combined details rows."""
    s = _sources(spark, folder)
    web, app = prepare.conform_details(s.web, s.app)
    return quality.reconcile_counts({"web": web, "app": app}, union_sources([web, app]))


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How results cover the targeted rows."""
    s = _sources(spark, folder)
    return quality.join_coverage(prepare.combined_details(s.web, s.app), s.results)


def results_without_details(spark: SparkSession, folder: str) -> DataFrame:
    """Results of customers in neither details source."""
    s = _sources(spark, folder)
    return quality.results_without_details(s.results, prepare.combined_details(s.web, s.app))


def repeated_result_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with several results rows, and whether they disagree."""
    s = _sources(spark, folder)
    return quality.repeated_result_keys(s.results, prepare.combined_details(s.web, s.app))


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored spelling of the categorical columns across both details sources."""
    s = _sources(spark, folder)
    return quality.category_value_counts(
        prepare.combined_details(s.web, s.app),
        ["customer_location", "channel", "last_purchase", "dm_campaign"])


def details_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1,000 combined details rows, by customer and then every column."""
    s = _sources(spark, folder)
    details = prepare.combined_details(s.web, s.app)
    return preview(details, 1000, details.columns)


# Reports

def spend_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by(campaigns(spark, folder), ["channel"])


def spend_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by(campaigns(spark, folder), ["campaign"])


def spend_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by(campaigns(spark, folder), ["customer_location"])


def spend_by_channel_and_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by(campaigns(spark, folder), ["channel", "campaign"])


def spend_by_previous_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by(campaigns(spark, folder), ["previous_spend"])


def discount_slices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_slices(campaigns(spark, folder))


def campaign_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_scorecard(campaigns(spark, folder))


def feed_landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered feed file: the file before it by name and how long
    after that file it landed."""
    return feed_files.feed_landing_gaps(_sources(spark, folder).feed)


def stream_feed_landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The same from a stream over the feed's table, kept current as files land."""
    work = fresh_dir(spark, "feed-gaps")
    return streams.landing_gaps(landed_stream(spark, folder, FEED_TABLE), f"{work}/out", f"{work}/checkpoint")


def lower_discount_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Every combination of customer traits, and where a discount below 15 does better."""
    return slices.lower_discount_wins(spelling.harmonize_spellings(campaigns(spark, folder)))


def report_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate and average spend per discount amount, with 95 % confidence intervals."""
    return intervals.report_intervals(campaigns(spark, folder))


def attributed_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What customers really spent, split over channels and discounts, beside
    the total that counts it once per targeting record."""
    s = _sources(spark, folder)
    split = attribution.attributed_spend(prepare.combined_details(s.web, s.app), s.results)
    joined = spend_by_channel_and_campaign(spark, folder).select(
        F.col("channel").alias("_channel"), F.col("campaign").alias("_campaign"), F.col("spend").alias("joined_spend"))
    same = F.col("targeted") & F.col("channel").eqNullSafe(F.col("_channel")) & F.col("campaign").eqNullSafe(F.col("_campaign"))
    return split.join(joined, same, "left").drop("_channel", "_campaign")


def _rounded_feed(spark: SparkSession, folder: str) -> DataFrame:
    feed = cast_money(_sources(spark, folder).feed, prepare.MONEY_COLUMNS)
    return recode_values(feed, "customer_location", prepare.LOCATION_RECODE)


def feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's feed rows have moved from the campaign table's, per column."""
    return drift.feed_drift(campaigns(spark, folder), _rounded_feed(spark, folder))


def previous_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed row with the time and highest discount of the customer's contact before it."""
    return contacts.previous_contact(_sources(spark, folder).feed)


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that any two audience slices share, from summaries stored per delivery."""
    s, path = _sources(spark, folder), f"{fresh_dir(spark, 'audiences')}/summaries"
    audiences.add_deliveries(s.web, path, F.lit(DETAILS_WEB))
    audiences.add_deliveries(s.app, path, F.lit(DETAILS_APP))
    audiences.add_deliveries(s.feed, path, "source_file")
    return audiences.audience_overlap(spark, path)


def overdue_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered feed files that were missing an hour after they were due, by a stream over the feed."""
    work = fresh_dir(spark, "overdue-files")
    return overdue.overdue_files(landed_stream(spark, folder, FEED_TABLE), f"{work}/out", f"{work}/checkpoint")


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How much a high discount raises each customer's chance of buying."""
    return effects.discount_effect(campaigns(spark, folder))


def conversion_by_spend_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard per previous-spend quintile (approximate splits, rank
    error 0.001, as the model buckets spend), with each bucket's spend range;
    which earlier spenders does the campaign move?"""
    rows = features.labelled(campaigns(spark, folder))
    splits = features.approximate_splits(rows, "previous_spend")
    binned = rows.withColumn("bucket", features.bucket_of("previous_spend", splits))
    return reports.scorecard(binned, ["bucket"],
                             F.min("previous_spend").alias("lowest_previous_spend"),
                             F.max("previous_spend").alias("highest_previous_spend")
                             ).orderBy(F.col("bucket").asc_nulls_first())


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered feed file: landing time, rows, conversions, late and resent."""
    return feed_files.feed_file_summary(_sources(spark, folder).feed)


# Machine learning

def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.random_split(features.labelled(campaigns(spark, folder)))


def keyed_train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.keyed_split(features.labelled(campaigns(spark, folder)))


def balance_training_classes(spark: SparkSession, folder: str) -> DataFrame:
    train = keyed_train_validation_split(spark, folder).where(F.col("side") == features.TRAIN)
    return features.balance_classes(train.drop("side"))


def previous_spend_bins(spark: SparkSession, folder: str) -> DataFrame:
    return features.previous_spend_bins(features.labelled(campaigns(spark, folder)))


def previous_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    rows = features.model_rows(campaigns(spark, folder))
    return exact_quantiles(rows, "previous_spend", ["0.2", "0.4", "0.6", "0.8"])


def category_indexes(spark: SparkSession, folder: str) -> DataFrame:
    return features.category_indexes(features.labelled(campaigns(spark, folder)))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_vectors(features.model_rows(campaigns(spark, folder)))


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.scaled_features(features.model_rows(campaigns(spark, folder)))


def score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of previous spend as a score for conversion."""
    return exact_auc(features.model_rows(campaigns(spark, folder)), "conversion", "previous_spend")


# The run log

def rank_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.rank_model_runs(_sources(spark, folder).runs)


def best_run_by_params(spark: SparkSession, folder: str) -> DataFrame:
    return runs.best_run_by_params(_sources(spark, folder).runs)

