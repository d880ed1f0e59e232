"""The preparation job and its reports on seven hand-made rows: repeats,
both spellings of a location, a sparse code column whose type differs by
source, and unmatched keys on both sides of the join."""

from __future__ import annotations

from decimal import Decimal

import pytest

from promolens.operators import quality, reports
from promolens.operators.transform import union_sources
from promolens.plans import prepare

DETAILS = ("customer bigint, last_purchase string, previous_spend double, mens int, womens int, "
           "customer_location string, newbie int, channel string, campaign int")


@pytest.fixture(scope="module")
def sources(spark):
    web = spark.createDataFrame([
        (1, "2 months", 100.5, 1, 0, "Suburbs", 0, "Web", 10, None),
        (2, "5 months", 20.4, 0, 1, "Urban", 1, "Web", 10, 7),
        (2, "5 months", 20.4, 0, 1, "Urban", 1, "Web", 10, 7),
        (3, "1 months", 55.0, 1, 1, None, 0, "Web", 15, None),
    ], DETAILS + ", dm_campaign int")
    app = spark.createDataFrame([
        (4, "3 months", 9.5, 0, 1, "Rural", 1, "App", 15, "dm1"),
        (5, "9 months", 70.0, 1, 0, "Suburbs", 0, "App", 10, None),
        (5, "9 months", 70.0, 1, 0, "Suburban", 0, "App", 10, None),
    ], DETAILS + ", dm_campaign string")
    results = spark.createDataFrame([
        (1, 1, 10.5), (2, 1, 20.4), (4, 0, 0.0), (5, 1, 30.0), (99, 1, 500.0),
    ], "customer_id bigint, conversion int, spend double")
    return web, app, results


def test_union_keeps_repeats_and_conforms_code_column(sources):
    web, app, _ = sources
    combined = prepare.combined_details(web, app)
    assert combined.count() == 7
    assert dict(combined.dtypes)["dm_campaign"] == "string"
    assert sorted(r.dm_campaign for r in combined.collect() if r.dm_campaign) == ["7", "7", "dm1"]
    counts = quality.reconcile_counts({"web": web, "app": app}, union_sources(
        prepare.conform_details(web, app))).first()
    assert (counts.web_rows, counts.app_rows, counts.union_rows, counts.balanced) == (4, 3, 7, True)


@pytest.mark.parametrize("hot_key_rows", [None, 1])
def test_left_join_and_rounding(sources, hot_key_rows):
    web, app, results = sources
    joined = prepare.joined_rows(web, app, results, hot_key_rows=hot_key_rows, sample_fraction=1.0)
    rows = joined.collect()
    assert len(rows) == 7
    assert {r.customer for r in rows} == {1, 2, 3, 4, 5}
    three = [r for r in rows if r.customer == 3][0]
    assert three.conversion is None and three.spend is None
    spend = {r.customer: (r.previous_spend, r.spend) for r in rows}
    assert spend[1] == (Decimal(101), Decimal(11))
    assert spend[2] == (Decimal(20), Decimal(20))
    assert spend[4] == (Decimal(10), Decimal(0))
    assert quality.duplicate_stats(joined).first().repeated_rows == 1


def test_prepare_removes_repeats_before_recode(sources):
    web, app, results = sources
    table = prepare.prepare_campaigns(web, app, results)
    rows = table.collect()
    assert len(rows) == 6
    assert [r.customer for r in rows].count(5) == 2
    assert "dm_campaign" not in table.columns
    locations = {r.customer: r.customer_location for r in rows}
    assert locations[1] == "Suburban" and locations[3] is None
    assert all(r.customer_location != "Suburbs" for r in rows)


def test_null_share_counts_from_one_table(sources):
    web, app, results = sources
    profile = quality.null_profile_of(prepare.distinct_rows(web, app, results), "campaigns_distinct")
    dm = profile.where("column_name = 'dm_campaign'").first()
    assert (dm.null_rows, dm.total_rows) == (4, 6)


def test_reports(sources):
    web, app, results = sources
    table = prepare.prepare_campaigns(web, app, results)
    by_channel = [(r.channel, r.spend) for r in reports.spend_by_channel(table).collect()]
    assert by_channel == [("Web", Decimal(31)), ("App", Decimal(60))]
    report = reports.average_spend_per_conversion(table).collect()
    assert [(r.campaign, r.average_spend) for r in report] == [(10, Decimal("22.7500"))]
    card = {r.campaign: r for r in reports.campaign_scorecard(table).collect()}
    assert (card[15].row_count, card[15].labelled, card[15].conversions) == (2, 1, 0)
    assert card[15].average_spend is None
    assert card[10].average_spend == Decimal("22.7500")


def test_all_null_outcomes_and_a_single_class(spark):
    from promolens.operators.ranking import exact_auc
    from promolens.schemas import CAMPAIGN

    rows = [(i, "1 month", Decimal(i), 0, 1, "Urban", 0, "Web", 5 + 5 * (i % 3), None, None) for i in range(6)]
    table = spark.createDataFrame(rows, CAMPAIGN)
    assert [(r.channel, r.spend) for r in reports.spend_by_channel(table).collect()] == [("Web", None)]
    assert reports.average_spend_per_conversion(table).count() == 0
    card = reports.campaign_scorecard(table).collect()
    assert all(r.labelled == 0 and r.conversion_rate is None and r.total_spend is None for r in card)
    slices = reports.discount_slices(table).collect()
    assert all(r.low_rate is None and r.lower_wins_rate is None for r in slices)
    profile = {r.column_name: r.null_share for r in quality.null_profile_of(table, "t").collect()}
    assert profile["conversion"] == 1.0 and profile["customer"] == 0.0
    one_class = table.withColumn("conversion", table["mens"])
    assert exact_auc(one_class, "conversion", "previous_spend").first().auc is None
