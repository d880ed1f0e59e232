"""Late results merged into a published table, on rows made up for the test."""

from __future__ import annotations

from promolens.plans.late_results import merge_late_results
from promolens.plans.prepare import prepare_campaigns
from tests.helpers import bag


DETAILS = ("customer long, last_purchase string, previous_spend double, mens int, womens int, customer_location string, "
           "newbie int, channel string, campaign int, dm_campaign string")


def test_merge_equals_a_full_preparation_and_repeats_safely(spark):
    def details(customers, channel):
        return spark.createDataFrame(
            [(c, "1 month", 10.5, 1, 0, "Suburbs", 0, channel, 5, None) for c in customers], DETAILS)

    def results(rows):
        return spark.createDataFrame(rows, "customer_id long, conversion int, spend double")

    web, app = details([1, 2, 2, 3, 4], "Web"), details([3, 5], "App")
    first = results([(1, 1, 20.0), (2, None, None), (3, 0, 0.0)])
    late = results([(2, None, None), (3, 1, 7.5), (4, 0, 0.0), (99, 1, 1.0)])
    everything = first.union(late)
    merged = merge_late_results(prepare_campaigns(web, app, first), web, app, everything, late).checkpoint()
    assert bag(merged.drop("revised").collect()) == bag(prepare_campaigns(web, app, everything).collect())
    assert {(r.customer, r.conversion) for r in merged.where("revised").collect()} == {(3, 1), (4, 0)}
    again = merge_late_results(merged, web, app, everything, late)
    assert bag(again.drop("revised").collect()) == bag(merged.drop("revised").collect())
    assert again.where("revised").count() == 0
