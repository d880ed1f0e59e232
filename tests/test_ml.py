"""Splits, features and the forest, checked by their laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from promolens.ml import features
from promolens.plans import queries


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return features.model_rows(queries.campaigns(spark, str(data_dir / "sf0.001"))).checkpoint()


def test_random_split_is_complete_and_balanced(rows):
    split = features.random_split(rows)
    sides = Counter(r.side for r in split.select("side").collect())
    n = rows.count()
    assert sum(sides.values()) == n
    assert abs(sides["train"] - 0.7 * n) <= 4 * (0.21 * n) ** 0.5


def test_keyed_split_survives_repartitioning(rows):
    a = features.keyed_split(rows).select("customer", "side").distinct()
    b = features.keyed_split(rows.repartition(7, "previous_spend")).select("customer", "side").distinct()
    assert sorted(a.collect()) == sorted(b.collect())
    per_customer = a.groupBy("customer").agg(F.countDistinct("side").alias("n"))
    assert per_customer.where("n > 1").count() == 0
    assert features.keyed_side(F.lit(1)) is not None


def test_balance_keeps_every_conversion(rows):
    kept = features.balance_classes(rows)
    ones = rows.where("conversion = 1").count()
    zeros = rows.where("conversion = 0").count()
    assert kept.where("conversion = 1").count() == ones
    kept_zeros = kept.where("conversion = 0").count()
    assert abs(kept_zeros - 0.5 * zeros) <= 4 * (0.25 * zeros) ** 0.5


def test_bins_are_monotone(rows):
    binned = features.previous_spend_bins(rows).collect()
    ordered = sorted(binned, key=lambda r: r.previous_spend)
    buckets = [r.bucket for r in ordered]
    assert buckets == sorted(buckets) and set(buckets) <= {0.0, 1.0, 2.0, 3.0, 4.0}


def test_category_indexes_and_feature_vectors(rows):
    codes = features.category_indexes(rows).collect()
    per_column = Counter(r.column_name for r in codes if r.value is not None)
    vectors = features.feature_vectors(rows).collect()
    width = 1 + 5 + sum(per_column.values())
    assert {len(r.features) for r in vectors} == {width}
    for r in vectors[:200]:
        assert sum(r.features[1:]) <= 7
    scaled = features.scaled_features(rows).collect()
    assert all(0.0 <= x <= 1.0 for r in scaled for x in r.scaled)


def test_random_split_over_a_stored_table_repeats(spark, data_dir):
    table = queries.campaigns(spark, str(data_dir / "sf0.001"))
    first = features.random_split(table).select("customer", "previous_spend", "side").collect()
    second = features.random_split(table).select("customer", "previous_spend", "side").collect()
    assert first == second
