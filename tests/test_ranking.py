"""Parallel prefix scans, exact quantiles and exact AUC against brute force."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from promolens.operators.ranking import exact_auc, exact_quantiles, exclusive_scan


def test_exclusive_scan_matches_prefix_sums(spark):
    rng = random.Random(3)
    values = rng.sample(range(1000), 120)
    rows = [(v, rng.randint(0, 9)) for v in values]
    df = spark.createDataFrame(rows, "k int, n int")
    out = exclusive_scan(df, [F.col("k").asc()], {"below": ("sum", "n"), "first": ("min", "n")},
                         totals=True, num_partitions=5).collect()
    ordered = sorted(rows)
    for r in out:
        before = [n for k, n in ordered if k < r.k]
        assert r.below == sum(before)
        assert r.first == (min(before) if before else None)
        assert r.below_all == sum(n for _, n in rows)


def test_exact_quantiles(spark):
    rng = random.Random(5)
    values = [rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) * 10 + rng.randint(0, 3) for _ in range(333)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x int")
    got = {r.split_index: r.value for r in exact_quantiles(df, "x", ["0.2", "0.4", "0.6", "0.8"]).collect()}
    ordered = sorted(values)
    for i in range(1, 5):
        k = math.ceil(Decimal(i) * Decimal("0.2") * len(values))
        assert got[i] == ordered[k - 1]


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1 and s is not None]
    neg = [s for y, s in rows if y == 0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_with_ties_and_nulls(spark):
    rng = random.Random(11)
    rows = [(rng.choice([0, 1, 1, None]), rng.choice([None, 1.0, 2.0, 2.0, 3.5, 4.0])) for _ in range(150)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = exact_auc(df, "y", "s").first()
    assert abs(got.auc - _brute_auc(rows)) < 1e-12
    flipped = exact_auc(df.withColumn("y", 1 - F.col("y")), "y", "s").first()
    assert abs(flipped.auc - (1 - got.auc)) < 1e-12
    squashed = exact_auc(df.withColumn("s", F.col("s") * 3 + 1), "y", "s").first()
    assert abs(squashed.auc - got.auc) < 1e-12


def test_exact_auc_single_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.9)], "y int, s double")
    got = exact_auc(df, "y", "s").first()
    assert got.auc is None and got.positives == 2 and got.negatives == 0


def test_exact_auc_property(spark):
    from hypothesis import given, settings, strategies as st

    pairs = st.lists(st.tuples(st.sampled_from([0, 1, None]), st.one_of(st.none(), st.integers(0, 6))),
                     min_size=1, max_size=40)

    @settings(max_examples=12, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "y int, s int")
        got = exact_auc(df, "y", "s").first()
        expected = _brute_auc(rows)
        assert (got.auc is None) == (expected is None)
        if expected is not None:
            assert abs(got.auc - expected) < 1e-12
        assert got.positives == sum(1 for y, s in rows if y == 1 and s is not None)

    check()
