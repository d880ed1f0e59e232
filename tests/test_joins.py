"""The salted left join against a plain one, with heavy keys on either side."""

from __future__ import annotations

import random

from promolens.operators.joins import left_join
from tests.helpers import bag


def _rows(seed):
    rng = random.Random(seed)
    left = [(k, f"l{i}") for i, k in enumerate(
        [7] * 40 + [8] * 3 + [None] * 2 + [rng.randint(1, 12) for _ in range(30)])]
    right = [(k, rng.choice([0, 1, None]), float(i)) for i, k in enumerate(
        [8] * 25 + [7] * 2 + [13] * 3 + [rng.randint(1, 12) for _ in range(15)] + [None])]
    return left, right


def test_salted_join_equals_plain_join(spark):
    for seed in range(3):
        left_rows, right_rows = _rows(seed)
        left = spark.createDataFrame(left_rows, "customer bigint, tag string")
        right = spark.createDataFrame(right_rows, "customer_id bigint, conversion int, spend double")
        plain = left_join(left, right, "customer", "customer_id", hot_key_rows=None)
        salted = left_join(left, right, "customer", "customer_id", hot_key_rows=4, sample_fraction=1.0)
        assert salted.columns == ["customer", "tag", "conversion", "spend"]
        expected = bag(plain.collect())
        assert bag(salted.collect()) == expected
        # Brute force: every left row once per matching right row, or once with nulls.
        brute = []
        for k, tag in left_rows:
            matches = [r for r in right_rows if k is not None and r[0] == k]
            brute += [(k, tag, c, s) for _, c, s in matches] or [(k, tag, None, None)]
        assert bag(brute) == expected


def test_heavy_key_is_spread_over_salts(spark):
    left = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 0)], "customer bigint, n int")
    right = spark.createDataFrame([(1, 1, 1.0), (2, 0, 0.0)], "customer_id bigint, conversion int, spend double")
    out = left_join(left, right, "customer", "customer_id", hot_key_rows=20, sample_fraction=1.0)
    assert out.count() == 201
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_key_with_a_third_of_the_rows_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    rows = [(1 if i % 3 == 0 else i, i) for i in range(3000)]
    left = spark.createDataFrame(rows, "customer bigint, n int").repartition(8)
    right = spark.createDataFrame([(k, 1, 2.0) for k in range(0, 3000, 7)] + [(1, 0, 0.0)],
                                  "customer_id bigint, conversion int, spend double")
    # Compare shuffle joins, as at scale: no automatic broadcast, no merging
    # of small shuffle partitions.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        def tasks_for_hot_key(**options):
            out = left_join(left, right, "customer", "customer_id", **options)
            tagged = out.withColumn("task", F.spark_partition_id()).where("customer = 1")
            return tagged.select("task").distinct().count(), tagged.count()

        plain_tasks, plain_rows = tasks_for_hot_key(hot_key_rows=None)
        salted_tasks, salted_rows = tasks_for_hot_key(hot_key_rows=50, sample_fraction=1.0)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert plain_rows == salted_rows == sum(1 for k, _ in rows if k == 1)
    assert plain_tasks == 1
    assert salted_tasks >= 3


def test_salted_join_property(spark):
    from hypothesis import given, settings, strategies as st

    keys = st.one_of(st.none(), st.integers(1, 4))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(keys, min_size=1, max_size=40), st.lists(keys, min_size=0, max_size=25))
    def check(left_keys, right_keys):
        left = spark.createDataFrame([(k, i) for i, k in enumerate(left_keys)], "customer bigint, n int")
        right = spark.createDataFrame([(k, i % 2, float(i)) for i, k in enumerate(right_keys)],
                                      "customer_id bigint, conversion int, spend double")
        plain = left_join(left, right, "customer", "customer_id", hot_key_rows=None).collect()
        salted = left_join(left, right, "customer", "customer_id", hot_key_rows=3,
                           sample_fraction=1.0).collect()
        assert bag(salted) == bag(plain)

    check()


def test_rows_are_grouped_in_the_tasks_of_the_join(spark):
    """Equal rows of a heavy key have equal parts, and no second shuffle follows."""
    left_rows, right_rows = _rows(5)
    left = spark.createDataFrame([(k, tag[:2]) for k, tag in left_rows], "customer bigint, tag string")
    right = spark.createDataFrame([(k, c) for k, c, _ in right_rows], "customer_id bigint, conversion int")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for hot_key_rows in (None, 4):
            joined = left_join(left, right, "customer", "customer_id", hot_key_rows=hot_key_rows,
                               sample_fraction=1.0, part="part")
            found = joined.distinct().drop("part")
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 2
            expected = left_join(left, right, "customer", "customer_id", hot_key_rows=None).distinct()
            assert bag(found.collect()) == bag(expected.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_matched_only_leaves_out_rows_without_a_match(spark):
    left_rows, right_rows = _rows(6)
    left = spark.createDataFrame(left_rows, "customer bigint, tag string")
    right = spark.createDataFrame(right_rows, "customer_id bigint, conversion int, spend double")
    expected = bag((k, tag, c, s) for k, tag in left_rows for r, c, s in right_rows if k is not None and k == r)
    for hot_key_rows in (None, 4):
        out = left_join(left, right, "customer", "customer_id", hot_key_rows=hot_key_rows, sample_fraction=1.0,
                        matched_only=True)
        assert bag(out.collect()) == expected


def test_large_inputs_are_dealt_out_by_their_rows(spark, monkeypatch):
    from promolens.operators import joins, transform

    monkeypatch.setattr(transform, "TASK_ROWS", 7)
    monkeypatch.setattr(joins, "TASK_ROWS", 7)
    assert transform.deal_out(spark.range(71), 71, "id").rdd.getNumPartitions() == 11
    left_rows, right_rows = _rows(7)
    left = spark.createDataFrame(left_rows, "customer bigint, tag string")
    right = spark.createDataFrame(right_rows, "customer_id bigint, conversion int, spend double")
    plain = left_join(left, right, "customer", "customer_id", hot_key_rows=None)
    assert bag(left_join(left, right, "customer", "customer_id").collect()) == bag(plain.collect())
