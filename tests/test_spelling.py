"""One spelling per category, on rows made up for the test."""

from __future__ import annotations

import pytest

from promolens.operators import spelling
from tests.helpers import bag


@pytest.mark.parametrize("few", [spelling.FEW, 0])
def test_rows_of_a_large_category_stay_in_their_tasks(spark, monkeypatch, few):
    monkeypatch.setattr(spelling, "FEW", few)
    rows = [(i, "Suburbs" if i % 5 == 0 else "Suburban", "Web") for i in range(40)] + [
        (1, "suburban ", "web"), (50, None, "WEB"), (51, "Urban", None)]
    df = spark.createDataFrame(rows, "customer int, customer_location string, channel string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = spelling.harmonize_spellings(df)
        assert bag(out.collect()) == bag([(i, "Suburban", "Web") for i in range(40)] + [
            (50, None, "Web"), (51, "Urban", None)])
        if few:
            plan = out._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
