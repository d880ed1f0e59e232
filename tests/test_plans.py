"""Plan shape: pushdown, pruning, no Python evaluation, and a safe publish."""

from __future__ import annotations

import pytest

from promolens.operators.reports import average_spend_per_conversion
from promolens.plans import prepare, queries
from promolens.sources.landed import Sources
from promolens.sources.tables import read_table, write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_filter_and_prunes_columns(spark, data_dir, scratch):
    path = str(scratch / "campaigns")
    write_table(queries.campaigns(spark, str(data_dir / "sf0.001")), path)
    report = average_spend_per_conversion(read_table(spark, path))
    plan = _plan(report)
    assert "PushedFilters: [IsNotNull(conversion), EqualTo(conversion,1)]" in plan
    assert "ReadSchema: struct<campaign:int,conversion:int,spend:decimal(10,0)>" in plan


def test_no_python_evaluation(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for fn in (queries.spend_by_channel, queries.campaign_scorecard, queries.join_coverage,
               queries.null_profile, queries.keyed_train_validation_split):
        plan = _plan(fn(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_publish_replaces_table_and_refuses_its_input(spark, data_dir, scratch):
    s = Sources(spark, str(data_dir / "sf0.001"))
    path = str(scratch / "published")
    first = prepare.publish_campaigns(spark, s.web, s.app, s.results, path, name="campaigns_test")
    second = prepare.publish_campaigns(spark, s.web, s.app, s.results, path, name="campaigns_test")
    assert first.distinct_rows == second.distinct_rows == spark.table("campaigns_test").count()
    assert second.union_rows == second.web_rows + second.app_rows
    assert second.repeated_rows == second.joined_rows - second.distinct_rows >= 0
    with pytest.raises(ValueError):
        write_table(read_table(spark, path), path)
