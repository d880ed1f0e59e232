"""Each query with reference SQL, against DuckDB, on the small scale and on
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from promolens.plans import queries
from promolens.plans.reference_sql import REFERENCE_SQL
from tests.conftest import duck_over
from tests.helpers import bag

ORDERED = {"spend_by_channel", "spend_by_campaign", "spend_by_location", "spend_by_channel_and_campaign",
           "spend_by_previous_spend", "rank_model_runs"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, data_dir, scale, name):
    folder = data_dir / scale
    got = getattr(queries, name)(spark, str(folder)).collect()
    expected = duck_over(folder).execute(REFERENCE_SQL[name]).fetchall()
    assert bag(got) == bag(expected)
    if name in ORDERED:
        sort_col = {"rank_model_runs": 5}.get(name, -1)
        keys = [r[sort_col] for r in got]
        present = [k for k in keys if k is not None]
        if name == "rank_model_runs":
            assert present == sorted(present, reverse=True)
        else:
            assert keys[:len(keys) - len(present)] == [None] * (len(keys) - len(present))
            assert present == sorted(present)
