"""The scorecard per previous-spend bucket against a brute-force count."""

from __future__ import annotations

from collections import defaultdict

from promolens.ml import features
from promolens.plans import queries


def test_conversion_by_spend_bucket(spark, data_dir):
    folder = str(data_dir / "odd")
    got = queries.conversion_by_spend_bucket(spark, folder).collect()
    rows = features.labelled(queries.campaigns(spark, folder)).collect()
    splits = features.approximate_splits(features.labelled(queries.campaigns(spark, folder)), "previous_spend")

    def bucket(v):
        return None if v is None else float(sum(1 for s in splits if float(v) >= s))

    brute = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        b = brute[bucket(r.previous_spend)]
        b[0] += 1
        b[1] += r.conversion is not None
        b[2] += r.conversion == 1
    assert {r.bucket: [r.row_count, r.labelled, r.conversions] for r in got} == dict(brute)
    assert [r.bucket for r in got] == sorted((r.bucket for r in got), key=lambda b: (b is not None, b))
    ranges = [(r.lowest_previous_spend, r.highest_previous_spend) for r in got if r.bucket is not None]
    assert all(hi <= ranges[i + 1][0] for i, (_, hi) in enumerate(ranges[:-1]))
