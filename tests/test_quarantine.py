"""Malformed records are set aside with their reason. All records are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from promolens.plans.load import quarantine_exports
from promolens.sources.quarantine import quarantine

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                       T.StructField("spend", T.DecimalType(10, 0))])
RECORDS = [  # as written, and (problem, column, value) where malformed
    ("1,plain,2.50", None),
    ('2,"with, comma and\nline break",3.00', None),
    ("3,,", None),
    ('4,"",0.49', None),
    ("x5,a,1.00", ("value", "id", "x5")),
    ('6,"two\nlines",n/a', ("value", "spend", "n/a")),
    ("seven,b,none", ("value", "id", "seven")),
    ("8,short", ("fields", None, None)),
    ("9,long,1.00,x", ("fields", None, None)),
    ("9,long,1.00,x", ("fields", None, None)),
    ("10,too large,99999999999.00", ("value", "spend", "99999999999.00")),
]


def test_each_record_is_good_or_has_a_reason(spark, scratch):
    path = scratch / "export.csv"
    path.write_text("\n".join(["id,note,spend", *[text for text, _ in RECORDS]]) + "\n")
    parts = quarantine(spark, str(path), SCHEMA, str(scratch / "out"))
    assert (parts.good_rows, parts.bad_rows) == (4, 7)
    good = {r.id: (r.note, None if r.spend is None else int(r.spend)) for r in parts.good.collect()}
    assert good == {1: ("plain", 3), 2: ("with, comma and\nline break", 3), 3: (None, None), 4: ("", 0)}
    bad = sorted((r.raw_record, (r.problem, r.column_name, r.bad_value)) for r in parts.bad.collect())
    assert bad == sorted((text, why) for text, why in RECORDS if why)
    assert {r.raw_record: r.id for r in parts.bad.collect()}["8,short"] == 8


@pytest.mark.parametrize("records, counts", [([], (0, 0)), (["1,a,1.00"], (1, 0)), (["1"], (0, 1))])
def test_a_part_may_be_empty(spark, scratch, records, counts):
    path = scratch / "export.csv"
    path.write_text("\n".join(["id,note,spend", *records]) + "\n")
    parts = quarantine(spark, str(path), SCHEMA, str(scratch / "out"))
    assert (parts.good_rows, parts.bad_rows) == (parts.good.count(), parts.bad.count()) == counts


def test_exports_are_told_apart(spark, scratch):
    for name in ("first", "second"):
        (scratch / name).write_text("customer_id,conversion,spend\n1,0,0.00\n2,yes,5.00\n")
    rows = quarantine_exports(spark, {"results": str(scratch / "first")}, str(scratch / "out")).collect()
    assert [(r.source, r.customer, r.column_name, r.bad_value) for r in rows] == [("results", 2, "conversion", "yes")]
    assert spark.read.parquet(str(scratch / "out/results/malformed=false")).count() == 1
