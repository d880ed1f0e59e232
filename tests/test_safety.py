"""Inputs stay whole, and late or odd files are taken in."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest
from promolens.ml.features import model_rows
from promolens.plans import queries
from promolens.plans.report import campaign_report_job, report_csv_round_trip
from promolens.schemas import FEED_COLUMNS
from promolens.sources.inventory import file_inventory
from promolens.sources.paths import file_fingerprint
from promolens.sources.tables import read_table, write_table
from promolens.streaming.feed import ingest_feed


def test_overwriting_an_input_is_refused_whatever_its_name(spark, scratch):
    folder = f"{scratch}/landed 100% here"
    spark.range(5).write.parquet(folder)
    with pytest.raises(ValueError):
        write_table(read_table(spark, folder), folder)
    assert read_table(spark, folder).count() == 5


def test_report_never_replaces_other_files(spark, data_dir, scratch):
    landed = scratch / "landed"
    landed.mkdir()
    for name in ("campaign_details_web", "campaign_details_app", "campaign_results"):
        shutil.copy(data_dir / "sf0.001" / f"{name}.parquet", landed)
    before = sorted(os.listdir(landed))
    with pytest.raises(ValueError):
        campaign_report_job(spark, queries.campaigns(spark, str(landed)), str(landed))
    assert sorted(os.listdir(landed)) == before


def test_empty_report_reads_back_with_both_columns(spark, scratch):
    none = spark.createDataFrame([], "campaign int, conversion int, spend decimal(10,0)")
    assert report_csv_round_trip(spark, none, str(scratch / "out")).columns == ["_c0", "_c1"]


def test_stream_keeps_line_breaks_and_old_files(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    row = '1,"{}",10.5,1,0,Urban,1,Web,5,1,3.2\n'  # made up for the test
    (landing / "a.csv").write_text(row.format("a month\nor so"))
    (landing / "b.csv").write_text(row.format("2 months"))
    os.utime(landing / "b.csv", (86400, 86400))
    taken = ingest_feed(spark, str(landing), "feed_odd_files", str(scratch / "table"), str(scratch / "state"))
    assert taken.columns == FEED_COLUMNS
    assert {r.last_purchase for r in taken.collect()} == {"a month\nor so", "2 months"}


def test_inventory_lists_every_file(spark, scratch):
    for name, content in (("a.csv", "x"), ("empty.csv", ""), ("_late.csv", "x"), (".hidden", "x")):
        (scratch / name).write_text(content)
    (scratch / "folder").mkdir()
    found = {r.path.rsplit("/", 1)[-1]: r.size for r in file_inventory(spark, str(scratch)).collect()}
    assert found == {"a.csv": 1, "empty.csv": 0, "_late.csv": 1, ".hidden": 1}


def test_fingerprint_follows_changed_added_and_removed_files(spark, scratch):
    for name in "ab":
        (scratch / name).write_text("x")
    seen = [file_fingerprint(spark, [str(scratch)])]
    os.utime(scratch / "a", (1000, 1000))
    seen.append(file_fingerprint(spark, [str(scratch)]))
    (scratch / "c").write_text("x")
    seen.append(file_fingerprint(spark, [str(scratch)]))
    (scratch / "c").unlink()
    assert file_fingerprint(spark, [str(scratch)]) == seen[1]
    assert len(set(seen)) == 3
