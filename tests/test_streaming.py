"""Streams over small landing folders: restarts add nothing, a new file adds
exactly its rows, and a resent file adds nothing to the cleaned feed. The
feed lines are made up for the test."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from promolens.streaming import feed

LINES_A = ["1,1 month,10.50,1,0,Suburbs,1,Web,10,1,20.50",
           "2,,3.49,0,1,Urban,0,App,15,0,0.00",
           "2,,3.49,0,1,Urban,0,App,15,0,0.00"]
LINES_B = ["3,2 months,7.00,1,1, Urban,1,web,5,,",
           "4,9 months,1.00,,,,,App,,1,12.00"]


def _land(folder, name, lines, mtime):
    path = folder / name
    path.write_text("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_ingest_resumes_without_repeats(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    _land(landing, "part-1.csv", LINES_A, 1_700_000_000)
    name = f"feed_{uuid.uuid4().hex[:8]}"
    args = (spark, str(landing), name, str(scratch / "table"), str(scratch / "checkpoint"))
    assert feed.ingest_feed(*args).count() == 3
    assert feed.ingest_feed(*args).count() == 3
    _land(landing, "part-2.csv", LINES_B, 1_700_000_100)
    table = feed.ingest_feed(*args)
    rows = table.collect()
    assert len(rows) == 5
    first = [r for r in rows if r.customer == 1][0]
    assert (first.previous_spend, first.spend) == (Decimal(11), Decimal(21))
    assert [r for r in rows if r.customer == 3][0].customer_location == " Urban"
    counts = feed.table_readback(spark, name, str(scratch / "out"), str(scratch / "rb-checkpoint")).first()
    assert (counts.streamed_rows, counts.snapshot_rows) == (5, 5)
    assert not [q for q in spark.streams.active]


def test_running_aggregates(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    _land(landing, "part-1.csv", LINES_A, 1_700_000_000)
    _land(landing, "part-2.csv", LINES_B, 1_700_000_100)
    sdf = feed.feed_stream(spark, str(landing))
    by_campaign = [tuple(r) for r in feed.conversions_by_campaign(
        sdf, str(scratch / "c-out"), str(scratch / "c-ck")).collect()]
    assert by_campaign == [(10, 1, 1), (None, 1, 1), (5, 0, 0), (15, 2, 0)]
    by_channel = {r.channel: (r.row_count, r.spend) for r in feed.spend_by_channel(
        feed.feed_stream(spark, str(landing)), str(scratch / "s-out"), str(scratch / "s-ck")).collect()}
    assert by_channel == {"Web": (1, Decimal(21)), "App": (3, Decimal(12)), "web": (1, None)}
    report = {r.campaign: (r.converted_rows, r.average_spend) for r in feed.campaign_report(
        feed.feed_stream(spark, str(landing)), str(scratch / "r-out"), str(scratch / "r-ck")).collect()}
    assert report == {10: (1, Decimal("21.0000")), None: (1, Decimal("12.0000"))}


def test_clean_feed_drops_rows_seen_earlier(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    _land(landing, "part-1.csv", LINES_A, 1_700_000_000)
    name = f"clean_{uuid.uuid4().hex[:8]}"
    table_path, checkpoint = str(scratch / "table"), str(scratch / "checkpoint")

    def run():
        feed.append_to_table(feed.clean_feed(feed.feed_stream(spark, str(landing))), name, table_path, checkpoint)
        spark.catalog.refreshTable(name)
        return spark.table(name).collect()

    assert len(run()) == 2
    _land(landing, "part-1-resent.csv", LINES_A, 1_700_000_200)
    rows = run()
    assert len(rows) == 2
    assert all(r.customer_location != "Suburbs" for r in rows)


def test_continuous_trigger_picks_up_new_files(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    _land(landing, "part-1.csv", LINES_A, 1_700_000_000)
    name = f"live_{uuid.uuid4().hex[:8]}"
    query = feed.start_append(feed.feed_stream(spark, str(landing)), name, str(scratch / "table"),
                              str(scratch / "checkpoint"), processingTime="1 second")
    try:
        query.processAllAvailable()
        _land(landing, "part-2.csv", LINES_B, 1_700_000_100)
        query.processAllAvailable()
    finally:
        feed.stop_streams(spark, [query])
    assert feed.table_snapshot(spark, name).count() == 5
    assert not query.isActive


def test_late_file_with_old_timestamp_is_taken_in(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    _land(landing, "part-2.csv", LINES_B, 1_700_000_000)
    name = f"late_{uuid.uuid4().hex[:8]}"
    args = (spark, str(landing), name, str(scratch / "table"), str(scratch / "checkpoint"))
    assert feed.ingest_feed(*args).count() == 2
    _land(landing, "part-1.csv", LINES_A, 1_700_000_000 - 30 * 86_400)
    assert feed.ingest_feed(*args).count() == 5


def test_one_file_per_micro_batch_in_landing_order(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    # Names sort against landing order on purpose: part-c landed first.
    _land(landing, "part-c.csv", LINES_A[:1], 1_700_000_000)
    _land(landing, "part-a.csv", LINES_A, 1_700_000_100)
    _land(landing, "part-b.csv", LINES_B, 1_700_000_200)
    name = f"order_{uuid.uuid4().hex[:8]}"
    query = feed.start_append(feed.feed_stream(spark, str(landing), files_per_trigger=1).select(
        "customer", "source_file"), name, str(scratch / "table"), str(scratch / "checkpoint"),
        availableNow=True)
    feed.drain(query)
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"] > 0]
    assert sizes == [1, 3, 2]
    files = {r.source_file for r in feed.table_snapshot(spark, name).collect()}
    assert files == {"part-a.csv", "part-b.csv", "part-c.csv"}


def test_empty_landing_folder_gives_empty_results(spark, scratch):
    landing = scratch / "landing"
    landing.mkdir()
    rows = feed.conversions_by_campaign(feed.feed_stream(spark, str(landing)), str(scratch / "out"),
                                        str(scratch / "ck")).collect()
    assert rows == []
    name = f"empty_{uuid.uuid4().hex[:8]}"
    assert feed.ingest_feed(spark, str(landing), name, str(scratch / "t"), str(scratch / "c")).count() == 0
    counts = feed.table_readback(spark, name, str(scratch / "rb"), str(scratch / "rb-ck")).collect()
    assert [tuple(r) for r in counts] == [(0, 0)]


def test_stream_snapshot_modes(spark, scratch):
    from pyspark.sql import functions as F

    landing = scratch / "landing"
    landing.mkdir()
    _land(landing, "part-1.csv", LINES_A, 1_700_000_000)
    rows = feed.stream_snapshot(feed.feed_stream(spark, str(landing)), str(scratch / "rows"),
                                str(scratch / "rows-ck"))
    assert rows.count() == 3
    counts = feed.stream_snapshot(feed.feed_stream(spark, str(landing)).groupBy("channel").agg(
        F.count("*").alias("n")), str(scratch / "agg"), str(scratch / "agg-ck"), mode="complete")
    assert {r.channel: r.n for r in counts.collect()} == {"Web": 1, "App": 2}
    _land(landing, "part-2.csv", LINES_B, 1_700_000_100)
    assert feed.stream_snapshot(feed.feed_stream(spark, str(landing)), str(scratch / "rows"),
                                str(scratch / "rows-ck")).count() == 5


def test_settings_for_small_batches_hold_only_while_the_stream_runs(spark, scratch):
    sink, source = "spark.sql.streaming.fileSink.log.cleanupDelay", "spark.sql.streaming.fileSource.log.cleanupDelay"
    manager = "spark.sql.streaming.checkpointFileManagerClass"
    spark.conf.set(sink, "5m")
    try:
        with feed.small_batches(spark, str(scratch / "checkpoint")):
            assert (spark.conf.get(sink), spark.conf.get(source)) == ("5m", "1m")
            assert spark.conf.get(manager).endswith(".FileSystemBasedCheckpointFileManager")
        assert spark.conf.get(sink) == "5m"
        assert source not in spark.conf.getAll and manager not in spark.conf.getAll
    finally:
        spark.conf.unset(sink)
