"""Slices, audiences and discount effects against brute force, on rows made up
for the test or on the small landed tables."""

from __future__ import annotations

import math
import statistics
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from promolens.operators.slices import TRAITS, adjust_for_chance, lower_discount_wins
from promolens.plans import queries


def test_slices_equal_brute_force(spark):
    rows = [(i % 2, None if i % 7 == 0 else 1, "Urban" if i % 3 else "Rural", i % 5 % 2, "Web", [5, 10, 15, 25, None][i % 5],
             None if i % 11 == 0 else int((i * 37 % 100) < 30 + 40 * (i % 5 < 2)), None if i % 13 == 0 else i * 53 % 90)
            for i in range(900)]
    names = [*TRAITS, "campaign", "conversion", "spend"]
    table = spark.createDataFrame(rows, "mens int, womens int, customer_location string, newbie int, channel string, "
                                        "campaign int, conversion int, spend long")
    expected = {}
    for size in range(len(TRAITS) + 1):
        for fixed in combinations(range(len(TRAITS)), size):
            for key in {tuple(r[t] for t in fixed) for r in rows}:
                own = [r for r in rows if tuple(r[t] for t in fixed) == key]
                for measure in ("conversion", "spend"):
                    at = names.index(measure)
                    low, high = ([r[at] for r in own if r[5] is not None and (r[5] < 15) == side and r[at] is not None]
                                 for side in (True, False))
                    if min(len(low), len(high)) < 30 or len(set(low)) == len(set(high)) == 1:
                        continue
                    error = math.sqrt(statistics.variance(low) / len(low) + statistics.variance(high) / len(high))
                    z = (statistics.mean(low) - statistics.mean(high)) / error
                    traits = [None] * len(TRAITS)
                    for t, value in zip(fixed, key):
                        traits[t] = value
                    expected[",".join(TRAITS[t] for t in fixed), *traits, measure] = (z, math.erfc(z / math.sqrt(2)) / 2)
    ordered = sorted(expected, key=lambda k: expected[k][1])
    adjusted, least = {}, 1.0
    for rank in range(len(ordered), 0, -1):
        least = min(least, expected[ordered[rank - 1]][1] * len(ordered) / rank)
        adjusted[ordered[rank - 1]] = least
    got = {tuple(r)[:7]: r for r in lower_discount_wins(table).collect()}
    assert set(got) == set(expected) and len(got) > 50
    for key, r in got.items():
        assert (r.z, r.p_value, r.q_value) == pytest.approx((*expected[key], adjusted[key]), rel=1e-9)
        assert r.lower_wins == (adjusted[key] <= 0.05)
    assert any(r.lower_wins for r in got.values()) and not all(r.lower_wins for r in got.values())
    assert adjust_for_chance(spark.createDataFrame([], "p_value double")).count() == 0


def test_audiences_are_near_exact_counts(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    columns = ["mens", "womens", "customer_location", "newbie", "channel", "campaign"]
    rows = pd.concat([spark.read.parquet(f"{folder}/campaign_{t}.parquet").select("customer", *columns).toPandas()
                      for t in ("details_web", "details_app", "feed")])
    sets = {(c, str(int(v)) if not isinstance(v, str) else v): set(own) for c in columns for v, own in rows.groupby(c)["customer"]}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in queries.audience_overlap(spark, folder).collect()}
    assert set(got) == {a + b for a, b in combinations(sorted(sets), 2)}
    for (ca, va, cb, vb), found in got.items():
        a, b = sets[ca, va], sets[cb, vb]
        for estimate, exact in zip(found, (len(a), len(b), len(a & b))):
            assert abs(estimate - exact) <= 0.02 * len(a | b)


def test_discount_effect_recovers_the_gain(spark, data_dir):
    found = queries.discount_effect(spark, str(data_dir / "sf0.01")).toPandas()
    gain = lambda rows: rows[rows.campaign >= 15].conversion.mean() - rows[rows.campaign < 15].conversion.mean()
    assert abs(found.corrected_effect.mean() - gain(found)) < 0.04
    upper = found.effect > found.effect.median()
    assert gain(found[upper]) > gain(found[~upper])
    assert found.high_chance.between(0, 1, inclusive="neither").all()
    assert not (found.customer == 999999999999).any()


def test_inventory_of_a_folder_with_brackets(spark, scratch):
    from promolens.sources.inventory import file_inventory
    folder = scratch / "run[1]"
    folder.mkdir()
    for name in ("a.csv", "_b.csv", "c.txt"):
        (folder / name).write_text("x")
    assert file_inventory(spark, str(folder)).count() == 3
    assert [r.size for r in file_inventory(spark, str(folder), "*.txt").collect()] == [1]


def test_late_files_and_repeats_of_the_feed(spark, scratch, data_dir):
    """Alarms are raised once, a late file of an old date is taken in, and the
    bounded clean-up drops repeats and forgets rows."""
    import os

    from promolens.plans.queries import landed_stream
    from promolens.streaming import feed, overdue
    (scratch / "campaign_feed.parquet").mkdir()
    schema = spark.read.parquet(str(data_dir / "sf0.001" / "campaign_feed.parquet")).schema

    def land(number, name, day, customers=(1,)):
        values = {"source_file": F.lit(name), "landed_at": F.lit(f"2026-09-{day:02d} 00:00:00").cast("timestamp")}
        rows = spark.createDataFrame([(c,) for c in customers], "customer long").select(
            *[values.get(f.name, F.col("customer") if f.name == "customer" else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])
        target = scratch / "campaign_feed.parquet" / f"{number}.parquet"
        rows.coalesce(1).write.parquet(f"{scratch}/new{number}")
        next((scratch / f"new{number}").glob("part-*")).rename(target)
        os.utime(target, (1e9 - number * 4e7, 1e9 - number * 4e7))  # each file is dated a year before the last

    def alarms():
        out = overdue.overdue_files(landed_stream(spark, str(scratch), "campaign_feed"), str(scratch / "out"), str(scratch / "checkpoint"))
        return {r.file_name: r.landed_at and r.landed_at.day for r in out.collect()}

    def cleaned():
        stream = feed.clean_feed_within(landed_stream(spark, str(scratch), "campaign_feed"), "5 days")
        return sorted(r.customer for r in feed.stream_snapshot(stream, str(scratch / "clean"), str(scratch / "clean-checkpoint")).collect())

    land(0, "part-000-00000.csv", 1, (1, 1, 2))
    land(1, "part-000-00002.csv", 2, (1, 3))
    assert alarms() == {} and cleaned() == [1, 2, 3]
    land(2, "part-000-00003.csv", 3)
    assert alarms() == {"part-000-00001.csv": None} and cleaned() == [1, 2, 3]
    land(3, "part-000-00001-resent.csv", 4)
    land(4, "other.csv", 20)
    assert alarms() == {"part-000-00001.csv": 4} and cleaned() == [1, 2, 3]
    land(5, "part-000-00004.csv", 21, (1, 2))  # forgotten by now
    assert alarms() == {"part-000-00001.csv": 4}
    assert cleaned()[-2:] == [2, 3] and len(cleaned()) >= 4
