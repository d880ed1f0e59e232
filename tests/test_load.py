"""The export-loading jobs on small CSV exports written here. The rows are
made up for the test, with a comma, a quote, empty text and stray spaces."""

from __future__ import annotations

import os

from promolens.plans import load, prepare
from promolens.sources.csv import write_csv
from tests.helpers import bag

DETAILS = ("customer bigint, last_purchase string, previous_spend double, mens int, womens int, "
           "customer_location string, newbie int, channel string, campaign int")


def _sources(spark):
    web = spark.createDataFrame([
        (1, "2 months", 100.5, 1, 0, "Suburbs", 0, "Web", 10, None),
        (2, 'note, "pasted"', 20.45, 0, 1, " Urban", 1, "Web", 10, 7),
        (2, 'note, "pasted"', 20.45, 0, 1, " Urban", 1, "Web", 10, 7),
        (3, "", 55.0, None, 1, None, 0, "Web ", 15, None),
    ], DETAILS + ", dm_campaign int")
    app = spark.createDataFrame([
        (4, "3 months", 9.5, 0, 1, "Rural", 1, "App", 15, "dm1"),
        (5, "9 months", 70.0, 1, 0, "Suburbs", 0, "App", None, ""),
    ], DETAILS + ", dm_campaign string")
    results = spark.createDataFrame([(1, 1, 10.5), (2, None, None), (4, 0, 0.0), (99, 1, 5.0)],
                                    "customer_id bigint, conversion int, spend double")
    return web, app, results


def _export(df, folder, name):
    money = {c: df[c].cast("decimal(14,2)") for c in ("previous_spend", "spend") if c in df.columns}
    out = str(folder / name)
    write_csv(df.withColumns(money).coalesce(1), out, header=True)
    return out


def test_prepare_from_exports_equals_prepare(spark, scratch):
    web, app, results = _sources(spark)
    paths = [_export(df, scratch, n) for df, n in ((web, "web"), (app, "app"), (results, "results"))]
    published = load.prepare_from_exports(spark, *paths, str(scratch / "table"), name="campaigns_from_csv")
    expected = prepare.prepare_campaigns(web, app, results)
    assert published.table.columns == expected.columns
    assert bag(published.table.collect()) == bag(expected.collect())
    texts = {r.customer: r.last_purchase for r in published.table.collect()}
    assert texts[3] == "" and texts[2] == 'note, "pasted"'


def test_load_campaign_files_keeps_the_declared_read(spark, scratch):
    web, app, results = _sources(spark)
    landing = scratch / "landing"
    landing.mkdir()
    for df, name in ((web, "web.csv"), (app, "app.csv"), (results, "results.csv")):
        folder = _export(df, scratch, name + ".parts")
        part = next(p for p in os.listdir(folder) if p.startswith("part-"))
        (landing / name).write_bytes((scratch / (name + ".parts") / part).read_bytes())
    loaded = load.load_campaign_files(spark, str(landing), {"web": "web.csv", "app": "app.csv",
                                                            "results": "results.csv"})
    rows = loaded.collect()
    assert len(rows) == 6
    assert {r.source for r in rows} == {"web", "app"}
    by_customer = {(r.source, r.customer): r for r in rows}
    assert str(by_customer[("web", 1)].previous_spend) == "101"
    assert by_customer[("web", 2)].dm_campaign == "7"
    assert by_customer[("app", 5)].dm_campaign == ""
    assert dict(loaded.dtypes)["previous_spend"] == "decimal(10,0)"
