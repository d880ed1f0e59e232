"""Command-line entry for scheduled runs.

    spark-submit --py-files promolens.zip promolens/jobs.py prepare FOLDER [--name campaigns]
    spark-submit --py-files promolens.zip promolens/jobs.py report TABLE OUT

(or ``python -m promolens.jobs ...`` where the package is installed).

``prepare`` runs the preparation job over the landed tables in FOLDER and
binds the catalog name to the new table; ``report`` writes the daily
average-spend-per-conversion report over the published table at TABLE (the
``path`` that ``prepare`` prints) to OUT, replacing the last run's folder.
Each prints a one-line JSON summary.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="promolens.jobs")
    jobs = parser.add_subparsers(dest="job", required=True)
    prepare = jobs.add_parser("prepare", help="prepare, write and register the campaign table")
    prepare.add_argument("folder")
    prepare.add_argument("--name", default="campaigns")
    report = jobs.add_parser("report", help="write the daily report as CSV")
    report.add_argument("table")
    report.add_argument("out")
    args = parser.parse_args(argv)

    from promolens.plans import queries
    from promolens.plans.report import campaign_report_job
    from promolens.sources.tables import read_table

    spark = SparkSession.builder.appName(f"promolens-{args.job}").getOrCreate()
    if args.job == "prepare":
        published = queries.publish(spark, args.folder, args.name)
        summary = {"job": "prepare", "name": published.name, "path": published.path,
                   "web_rows": published.web_rows, "app_rows": published.app_rows,
                   "joined_rows": published.joined_rows, "rows": published.distinct_rows,
                   "repeated_rows": published.repeated_rows}
    else:
        rows = campaign_report_job(spark, read_table(spark, args.table), args.out).count()
        summary = {"job": "report", "out": args.out, "rows": rows}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
