"""The daily report job: average spend per conversion per discount amount,
written as CSV and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from promolens.operators.reports import average_spend_per_conversion
from promolens.sources.csv import read_csv_headerless, read_csv_typed, write_csv
from promolens.sources.paths import foreign_file
from promolens.sources.tables import check_not_input

REPORT = T.StructType([
    T.StructField("campaign", T.IntegerType()),
    T.StructField("average_spend", T.DecimalType(14, 4)),
])
#: Names that Spark's CSV writer leaves in a folder.
REPORT_FILES = r"part-.*\.csv|_SUCCESS|\..*\.crc"


def campaign_report_job(spark: SparkSession, campaigns: DataFrame, out_path: str) -> DataFrame:
    """Write the report with a header into ``out_path``, replacing the last
    run's folder so a rerun succeeds, and return it read back with declared
    types. Meant to run daily from any scheduler.

    A folder that holds anything but an earlier report is never replaced."""
    report = average_spend_per_conversion(campaigns)
    check_not_input(report, out_path)
    other = foreign_file(spark, out_path, REPORT_FILES)
    if other is not None:
        raise ValueError(f"output location {out_path} holds {other}, which is no part of a report")
    write_csv(report, out_path, mode="overwrite", header=True)
    return read_csv_typed(spark, out_path, REPORT, bind="name")


def report_csv_round_trip(spark: SparkSession, campaigns: DataFrame, out_path: str) -> DataFrame:
    """Write the report as headerless part files with the default save mode,
    which refuses an existing folder, and read the folder back untyped, as
    ``_c0`` and ``_c1`` text."""
    write_csv(average_spend_per_conversion(campaigns), out_path)
    return read_csv_headerless(spark, out_path, T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in (0, 1)]))
