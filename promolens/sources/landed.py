"""The landed campaign tables, stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DETAILS_WEB = "campaign_details_web"
DETAILS_APP = "campaign_details_app"
RESULTS = "campaign_results"
FEED = "campaign_feed"
RUNS = "experiment_runs"


def landed_path(folder: str, name: str) -> str:
    """Where a landed table is stored: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def landed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(landed_path(folder, name))


def landed_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table as a stream of its rows, those of new part files included,
    however old a late file's date is."""
    schema = landed_table(spark, folder, name).schema
    # Spark streams a table that is a single file only when a pattern names it.
    return spark.readStream.schema(schema).option("maxFileAge", "40000d").parquet(landed_path(folder, f"[{name[0]}]{name[1:]}"))


@dataclass(frozen=True)
class Sources:
    """Lazy scans of the landed tables in one folder."""

    spark: SparkSession
    folder: str

    @property
    def web(self) -> DataFrame:
        return landed_table(self.spark, self.folder, DETAILS_WEB)

    @property
    def app(self) -> DataFrame:
        return landed_table(self.spark, self.folder, DETAILS_APP)

    @property
    def results(self) -> DataFrame:
        return landed_table(self.spark, self.folder, RESULTS)

    @property
    def feed(self) -> DataFrame:
        return landed_table(self.spark, self.folder, FEED)

    @property
    def runs(self) -> DataFrame:
        return landed_table(self.spark, self.folder, RUNS)
