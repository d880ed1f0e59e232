"""Stored tables: write, read, register in the catalog and query by name."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from promolens.sources.paths import is_inside, qualify


def check_not_input(df: DataFrame, path: str) -> None:
    """Refuse to write to ``path`` when the plan of ``df`` reads from it.

    Overwriting a folder that the plan is reading deletes the input before it
    has been read.
    """
    target = qualify(df.sparkSession, path)
    files = df.inputFiles()
    folders = {source.rpartition("/")[0] for source in files}
    beside = {f for f in folders if is_inside(target, unquote(f))}  # may hold the target as a single file
    for source in folders | {f for f in files if f.rpartition("/")[0] in beside}:
        if is_inside(unquote(source), target):  # Spark reports its inputs as encoded addresses
            raise ValueError(f"output location {path} is also an input of the plan ({source})")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Replace the stored table at ``path`` with the rows of ``df``.

    A Parquet overwrite is not atomic: readers may see a missing or partial
    table while it runs. ``fmt="delta"`` passes through where Delta Lake is
    installed.
    """
    check_not_input(df, path)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table by its location."""
    return spark.read.format(fmt).load(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Bind a catalog name to a stored table, replacing an earlier binding."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    table = spark.catalog.createTable(name, path=path, source=fmt)
    spark.catalog.refreshTable(name)
    return table


def query_table(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over registered names."""
    return spark.sql(sql)


def table_row_count(spark: SparkSession, name: str) -> DataFrame:
    """One row, ``row_count``: the rows of a registered table, counted in SQL."""
    return spark.sql(f"SELECT count(*) AS row_count FROM {name}")
