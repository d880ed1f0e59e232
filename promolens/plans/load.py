"""Loading the landed CSV exports.

The jobs look at a file three ways before trusting it: as text (names from
the header), with inferred types (an extra pass), and finally with the
declared schema, which is what they keep.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from promolens.operators.transform import conform_schema, union_sources
from promolens.plans.prepare import Published, publish_campaigns
from promolens.schemas import DETAILS, RESULTS
from promolens.sources.csv import has_plain_lines, read_csv_inferred, read_csv_strings, read_csv_typed
from promolens.sources.inventory import file_inventory
from promolens.sources.quarantine import quarantine

# The exports as the source systems write them: money with cents.
RAW_DETAILS = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name == "previous_spend" else f.dataType)
    for f in DETAILS.fields])
RAW_RESULTS = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name == "spend" else f.dataType)
    for f in RESULTS.fields])


def inspect_export(spark: SparkSession, path: str, multi_line: bool | None = None) -> dict[str, list[tuple[str, str]]]:
    """Column names and types of an export read as text and with inference."""
    as_text = read_csv_strings(spark, path, multi_line=multi_line)
    inferred = read_csv_inferred(spark, path, multi_line=multi_line)
    return {"text": as_text.dtypes, "inferred": inferred.dtypes}


def load_campaign_files(spark: SparkSession, landing: str, files: Mapping[str, str],
                        details: tuple[str, ...] = ("web", "app")) -> DataFrame:
    """Read each landed export three ways and keep the declared read.

    ``files`` maps a source name (``web``, ``app``, ``results``) to a file
    name in ``landing``. Each file must be listed in the folder. Details are
    bound to the declared schema by header name; the result is the declared
    read of the details files, with a ``source`` column.
    """
    listed = {r["path"].rsplit("/", 1)[-1] for r in file_inventory(spark, landing).collect()}
    missing = [f for f in files.values() if f not in listed]
    if missing:
        raise FileNotFoundError(f"not in {landing}: {', '.join(missing)}")
    declared = {}
    for source, name in files.items():
        path = f"{landing.rstrip('/')}/{name}"
        multi_line = not has_plain_lines(spark, path)
        inspect_export(spark, path, multi_line)
        schema = RESULTS if source == "results" else DETAILS
        declared[source] = read_csv_typed(spark, path, schema, bind="name", multi_line=multi_line)
    return union_sources([
        conform_schema(declared[s], DETAILS).select(F.lit(s).alias("source"), *DETAILS.fieldNames())
        for s in details])


def quarantine_exports(spark: SparkSession, exports: Mapping[str, str], out: str) -> DataFrame:
    """Store each export's good records under ``out`` and return the malformed
    ones of all exports, with the reason.

    ``exports`` maps a source name (``web``, ``app``, ``results``) to the path of
    its file or folder. The good records of a source, with the declared types,
    are at ``<out>/<source>/malformed=false``, the others beside them. Columns:
    ``source``, ``customer`` (null when unreadable), ``problem``,
    ``column_name``, ``bad_value`` and ``raw_record``; repeats are kept.
    """
    set_aside = []
    for source, path in exports.items():
        schema = RESULTS if source == "results" else DETAILS
        parts = quarantine(spark, path, schema, f"{out.rstrip('/')}/{source}")
        set_aside.append(parts.bad.select(F.lit(source).alias("source"), F.col(schema.fieldNames()[0]).alias("customer"),
                                          "problem", "column_name", "bad_value", "raw_record"))
    return union_sources(set_aside)


def prepare_from_exports(spark: SparkSession, web_path: str, app_path: str, results_path: str,
                         out_path: str, name: str = "campaigns") -> Published:
    """The preparation job from the CSV exports, read with inferred types.

    Inference types web ``dm_campaign`` as int and app ``dm_campaign`` as
    text; each source is conformed to the exports' schema before the union.
    """
    web = conform_schema(read_csv_inferred(spark, web_path), RAW_DETAILS)
    app = conform_schema(read_csv_inferred(spark, app_path), RAW_DETAILS)
    results = conform_schema(read_csv_inferred(spark, results_path), RAW_RESULTS)
    return publish_campaigns(spark, web, app, results, out_path, name)
