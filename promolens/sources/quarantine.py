"""Loading exports while setting malformed records aside.

A permissive read turns a value it cannot read into null, and a record with
too few fields into one that ends in nulls. Here such records leave the table
and are kept with their raw text and the reason, so they can be mended and
delivered again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from promolens.sources.csv import NULL_TOKEN, has_plain_lines, header_columns, read_csv_strings, read_csv_typed

RAW = "_raw_record"


@dataclass(frozen=True)
class Quarantined:
    """The two parts of an export and how many records each holds."""

    good: DataFrame
    bad: DataFrame
    good_rows: int
    bad_rows: int


def quarantine(spark: SparkSession, path: str, schema: T.StructType, out: str, sep: str = ",") -> Quarantined:
    """Split the export at ``path`` into readable and malformed records.

    A record is good when it has as many fields as the header and every field
    that is not empty reads as its column's type. Columns are bound by their
    names in the header. One parse writes both parts under ``out``.

    ``good`` has the declared columns. ``bad`` has them as far as they could be
    read, then ``problem`` (``fields`` for a wrong number of fields, else
    ``value``), ``column_name`` and ``bad_value`` of the first unreadable value
    (null for ``fields``) and ``raw_record``. Raises ``ValueError`` when both
    parts together do not hold as many records as the file.
    """
    names = header_columns(spark, path, sep=sep)
    multi_line = not has_plain_lines(spark, path, sep)
    parsed = read_csv_typed(spark, path, schema, sep=sep, bind="name", multi_line=multi_line, raw=RAW)
    (parsed.withColumn("malformed", F.col(RAW).isNotNull())
     .write.partitionBy("malformed").parquet(out))
    # the parts' columns are known, also when a part is empty
    stored = spark.read.schema(T.StructType([*parsed.schema.fields, T.StructField("malformed", T.BooleanType())])).parquet(out)
    good = stored.where(~F.col("malformed")).select(*names)
    bad = _explain(stored.where("malformed"), names, sep)
    counts = stored.agg(F.count_if(~F.col("malformed")).alias("good"), F.count_if("malformed").alias("bad")).first()
    records = read_csv_strings(spark, path, sep=sep, multi_line=multi_line).count()
    if counts.good + counts.bad != records:
        raise ValueError(f"{path} has {records} records, but {counts.good} good and {counts.bad} malformed ones were stored")
    return Quarantined(good, bad, counts.good, counts.bad)


def _explain(malformed: DataFrame, names: list[str], sep: str) -> DataFrame:
    """Read the raw records once more as text: a value is unreadable where the
    text has one and the typed column does not."""
    as_text = ", ".join(f"`f{i}` string" for i in range(len(names))) + f", `{RAW}` string"
    options = {"sep": sep, "quote": '"', "escape": '"', "nullValue": NULL_TOKEN, "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": RAW}
    texts = malformed.withColumn("_text", F.from_csv(RAW, F.lit(as_text), options))
    unreadable = F.coalesce(*[
        F.when(F.col(f"`{name}`").isNull() & F.col(f"_text.f{i}").isNotNull(),
               F.struct(F.lit(name).alias("name"), F.col(f"_text.f{i}").alias("value")))
        for i, name in enumerate(names)])
    wrong_count = F.col(f"_text.{RAW}").isNotNull()
    found = texts.withColumn("_found", F.when(~wrong_count, unreadable))
    return found.select(*names, F.when(wrong_count, "fields").otherwise("value").alias("problem"),
                        F.col("_found.name").alias("column_name"), F.col("_found.value").alias("bad_value"),
                        F.col(RAW).alias("raw_record"))
