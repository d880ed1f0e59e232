"""CSV readers and writers for the landed campaign exports and the report.

Values are kept byte for byte: no spaces are trimmed on read or write.
Files follow RFC 4180 quoting: a field holding the separator, a quote or a
line break is quoted, and a quote inside it is doubled. An empty field is
null, while a quoted empty field is empty text. Quoted fields may span lines.
A file in which none does is read in parallel, line by line; one pass over its
text finds that out. Any other file is read whole, by one task per file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

# Spark maps a field equal to ``nullValue`` to null, and an unquoted empty
# field to ``nullValue``. Setting it to a token that no export contains keeps
# a quoted empty field as empty text while an empty field stays null.
NULL_TOKEN = "\u0000null\u0000"


def has_plain_lines(spark: SparkSession, path: str, sep: str = ",") -> bool:
    """Whether every record at ``path`` is a line of its own, so that splitting
    the text at line feeds cannot cut a field.

    A line is plain when each quoted part ends in it and fills a field, and when
    it holds no carriage return and is not blank (readers differ in these).
    """
    quoted = "\u0001"
    edge = re.escape(sep) + quoted
    folded = F.regexp_replace("value", '"[^"]*"', quoted)
    uneven = folded.contains('"') | folded.rlike(f"[^{edge}]{quoted}|{quoted}[^{edge}]")
    odd = uneven | F.col("value").contains("\r") | F.col("value").rlike(r"^[\x00-\x20]+$")
    return spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


def _reader(spark: SparkSession, sep: str, header: bool, multi_line: bool):
    return (spark.read
            .option("header", header)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("nullValue", NULL_TOKEN)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",",
                     multi_line: bool | None = None) -> DataFrame:
    """Column names from the header line; every column as text. Here and below,
    ``multi_line`` tells whether fields may span lines; None looks it up."""
    multi_line = not has_plain_lines(spark, path, sep) if multi_line is None else multi_line
    return _reader(spark, sep, True, multi_line).option("inferSchema", False).csv(path)


def read_csv_delimited(spark: SparkSession, path: str, sep: str = "\t",
                       multi_line: bool | None = None) -> DataFrame:
    """``read_csv_strings`` for a file with another separator, tab by default."""
    return read_csv_strings(spark, path, sep=sep, multi_line=multi_line)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",",
                      multi_line: bool | None = None) -> DataFrame:
    """Names from the header and types inferred from every line.

    Inference is an extra pass over the files before the read itself; jobs
    that run regularly should declare their schema instead.
    """
    multi_line = not has_plain_lines(spark, path, sep) if multi_line is None else multi_line
    return (_reader(spark, sep, True, multi_line)
            .option("inferSchema", True).option("samplingRatio", 1.0).csv(path))


def header_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the header line, without reading the data lines."""
    return read_csv_strings(spark, path, sep=sep, multi_line=True).columns


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   bind: str = "position", header: bool = True,
                   multi_line: bool | None = None, mode: str = "PERMISSIVE", raw: str | None = None) -> DataFrame:
    """Read with a declared schema and no inference pass.

    ``bind="position"`` applies the schema to the columns in file order and
    ignores the header's names, so the result carries the schema's names.
    ``bind="name"`` orders the declared fields by the header's names (a
    column the schema does not declare is read as text) and checks that the
    header matches. A malformed value becomes null in ``PERMISSIVE`` mode and
    raises in ``FAILFAST`` mode. ``raw`` names a further column for the text of
    malformed records, null for all others.
    """
    if bind == "name":
        declared = {f.name: f for f in schema.fields}
        names = header_columns(spark, path, sep=sep)
        schema = T.StructType([declared.get(n, T.StructField(n, T.StringType())) for n in names])
        enforce = False
    elif bind == "position":
        enforce = True
    else:
        raise ValueError(f"bind must be 'position' or 'name', not {bind!r}")
    multi_line = not has_plain_lines(spark, path, sep) if multi_line is None else multi_line
    reader = _reader(spark, sep, header, multi_line).option("enforceSchema", enforce).option("mode", mode)
    if raw:
        schema = T.StructType([*schema.fields, T.StructField(raw, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", raw)
    return reader.schema(schema).csv(path)


def read_csv_headerless(spark: SparkSession, path: str,
                        schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """Read part files that have no header line.

    Without a schema the columns are text named ``_c0``, ``_c1``, ... in file
    order; with one, no inference pass runs.
    """
    reader = _reader(spark, sep, False, True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False,
              sep: str = ",") -> None:
    """Write ``df`` as a folder of CSV part files.

    The default mode refuses to write into an existing folder, and the default
    has no header line. Pass
    ``mode="overwrite"`` to replace the folder and ``header=True`` for a file
    that reads back with names.
    """
    (df.write.mode(mode)
     .option("header", header).option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
