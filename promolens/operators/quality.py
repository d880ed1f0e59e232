"""Data-quality checks: counts, repeats, nulls, schemas, join coverage and
stray spellings.

Each check is one aggregation per table. Where keys matter (join coverage,
orphan and repeated results) both sides are first reduced to one row per key,
so a heavy key costs one row in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from promolens.operators.transform import union_sources


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def reconcile_counts(parts: Mapping[str, DataFrame], combined: DataFrame) -> DataFrame:
    """One row: ``<name>_rows`` per part, ``union_rows`` of the combination,
    and ``balanced``, true when the parts add up to the combination."""
    part_counts = [df.select(F.count("*")).scalar().alias(f"{name}_rows") for name, df in parts.items()]
    total = combined.agg(F.count("*").alias("union_rows"))
    with_parts = total.select(*part_counts, "union_rows")
    added = sum((F.col(f"{name}_rows") for name in parts), F.lit(0))
    return with_parts.withColumn("balanced", F.col("union_rows") == added)


def duplicate_stats(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row: ``total_rows``, ``distinct_rows`` and ``repeated_rows``.

    Rows are compared on ``cols`` (all by default), nulls equal. Copies are
    counted map-side before the shuffle.
    """
    cols = list(cols) if cols is not None else df.columns
    return (df.groupBy(*cols).agg(F.count("*").alias("_n"))
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
                 F.count("*").alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")))


def duplicate_count(tables: Mapping[str, tuple[DataFrame, Iterable[str] | None]]) -> DataFrame:
    """``duplicate_stats`` per named table: one row per table."""
    return union_sources([
        duplicate_stats(df, cols).select(F.lit(name).alias("table_name"), "total_rows",
                                         "distinct_rows", "repeated_rows")
        for name, (df, cols) in tables.items()])


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """Null count, row count and null share of every column, in one scan."""
    counts = df.agg(F.count("*").alias("_total_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long_form = counts.unpivot(["_total_rows"], df.columns, "column_name", "null_rows")
    return long_form.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("_total_rows").cast("long").alias("total_rows"),
        F.try_divide(F.col("null_rows").cast("double"), F.col("_total_rows").cast("double"))
        .alias("null_share"))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``null_profile_of`` for several named tables."""
    return union_sources([null_profile_of(df, name) for name, df in tables.items()])


def schema_check(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, T.StructType]]) -> DataFrame:
    """Compare each table's columns with its declared schema, by exact name.

    One row per table and column found in either: ``found_type`` and
    ``expected_type`` (Spark type names), ``status`` (``ok``, ``cast``,
    ``missing`` or ``extra``) and the 1-based ``ordinal`` in the table, or in
    the declared schema for a missing column. Only schemas are read.
    """
    rows = []
    for name, (df, declared) in tables.items():
        found = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)}
        expected = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(declared.fields)}
        for col, (pos, typ) in found.items():
            exp = expected.get(col)
            status = "extra" if exp is None else ("ok" if exp[1] == typ else "cast")
            rows.append((name, col, pos, typ, exp[1] if exp else None, status))
        for col, (pos, typ) in expected.items():
            if col not in found:
                rows.append((name, col, pos, None, typ, "missing"))
    schema = ("table_name string, column_name string, ordinal int, found_type string, "
              "expected_type string, status string")
    return spark.createDataFrame(rows, schema)


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias(name))


def join_coverage(details: DataFrame, results: DataFrame, details_key: str = "customer",
                  results_key: str = "customer_id") -> DataFrame:
    """How results cover details, in one row.

    ``detail_rows``, ``matched_rows`` and ``unmatched_rows`` (details with
    and without a result), ``joined_rows`` (rows of the left join),
    ``orphan_result_rows`` (results matching no detail) and
    ``repeated_result_customers`` (keys with several results rows).
    """
    d = _key_counts(details, details_key, "_d")
    r = _key_counts(results, results_key, "_r")
    # One row per key on each side; a null key matches nothing.
    both = d.join(r, d["_k"] == r["_k"], "full")
    dn, rn = F.coalesce(F.col("_d"), F.lit(0)), F.coalesce(F.col("_r"), F.lit(0))
    matched = (dn > 0) & (rn > 0)
    zero = F.lit(0).cast("long")

    def total(expr):
        return F.coalesce(F.sum(expr), zero).cast("long")

    return both.agg(
        total(dn).alias("detail_rows"),
        total(F.when(matched, dn)).alias("matched_rows"),
        total(F.when(~matched, dn)).alias("unmatched_rows"),
        total(F.when(matched, dn * rn).otherwise(dn)).alias("joined_rows"),
        total(F.when(dn == 0, rn)).alias("orphan_result_rows"),
        F.count_if(F.col("_r") > 1).cast("long").alias("repeated_result_customers"))


def results_without_details(results: DataFrame, details: DataFrame, results_key: str = "customer_id",
                            details_key: str = "customer") -> DataFrame:
    """Results whose customer appears in no details row, one row per customer:
    ``result_rows`` and ``conversions``."""
    per_customer = results.groupBy(results_key).agg(
        F.count("*").alias("result_rows"),
        F.count_if(F.col("conversion") == 1).alias("conversions"))
    known = details.select(F.col(details_key).alias("_k")).distinct()
    return per_customer.join(known, per_customer[results_key] == known["_k"], "left_anti")


def repeated_result_keys(results: DataFrame, details: DataFrame, results_key: str = "customer_id",
                         details_key: str = "customer") -> DataFrame:
    """Customers with more than one results row.

    ``result_rows``, ``distinct_outcomes`` (distinct conversion and spend
    pairs, nulls equal) and ``detail_rows`` (0 when none); the join gives
    ``detail_rows * result_rows`` rows for the customer.
    """
    outcomes = (results.groupBy(results_key, "conversion", "spend").agg(F.count("*").alias("_n"))
                .groupBy(results_key).agg(F.sum("_n").cast("long").alias("result_rows"),
                                          F.count("*").alias("distinct_outcomes"))
                .where(F.col("result_rows") > 1))
    d = _key_counts(details, details_key, "detail_rows")
    joined = outcomes.join(d, outcomes[results_key] == d["_k"], "left")
    return joined.select(outcomes[results_key], "result_rows", "distinct_outcomes",
                         F.coalesce(F.col("detail_rows"), F.lit(0)).cast("long").alias("detail_rows"))


def category_value_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows per stored value of each column, exactly as stored (no trimming
    or case folding), null counting as a value.

    ``share`` divides by the table's row count, taken as a scalar subquery.
    """
    cols = list(cols)
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long_form = as_text.unpivot([], cols, "column_name", "value")
    counts = long_form.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))
    total = df.select(F.count("*")).scalar()
    return counts.withColumn("share", F.col("row_count").cast("double") / total.cast("double"))
