"""Projections, casts, recodes, filters, unions, sorts and de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from promolens.functions.money import round_money

# So many rows are joined and grouped in a few hundred MB of a task's memory.
TASK_ROWS = 1_000_000


def select_columns(df: DataFrame, cols: Iterable[str] | Mapping[str, str]) -> DataFrame:
    """Pick and order columns; a mapping renames ``{source: alias}``."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.select(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Replace each named column, in place, by its cast."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def cast_money(df: DataFrame, cols: Iterable[str], precision: int = 10, scale: int = 0) -> DataFrame:
    """Cast money columns to ``decimal(precision, scale)``, rounding half away from zero."""
    return df.withColumns({c: round_money(c, precision, scale) for c in cols})


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace values exactly equal to a key of ``mapping`` (case- and
    space-sensitive); other values and nulls are kept."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns."""
    return df.drop(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals ``value``; null never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is null."""
    return df.where(F.col(col).isNull())


def conform_schema(df: DataFrame, schema: T.StructType, missing: str = "error") -> DataFrame:
    """Order and cast the columns of ``df`` to ``schema``.

    Columns are matched by exact name. A column the schema declares but
    ``df`` lacks raises an error naming it, or becomes a null column with
    ``missing="null"``. Columns that the schema does not declare are dropped.
    """
    present = set(df.columns)
    absent = [f.name for f in schema.fields if f.name not in present]
    if absent and missing == "error":
        raise ValueError(f"missing columns: {', '.join(absent)}")
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_sources(dfs: Iterable[DataFrame], by_name: bool = True) -> DataFrame:
    """Append rows of several sources, keeping repeats (``UNION ALL``).

    By default columns are matched by name; ``by_name=False`` matches them by
    position, as a plain ``union`` does.
    """
    dfs = list(dfs)
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), dfs)
    return reduce(lambda a, b: a.union(b), dfs)


def drop_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Whole-row distinct (or over ``subset``); nulls compare equal.

    Planned as a grouping with a map-side partial aggregate, so copies of a
    row collapse before the shuffle however many there are.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` so that a task gets about ``TASK_ROWS`` of its ``rows``.

    By default Spark cuts tasks by compressed size, which can be a tenth of the
    memory that grouping or joining them takes. Where that makes no difference,
    as every core has at most so many rows, ``df`` stays as it is.
    """
    if rows <= TASK_ROWS * df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(-(-rows // TASK_ROWS), *keys)


def sort_key(col: str | Column, descending: bool = False) -> Column:
    """Ascending puts nulls first, descending puts them last."""
    c = F.col(col) if isinstance(col, str) else col
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def sort_rows(df: DataFrame, keys: Iterable[str | Column], descending: bool = False) -> DataFrame:
    """Global sort; a range-partitioned shuffle, so it should come last."""
    return df.orderBy(*[sort_key(k, descending) for k in keys])


def preview(df: DataFrame, n: int, order_by: Iterable[str | Column]) -> DataFrame:
    """The first ``n`` rows in a stated order: a repeatable look at a table.

    A sort followed by a limit plans as a top-k: each task keeps its own
    ``n`` best rows, and only those are merged.
    """
    return df.orderBy(*[sort_key(k) if isinstance(k, str) else k for k in order_by]).limit(n)
