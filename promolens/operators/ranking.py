"""Order statistics computed in parallel: prefix aggregates, exact
quantiles and the exact area under the ROC curve.

All three need, for each value, an aggregate over every smaller value. A
window over the whole table would put it in one task. ``exclusive_scan``
range-partitions the (usually pre-aggregated) rows, aggregates inside each
partition, and adds the totals of the partitions before it, which are one
row per partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

_PART = "_scan_part"
_FUNCS = {"sum": F.sum, "min": F.min, "max": F.max}


def exclusive_scan(df: DataFrame, order_by: list[Column], aggregates: dict[str, tuple[str, str]],
                   totals: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Add, per row, aggregates over all rows strictly before it in ``order_by``.

    ``aggregates`` maps an output name to ``(function, column)``, the function
    being ``sum``, ``min`` or ``max``. A sum over no rows is 0, a minimum or
    maximum over no rows is null. With ``totals``, ``<name>_all`` holds the
    aggregate over the whole table. Rows that tie in ``order_by`` are
    ordered arbitrarily among themselves, so callers pass one row per key.

    The range-partitioned rows are checkpointed, so the per-partition totals
    and the in-partition scan see the same partitioning even if a task is
    recomputed.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn(_PART, F.spark_partition_id()).checkpoint()

    names = list(aggregates)
    part_totals = ranged.groupBy(_PART).agg(
        *[_FUNCS[fn](F.col(col)).alias(f"_t_{name}") for name, (fn, col) in aggregates.items()])
    before_parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    all_parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offset_cols = [_FUNCS[aggregates[name][0]](F.col(f"_t_{name}")).over(before_parts).alias(f"_o_{name}")
                   for name in names]
    if totals:
        offset_cols += [_FUNCS[aggregates[name][0]](F.col(f"_t_{name}")).over(all_parts).alias(f"{name}_all")
                        for name in names]
    # One row per range partition: small by construction.
    offsets = part_totals.select(_PART, *offset_cols)

    within = Window.partitionBy(_PART).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns(
        {f"_l_{name}": _FUNCS[fn](F.col(col)).over(within) for name, (fn, col) in aggregates.items()})
    joined = local.join(F.broadcast(offsets), _PART)

    def combine(name: str) -> Column:
        fn = aggregates[name][0]
        o, loc = F.col(f"_o_{name}"), F.col(f"_l_{name}")
        if fn == "sum":
            return F.coalesce(o, F.lit(0)) + F.coalesce(loc, F.lit(0))
        return F.least(o, loc) if fn == "min" else F.greatest(o, loc)

    keep = [c for c in df.columns]
    extra = [f"{name}_all" for name in names] if totals else []
    return joined.select(*keep, *[combine(name).alias(name) for name in names], *extra)


def exact_quantiles(df: DataFrame, col: str, probabilities: list[str | Decimal]) -> DataFrame:
    """Exact quantiles: for each ``p``, the k-th smallest non-null value with
    ``k = ceil(p * n)``, ``n`` counting repeats.

    Probabilities are decimal text (``"0.2"``) so that ``p * n`` is exact.
    One row per probability: ``split_index`` (1-based), ``quantile`` and
    ``value``. Values are counted per distinct value before any shuffle of
    rows, so copies of a value cost one row.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n"))
    scanned = exclusive_scan(counts, [F.col(col).asc()], {"_below": ("sum", "_n")}, totals=True)
    wanted = F.array(*[
        F.struct(F.lit(i + 1).alias("split_index"),
                 F.lit(float(p)).alias("quantile"),
                 F.ceil(F.lit(Decimal(str(p))) * F.col("_below_all")).alias("k"))
        for i, p in enumerate(probabilities)])
    hits = F.filter(wanted, lambda w: (w["k"] > F.col("_below")) & (w["k"] <= F.col("_below") + F.col("_n")))
    return (scanned.select(F.col(col), F.explode(hits).alias("_w"))
            .select(F.col("_w.split_index").cast("int").alias("split_index"),
                    F.col("_w.quantile").alias("quantile"),
                    F.col(col).alias("value")))


def exact_auc(df: DataFrame, label: str, score: str, copies: str | None = None) -> DataFrame:
    """Exact area under the ROC curve of ``score`` against a 0/1 ``label``.

    The share of (positive, negative) pairs in which the positive scores
    higher, ties counting one half. Rows with a null label or score are left
    out; labels other than 0 and 1 count as neither class. A row stands for as
    many as its column ``copies`` says, when one is named. One row:
    ``auc`` (null without both classes), ``positives``, ``negatives``.
    """
    count = F.col(copies) if copies else F.lit(1)
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    per_score = rows.groupBy(F.col(score).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, count).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 0, count).otherwise(0)).alias("_neg"))
    scanned = exclusive_scan(per_score, [F.col("_s").asc()],
                             {"_neg_below": ("sum", "_neg"), "_pos_below": ("sum", "_pos")}, totals=True)
    summary = scanned.agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_below").cast("double")
                                              + F.lit(0.5) * F.col("_neg").cast("double"))).alias("_wins"),
        F.coalesce(F.max("_pos_below_all"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.max("_neg_below_all"), F.lit(0)).cast("long").alias("negatives"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return summary.select(
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"), "positives", "negatives")
