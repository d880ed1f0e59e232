"""Questions to a fitted conversion model: which discount wins a customer, and
which traits its predictions rest on."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from promolens.ml.features import INPUTS
from promolens.ml.models import score, score_alike
from promolens.operators.ranking import exact_auc, exclusive_scan

DISCOUNTS = (5, 10, 15, 20, 25)
TRAITS = [c for c in INPUTS if c != "campaign"]


def discount_response(model: PipelineModel, campaigns: DataFrame, discounts: Sequence[int] = DISCOUNTS) -> DataFrame:
    """Each row's probability of conversion at every discount, all else
    unchanged, and ``lowest_discount``, the smallest at which the model predicts
    a purchase (null when none does). Rows without a previous spend are left
    out. Customers alike in all traits are scored once."""
    rows = campaigns.where(F.col("previous_spend").isNotNull())
    kinds = rows.select(*TRAITS).distinct()
    for discount in discounts:
        kinds = (score(model, kinds.withColumn("campaign", F.lit(discount)), kinds.columns)
                 .withColumnRenamed("probability", f"probability_{discount}").drop("prediction"))
    wins = [F.when(F.col(f"probability_{d}") > 0.5, F.lit(d)) for d in sorted(discounts)]
    kinds = kinds.withColumn("lowest_discount", F.coalesce(*wins)).withColumnsRenamed({t: f"_{t}" for t in TRAITS})
    same = reduce(Column.__and__, [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS])
    return rows.join(kinds, same).select("customer", "campaign", "conversion",
                                         *[f"probability_{d}" for d in discounts], "lowest_discount")


def conversion_drivers(spark: SparkSession, model: PipelineModel, validation: DataFrame, seed: int = 2019) -> DataFrame:
    """How much the model's AUC falls when one input column is shuffled: a row
    per column with ``base_auc``, ``shuffled_auc``, ``auc_drop`` and ``drop_rank``.

    The rows are put in random order once, and a shuffled column takes its
    values from the next row in that order, the last row's from the first. So
    every value is used once, and one join serves all columns. Rows that are
    alike to the model are scored once per column.
    """
    rows = validation.select("conversion", F.struct(*INPUTS).alias("own"), F.rand(seed).alias("_random"),
                             F.lit(1).alias("_one"))
    placed = exclusive_scan(rows, [F.col("_random")], {"_place": ("sum", "_one")}, totals=True).checkpoint()
    following = placed.select(F.pmod(F.col("_place") - 1, F.col("_place_all")).alias("_place"), F.col("own").alias("other"))
    pairs = placed.join(following, "_place").select("conversion", "own", "other").checkpoint()
    auc = {}
    for shuffled in ("", *INPUTS):
        inputs = [F.col(f"other.{c}" if c == shuffled else f"own.{c}").alias(c) for c in INPUTS]
        scored = score_alike(model, pairs.select("conversion", *inputs))
        auc[shuffled] = exact_auc(scored, "conversion", "probability", "copies").first()["auc"]
    base = auc.pop("")
    drops = {c: None if base is None else base - a for c, a in auc.items()}
    return spark.createDataFrame(
        [(c, base, auc[c], drop, None if drop is None else 1 + sum(d > drop for d in drops.values()))
         for c, drop in drops.items()],
        "column_name string, base_auc double, shuffled_auc double, auc_drop double, drop_rank int")
