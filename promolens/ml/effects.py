"""The effect of a high discount on each customer's chance of buying.

Customers who got a high discount may differ from the rest, so the estimate is
doubly robust: models of the outcome are corrected by how likely each customer
was to get the discount. It holds when either kind of model is right. No model
scores a customer that it learned from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from promolens.functions.customers import SHARED_ACCOUNT
from promolens.ml.features import SPEND_VALUE

TRAITS = ("mens", "womens", "customer_location", "newbie", "channel")


def discount_effect(campaigns: DataFrame, threshold: int = 15, folds: int = 2, shared_account: int = SHARED_ACCOUNT) -> DataFrame:
    """Per row with a known outcome, discount and previous spend: ``high_chance``
    of a discount from ``threshold`` up, ``buy_low`` and ``buy_high`` (chance of
    buying under either), ``effect`` and ``corrected_effect``, whose mean
    estimates the average effect.

    Customers are dealt to ``folds`` by a hash; each fold is scored by models
    fitted on the others. Rows of ``shared_account`` belong to many people and
    are left out. Both kinds of discount must occur in every fold.
    """
    rows = campaigns.where(F.col("conversion").isNotNull() & F.col("campaign").isNotNull() & F.col("previous_spend").isNotNull()
                           & (F.col("customer") != shared_account))
    # the features are chosen without a look at outcomes, so they may be fitted on all rows
    rows = rows.withColumns({SPEND_VALUE: F.col("previous_spend").cast("double"),
                             "_high": (F.col("campaign") >= threshold).cast("int"),
                             "_fold": F.pmod(F.xxhash64("customer"), F.lit(folds)).cast("int"),
                             **{f"_{t}": F.coalesce(F.trim(F.lower(F.col(t).cast("string"))), F.lit("none")) for t in TRAITS}})
    codes = [f"_{t}_code" for t in TRAITS] + ["_spend_code"]
    stages = [QuantileDiscretizer(numBuckets=10, inputCol=SPEND_VALUE, outputCol="_spend_code", relativeError=0.001),
              StringIndexer(inputCols=[f"_{t}" for t in TRAITS], outputCols=codes[:-1], handleInvalid="keep"),
              OneHotEncoder(inputCols=codes, outputCols=[f"{c}_slots" for c in codes]),
              VectorAssembler(inputCols=[f"{c}_slots" for c in codes], outputCol="_features")]
    ready = Pipeline(stages=stages).fit(rows).transform(rows).select(
        "customer", "campaign", "conversion", "_high", "_fold", "_features").checkpoint()

    def scored(fold: int) -> DataFrame:
        others, own = ready.where(F.col("_fold") != fold), ready.where(F.col("_fold") == fold)
        for name, label, known in (("high_chance", "_high", others), ("buy_low", "conversion", others.where("_high = 0")),
                                   ("buy_high", "conversion", others.where("_high = 1"))):
            model = LogisticRegression(featuresCol="_features", labelCol=label, regParam=1e-4, maxIter=50,
                                       probabilityCol="_p", predictionCol="_y", rawPredictionCol="_r").fit(known)
            own = model.transform(own).withColumn(name, vector_to_array("_p")[1]).drop("_p", "_y", "_r")
        return own

    effect = F.col("buy_high") - F.col("buy_low")
    corrected = F.when(F.col("_high") == 1, effect + (F.col("conversion") - F.col("buy_high")) / F.col("high_chance")).otherwise(
        effect - (F.col("conversion") - F.col("buy_low")) / (1 - F.col("high_chance")))
    return reduce(DataFrame.union, [scored(f) for f in range(folds)]).select(
        "customer", "campaign", "conversion", "high_chance", "buy_low", "buy_high", effect.alias("effect"),
        corrected.alias("corrected_effect"))
