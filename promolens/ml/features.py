"""Splits, class balancing and the feature stages of the conversion model.

MLlib fits each stage with a distributed pass; only its summary (quantile
splits, label lists, slot ranges) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler, OneHotEncoder, QuantileDiscretizer, SQLTransformer, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from promolens.operators.ranking import exclusive_scan
from promolens.schemas import MODEL_CATEGORIES

SPLIT_SEED = 2019
TRAIN, VALIDATION = "train", "validation"

# The keyed split: a multiplicative hash of the customer number (the
# Park-Miller "minimal standard" multiplier and modulus), then a percentage.
HASH_MULTIPLIER = 48271
HASH_MODULUS = 2147483647

SPEND_VALUE = "previous_spend_value"
BUCKET = "previous_spend_binned"
FEATURE_CATEGORIES = [BUCKET] + MODEL_CATEGORIES
# What the model knows of a customer: rows alike in these columns are alike to it.
INPUTS = ["previous_spend"] + MODEL_CATEGORIES


def labelled(campaigns: DataFrame) -> DataFrame:
    """Rows with a known outcome."""
    return campaigns.where(F.col("conversion").isNotNull())


def model_rows(campaigns: DataFrame) -> DataFrame:
    """Rows the model can learn from: known outcome and previous spend."""
    return labelled(campaigns).where(F.col("previous_spend").isNotNull())


def random_split(df: DataFrame, train_fraction: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``side``: ``train`` with probability ``train_fraction``, else
    ``validation``. Each row gets exactly one side. The draw is seeded, but
    which rows land where can change with the data's partitioning."""
    return df.withColumn("side", F.when(F.rand(seed) < train_fraction, F.lit(TRAIN))
                         .otherwise(F.lit(VALIDATION)))


def keyed_side(key: str | Column = "customer", train_percent: int = 70) -> Column:
    """``train`` when ``(key * 48271) mod 2147483647 mod 100 < train_percent``
    in 64-bit arithmetic, else ``validation``. Every row of a customer lands on
    the same side, whatever the partitioning."""
    k = (F.col(key) if isinstance(key, str) else key).cast("long")
    bucket = (k * F.lit(HASH_MULTIPLIER)) % F.lit(HASH_MODULUS) % F.lit(100)
    return F.when(bucket < train_percent, F.lit(TRAIN)).otherwise(F.lit(VALIDATION))


def keyed_split(df: DataFrame, key: str = "customer", train_percent: int = 70) -> DataFrame:
    """Add ``side`` from a hash of ``key``; see ``keyed_side``."""
    return df.withColumn("side", keyed_side(key, train_percent))


def balance_classes(df: DataFrame, label: str = "conversion", fractions: dict | None = None,
                    seed: int = SPLIT_SEED) -> DataFrame:
    """Keep each row with the probability given for its label (by default all
    conversions and about half of the non-conversions). Labels not listed,
    and null labels, are dropped. The draw is independent of any split."""
    fractions = fractions if fractions is not None else {0: 0.5, 1: 1.0}
    return df.sampleBy(label, fractions=fractions, seed=seed)


def approximate_splits(df: DataFrame, col: str = "previous_spend", buckets: int = 5,
                       relative_error: float = 0.001) -> list[float]:
    """Inner split points at the approximate ``i/buckets`` quantiles,
    equal ones merged. Each has rank within ``relative_error * n`` of its
    target; only these ``buckets - 1`` numbers reach the driver."""
    probs = [i / buckets for i in range(1, buckets)]
    splits = df.select(F.col(col).cast("double").alias(col)).approxQuantile(col, probs, relative_error)
    return sorted(set(splits))


def bucket_of(col: str, splits: Iterable[float]) -> Column:
    """Number of splits at or below the value, as double: lower edges
    included, open ends, null stays null."""
    value = F.col(col).cast("double")
    count = sum((F.when(value >= F.lit(s), 1).otherwise(0) for s in splits), F.lit(0))
    return F.when(value.isNull(), F.lit(None)).otherwise(count.cast("double"))


def previous_spend_bins(df: DataFrame, buckets: int = 5, relative_error: float = 0.001) -> DataFrame:
    """Bucket ``previous_spend`` at approximate quantiles: customer,
    previous_spend and bucket."""
    splits = approximate_splits(df, "previous_spend", buckets, relative_error)
    return df.select("customer", "previous_spend", bucket_of("previous_spend", splits).alias("bucket"))


def category_indexes(df: DataFrame, cols: Iterable[str] = MODEL_CATEGORIES) -> DataFrame:
    """Frequency-ordered codes per categorical column, as text.

    Per column and distinct non-null value: ``row_count`` and ``code`` (from
    0.0, most frequent first, ties by value in code-point order). Per
    column, one more row with a null value: the null count and the code that
    null and unseen values share, the number of distinct values. Codes come
    from a parallel prefix scan over the distinct values in (column, count
    descending, value) order, less the position of the column's first value,
    so no task holds all the values of a column.
    """
    cols = list(cols)
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    # One aggregation over the table; both outputs below derive from it.
    counts = (as_text.unpivot([], cols, "column_name", "value")
              .groupBy("column_name", "value").agg(F.count("*").alias("row_count")))
    ranked = exclusive_scan(
        counts.where(F.col("value").isNotNull()).withColumn("_one", F.lit(1)),
        [F.col("column_name").asc(), F.col("row_count").desc(), F.col("value").asc()],
        {"_before": ("sum", "_one")})
    # One row per column: where its values start in the scan order.
    starts = ranked.groupBy("column_name").agg(F.min("_before").alias("_start"))
    coded = (ranked.join(F.broadcast(starts), "column_name")
             .withColumn("code", (F.col("_before") - F.col("_start")).cast("double")))
    # Every column gets its null row, with 0 nulls when it has none.
    zeros = df.sparkSession.createDataFrame([(c, None, 0) for c in cols],
                                            "column_name string, value string, row_count bigint")
    per_column = counts.unionByName(zeros).groupBy("column_name").agg(
        F.count_if(F.col("value").isNotNull()).alias("_labels"),
        F.sum(F.when(F.col("value").isNull(), F.col("row_count")).otherwise(0)).alias("row_count"))
    null_rows = per_column.select(
        "column_name", F.lit(None).cast("string").alias("value"),
        F.col("row_count").cast("long").alias("row_count"), F.col("_labels").cast("double").alias("code"))
    return coded.select("column_name", "value", "row_count", "code").unionByName(null_rows)


def known_categories(df: DataFrame) -> list[str]:
    """The categories that have a value at all; the others' blocks have width 0."""
    stored = [c for c in FEATURE_CATEGORIES if c in df.columns]
    counts = df.agg(*[F.count(c).alias(c) for c in stored]).first() if stored else {}
    return [c for c in FEATURE_CATEGORIES if c not in stored or counts[c]]


def feature_stages(buckets: int = 5, relative_error: float = 0.001,
                   categories: Iterable[str] = FEATURE_CATEGORIES) -> list:
    """Unfitted stages: spend bucket, category codes, one-hot blocks and the
    assembled vector ``features`` (raw previous spend first).

    Null and unseen categories take the extra code, which is the slot the
    one-hot encoder drops, so they encode as all zeros; a block is as wide as
    its column's distinct values.
    """
    categories = list(categories)
    index_cols = [f"{c}_index" for c in categories]
    onehot_cols = [f"{c}_onehot" for c in categories]
    return [
        SQLTransformer(statement=f"SELECT *, CAST(previous_spend AS DOUBLE) AS {SPEND_VALUE} FROM __THIS__"),
        QuantileDiscretizer(numBuckets=buckets, relativeError=relative_error,
                            inputCol=SPEND_VALUE, outputCol=BUCKET),
        StringIndexer(inputCols=categories, outputCols=index_cols,
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=True),
        VectorAssembler(inputCols=[SPEND_VALUE] + onehot_cols, outputCol="features"),
    ]


def alike(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per combination of the model's inputs and ``keys``, with its
    number of ``copies``. Spend is in whole units and the other inputs have few
    values, so there are far fewer combinations than customers."""
    return rows.groupBy(*INPUTS, *keys).agg(F.count("*").alias("copies"))


def scaler_stage() -> MinMaxScaler:
    """Scale each slot to its training range; a constant slot becomes 0.5."""
    return MinMaxScaler(inputCol="features", outputCol="scaled")


def fit_features(df: DataFrame, scaled: bool = False) -> PipelineModel:
    stages = feature_stages(categories=known_categories(df)) + ([scaler_stage()] if scaled else [])
    return Pipeline(stages=stages).fit(df)


def feature_vectors(rows: DataFrame) -> DataFrame:
    """customer, conversion and ``features`` as ``array<double>``, with every
    stage fitted on ``rows``."""
    model = fit_features(rows)
    return model.transform(rows).select("customer", "conversion",
                                        vector_to_array("features").alias("features"))


def scaled_features(rows: DataFrame) -> DataFrame:
    """``feature_vectors`` with every slot scaled to its range over ``rows``."""
    model = fit_features(rows, scaled=True)
    return model.transform(rows).select("customer", "conversion",
                                        vector_to_array("scaled").alias("scaled"))
