"""Row-level operators on a small table with nulls and stray spellings."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from promolens.operators import transform as tf
from promolens.sources.tables import query_table

ROWS = [(1, "Suburbs", 2.5, "10"), (2, "Suburbs ", -2.5, None), (3, None, 29.99, "5"), (4, "suburbs", None, "10")]
SCHEMA = "customer bigint, customer_location string, spend double, campaign string"


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_select_cast_and_money(df):
    picked = tf.select_columns(df, {"customer": "id", "spend": "amount"})
    assert picked.columns == ["id", "amount"]
    cast = tf.cast_columns(df, {"campaign": "int"})
    assert dict(cast.dtypes)["campaign"] == "int"
    money = {r.customer: r.spend for r in tf.cast_money(df, ["spend"]).collect()}
    assert money == {1: Decimal(3), 2: Decimal(-3), 3: Decimal(30), 4: None}


def test_recode_is_exact(df):
    recoded = [r.customer_location for r in tf.recode_values(df, "customer_location", {"Suburbs": "Suburban"})
               .orderBy("customer").collect()]
    assert recoded == ["Suburban", "Suburbs ", None, "suburbs"]


def test_filters_and_drop(df):
    assert [r.customer for r in tf.filter_equals(df, "campaign", "10").collect()] == [1, 4]
    assert [r.customer for r in tf.filter_null(df, "customer_location").collect()] == [3]
    assert tf.drop_columns(df, ["campaign"]).columns == ["customer", "customer_location", "spend"]


def test_sorts_put_nulls_first_ascending_and_last_descending(df):
    assert [r.customer for r in tf.sort_rows(df, ["spend"]).collect()] == [4, 2, 1, 3]
    assert [r.customer for r in tf.sort_rows(df, ["spend"], descending=True).collect()] == [3, 1, 2, 4]
    assert [r.customer for r in tf.preview(df, 2, ["customer_location"]).collect()] == [3, 1]


def test_conform_schema_names_missing_columns(df):
    target = T.StructType([T.StructField("campaign", T.IntegerType()), T.StructField("customer", T.LongType()),
                           T.StructField("channel", T.StringType())])
    with pytest.raises(ValueError, match="channel"):
        tf.conform_schema(df, target)
    conformed = tf.conform_schema(df, target, missing="null")
    assert conformed.dtypes == [("campaign", "int"), ("customer", "bigint"), ("channel", "string")]
    assert conformed.where("channel IS NULL").count() == 4


def test_union_by_name_and_by_position(spark, df):
    other = spark.createDataFrame([("x", 9, 1.0, "5")], "customer_location string, customer bigint, spend double, campaign string")
    assert tf.union_sources([df, other]).where("customer = 9").count() == 1
    assert tf.union_sources([df, df], by_name=False).count() == 8
    assert tf.drop_duplicates(tf.union_sources([df, df])).count() == 4


def test_query_table_by_name(spark, df):
    df.createOrReplaceTempView("transform_rows")
    assert query_table(spark, "SELECT count(*) AS n FROM transform_rows").first().n == 4
