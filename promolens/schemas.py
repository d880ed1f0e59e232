"""Declared schemas of the campaign data.

Money arrives as double with cents and is stored as ``decimal(10,0)``: whole
currency units, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 0)

# Targeting records from the web and app systems, as the jobs declare them.
DETAILS_COLUMNS = [
    "customer", "last_purchase", "previous_spend", "mens", "womens",
    "customer_location", "newbie", "channel", "campaign", "dm_campaign",
]
DETAILS = T.StructType([
    T.StructField("customer", T.LongType()),
    T.StructField("last_purchase", T.StringType()),
    T.StructField("previous_spend", MONEY),
    T.StructField("mens", T.IntegerType()),
    T.StructField("womens", T.IntegerType()),
    T.StructField("customer_location", T.StringType()),
    T.StructField("newbie", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("campaign", T.IntegerType()),
    T.StructField("dm_campaign", T.StringType()),
])

RESULTS_COLUMNS = ["customer_id", "conversion", "spend"]
RESULTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("conversion", T.IntegerType()),
    T.StructField("spend", MONEY),
])

# The cleaned campaign table: details joined to results, less dm_campaign.
CAMPAIGN_COLUMNS = [
    "customer", "last_purchase", "previous_spend", "mens", "womens",
    "customer_location", "newbie", "channel", "campaign", "conversion", "spend",
]
CAMPAIGN = T.StructType(
    [f for f in DETAILS.fields if f.name != "dm_campaign"] + list(RESULTS.fields[1:])
)

# The live feed's part files carry the campaign columns, in this order.
FEED = CAMPAIGN
FEED_COLUMNS = CAMPAIGN_COLUMNS

# The run table has the shape of the experiment log.
KEY_VALUE_TEXT = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))
KEY_VALUE_NUMBER = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())]))
RUNS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("tags", KEY_VALUE_TEXT),
    T.StructField("params", KEY_VALUE_TEXT),
    T.StructField("metrics", KEY_VALUE_NUMBER),
    T.StructField("model_path", T.StringType()),
])

# Categorical inputs of the conversion model, in feature order.
MODEL_CATEGORIES = ["mens", "womens", "customer_location", "newbie", "channel", "campaign"]
