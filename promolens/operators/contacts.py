"""Each feed row's previous contact with the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from promolens.operators.ranking import exclusive_scan


def previous_contact(feed: DataFrame) -> DataFrame:
    """The feed rows with ``previous_landed_at``, when the customer's last rows
    before this one landed, and ``previous_campaign``, the highest discount
    among those; both null at the first contact.

    Rows that landed at the same time are one contact. The last contact is the
    running maximum over contacts in the order of customer and time, so the
    contacts of a shared account spread over tasks like any others.
    """
    contacts = feed.groupBy("customer", "landed_at").agg(F.max("campaign").alias("campaign")).withColumn(
        "_contact", F.struct("customer", "landed_at", "campaign"))
    scanned = exclusive_scan(contacts, [F.col("customer").asc(), F.col("landed_at").asc()], {"_last": ("max", "_contact")})
    same = F.col("_last.customer") == F.col("customer")
    found = scanned.where(same).select(F.col("customer").alias("_customer"), F.col("landed_at").alias("_landed_at"),
                                       F.col("_last.landed_at").alias("previous_landed_at"),
                                       F.col("_last.campaign").alias("previous_campaign"))
    return feed.join(found, (F.col("customer") == F.col("_customer")) & (F.col("landed_at") == F.col("_landed_at")), "left").select(
        *feed.columns, "previous_landed_at", "previous_campaign")
