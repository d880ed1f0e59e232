"""Alarms for numbered feed files that are overdue.

The stream keeps the earliest landing time of each file. After every batch,
files whose time is up are compared with the alarms of earlier batches, so each
alarm is raised once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from promolens.sources.paths import exists
from promolens.streaming.feed import drain

NAME = r"^part-([0-9]{3})-([0-9]{5})(-resent)?\.csv$"
ALARMS = "file_name string, due_at timestamp, alarm_at timestamp"


def due_files(landed: DataFrame, patience: Column | None = None) -> DataFrame:
    """Every numbered file that some later number of its part has overtaken, or
    that has not landed at all: ``file_name``, ``due_at``, ``alarm_at`` and ``landed_at``.

    ``landed`` has ``source_file`` and ``landed_at``. A file is due when the first
    file with a higher number lands, and alarming ``patience`` (an hour) later.
    Resent files count as the file they repeat; other names are ignored. A part
    has one row per file here, not per feed row.
    """
    patience = patience if patience is not None else F.expr("INTERVAL 1 HOUR")
    files = (landed.where(F.col("source_file").rlike(NAME))
             .groupBy(F.regexp_extract("source_file", NAME, 1).alias("part"),
                      F.regexp_extract("source_file", NAME, 2).cast("int").alias("number"))
             .agg(F.min("landed_at").alias("landed_at")))
    order = Window.partitionBy("part").orderBy("number")
    seen = files.withColumns({
        "_after": F.min("landed_at").over(order.rowsBetween(1, Window.unboundedFollowing)),
        "_before": F.coalesce(F.lag("number").over(order), F.lit(-1))})
    overtaken = seen.select("part", "number", F.col("_after").alias("due_at"), "landed_at").where("due_at is not null")
    # numbers that never landed lie between two that did
    missing = seen.where("number > _before + 1").select(
        "part", F.explode(F.sequence(F.col("_before") + 1, F.col("number") - 1)).alias("number"),
        F.least("landed_at", "_after").alias("due_at"), F.lit(None).cast("timestamp").alias("landed_at"))
    name = F.concat(F.lit("part-"), "part", F.lit("-"), F.lpad(F.col("number").cast("string"), 5, "0"), F.lit(".csv"))
    return overtaken.union(missing).select(name.alias("file_name"), "due_at", (F.col("due_at") + patience).alias("alarm_at"), "landed_at")


def overdue_files(sdf: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Take in what has landed, raise the alarms that are due by the feed's own
    clock (its latest ``landed_at``) and return all of them so far.

    Alarms are appended to ``output/alarms``, one folder per batch. A batch
    repeated after a failure writes the same folder again. ``landed_at`` tells
    when an overdue file arrived in the end, null while it is missing. A file
    that lands exactly at ``alarm_at`` raises no alarm.
    """
    spark = sdf.sparkSession
    alarms, state = f"{output}/alarms", f"{output}/files"

    def raised(before: int | None = None) -> DataFrame:
        if not exists(spark, alarms):
            return spark.createDataFrame([], ALARMS)
        found = spark.read.schema(f"{ALARMS}, batch long").parquet(alarms)
        return (found if before is None else found.where(F.col("batch") < before)).drop("batch")

    def check(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/batch={number}")
        files = spark.read.parquet(f"{state}/batch={number}")
        clock = files.agg(F.max("landed_at").alias("clock"))  # one row
        late = due_files(files).join(F.broadcast(clock), F.col("clock") >= F.col("alarm_at")).where(
            "landed_at is null or landed_at > alarm_at")
        new = late.join(raised(number), "file_name", "left_anti").select("file_name", "due_at", "alarm_at")
        new.write.mode("overwrite").parquet(f"{alarms}/batch={number}")

    files = sdf.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    drain(files.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
          .foreachBatch(check).trigger(availableNow=True).start())
    if not exists(spark, state):
        return raised().withColumn("landed_at", F.lit(None).cast("timestamp"))
    batches = spark.read.parquet(state)
    newest = batches.where(F.col("batch") == batches.select(F.max("batch")).scalar())
    return raised().join(due_files(newest).select("file_name", "landed_at"), "file_name", "left")
