"""Streaming queries over the live feed's landing folder.

Part files arrive as headerless CSV in the campaign shape. Each query keeps
its progress and any running state in its own checkpoint folder, so a
restart resumes where it stopped: a file already taken in adds nothing, and
a newly landed file adds exactly its rows. Queries are drained with an
``availableNow`` trigger (everything that has landed, then stop), which
suits a scheduled job; the same plans run continuously with another trigger.

Running aggregates write their complete result per micro-batch into a
folder per batch; readers take the latest batch. Nothing passes through the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from promolens.operators.feed_files import feed_landing_gaps
from promolens.operators.reports import scorecard
from promolens.operators.transform import recode_values
from promolens.plans.prepare import LOCATION_RECODE
from promolens.schemas import FEED, FEED_COLUMNS
from promolens.sources.csv import NULL_TOKEN
from promolens.sources.paths import exists, qualify

# A stream of many small micro-batches spends much of its time on its logs. Their
# files are listed in every micro-batch, so old ones are removed after a minute.
SMALL_BATCHES = {"spark.sql.streaming.fileSource.log.cleanupDelay": "1m",
                 "spark.sql.streaming.fileSink.log.cleanupDelay": "1m"}
# On a mounted folder, Spark's default way of writing a log entry starts several shell commands.
MOUNTED = {"spark.sql.streaming.checkpointFileManagerClass":
           "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"}


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None,
                pattern: str = "*.csv", max_file_age: str = "40000d") -> DataFrame:
    """The landing folder as a stream of campaign rows, with a declared schema.

    No inference pass runs. Money is declared ``decimal(10,0)``, so the reader
    rounds it to whole units, halves away from zero. ``source_file`` and
    ``landed_at`` come from each file's name and modification time. With
    ``files_per_trigger``, each micro-batch takes that many files, oldest
    first. The file source forgets files older than ``max_file_age`` behind
    the newest one it has seen; the default reaches back over a century, so a
    late file with an old modification time, even 1970's, is not skipped.
    Quoted values may span lines.
    """
    reader = (spark.readStream.schema(FEED)
              .option("header", False).option("quote", '"').option("escape", '"')
              .option("nullValue", NULL_TOKEN).option("pathGlobFilter", pattern)
              .option("maxFileAge", max_file_age).option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(landing).select(
        *FEED_COLUMNS,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"))


def drain(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, then make sure it stopped.
    It takes as long as it needs unless the caller sets a limit in seconds."""
    try:
        if timeout is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout):
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout}s")
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
    finally:
        if query.isActive:
            query.stop()


def stop_streams(spark: SparkSession, queries: list[StreamingQuery] | None = None) -> int:
    """Stop the given queries, or every active query of the session. Each
    resumes from its checkpoint when started again. Returns how many stopped."""
    targets = queries if queries is not None else list(spark.streams.active)
    for q in targets:
        if q.isActive:
            q.stop()
    return len(targets)


def start_append(sdf: DataFrame, name: str, table_path: str, checkpoint: str,
                 fmt: str = "parquet", **trigger) -> StreamingQuery:
    """Start appending the stream's rows to a named table and return the
    running query. ``trigger`` takes ``DataStreamWriter.trigger`` arguments,
    such as ``processingTime="1 minute"`` for a continuously running job."""
    return (sdf.writeStream.format(fmt).outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", table_path)
            .trigger(**(trigger or {"availableNow": True})).toTable(name))


def append_to_table(sdf: DataFrame, name: str, table_path: str, checkpoint: str,
                    fmt: str = "parquet", timeout: float | None = None) -> None:
    """Append everything that has landed to a named table, then stop;
    resumes from ``checkpoint``.

    The checkpoint is kept apart from the table's data. The file sink commits
    each micro-batch exactly once, so a restart neither loses nor repeats
    rows.
    """
    drain(start_append(sdf, name, table_path, checkpoint, fmt, availableNow=True), timeout)


@contextmanager
def small_batches(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Session settings under which a stream gets through many small
    micro-batches quickly. What the caller has set itself is left as it is."""
    wanted = SMALL_BATCHES | (MOUNTED if qualify(spark, checkpoint).startswith("file:") else {})
    own = {k: v for k, v in wanted.items() if k not in spark.conf.getAll}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in own:
            spark.conf.unset(key)


def ingest_feed(spark: SparkSession, landing: str, name: str, table_path: str, checkpoint: str,
                files_per_trigger: int = 1, pattern: str = "*.csv") -> DataFrame:
    """Take in the feed's part files, one per micro-batch by default, into a
    named table; every row once, unchanged apart from the money rounding."""
    with small_batches(spark, checkpoint):
        append_to_table(feed_stream(spark, landing, files_per_trigger, pattern).select(*FEED_COLUMNS),
                        name, table_path, checkpoint)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def clean_feed(sdf: DataFrame) -> DataFrame:
    """The batch preparation's cleaning, on a stream: drop rows equal to an
    earlier row on all eleven campaign columns (nulls equal), across the
    whole stream so far, then recode the location spelling.

    The seen rows live in the query's state store; there is no event time to
    expire them by, so the state grows with the distinct rows of the feed.
    The de-duplication shuffles each micro-batch by all eleven columns, so
    copies of one row within a micro-batch meet in one task; reading the
    landing folder with ``files_per_trigger`` bounds that by the batch size.
    """
    return recode_values(sdf.select(*FEED_COLUMNS).dropDuplicates(FEED_COLUMNS),
                         "customer_location", LOCATION_RECODE)


def clean_feed_within(sdf: DataFrame, limit: str = "30 days") -> DataFrame:
    """The same cleaning with a state that stops growing, and ``landed_at`` kept.

    A row is remembered until the feed has moved on by ``limit`` after it
    landed. A repeat within that time is dropped; a later one counts as new.
    Choose a limit longer than any file is late: rows that land with an older
    date than the feed's newest less ``limit`` are left out, and Spark counts
    them in the query's progress (``numRowsDroppedByWatermark``).
    """
    held = sdf.select(*FEED_COLUMNS, "landed_at").withWatermark("landed_at", limit)
    return recode_values(held.dropDuplicatesWithinWatermark(FEED_COLUMNS), "customer_location", LOCATION_RECODE)


def write_latest(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch's complete result to
    ``<output>/batch=<id>``; a replayed batch rewrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    return write


def read_latest(spark: SparkSession, output: str, schema: StructType | None = None) -> DataFrame:
    """The complete result written by the newest batch of ``write_latest``;
    with ``schema``, an empty result when no batch has run yet."""
    if schema is not None and not exists(spark, output):
        return spark.createDataFrame([], schema)
    everything = spark.read.parquet(output)
    newest = everything.select(F.max("batch")).scalar()
    return everything.where(F.col("batch") == newest).drop("batch")


def running_aggregate(sdf: DataFrame, keys: list[str], aggregates: list[Column], output: str,
                      checkpoint: str, timeout: float | None = None) -> DataFrame:
    """Keep ``aggregates`` per ``keys`` current over the stream, with the
    running state in ``checkpoint``, and return the latest complete result."""
    result = sdf.groupBy(*keys).agg(*aggregates)
    query = (result.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_latest(output))
             .trigger(availableNow=True).start())
    drain(query, timeout)
    return read_latest(sdf.sparkSession, output, result.schema)


def stream_snapshot(sdf: DataFrame, output: str, checkpoint: str, mode: str = "append",
                    timeout: float | None = None) -> DataFrame:
    """Process what has arrived and return it as a batch DataFrame.

    ``append`` writes the stream's rows to Parquet files under ``output``
    and returns everything written so far; ``complete`` (for an aggregated
    stream) returns the latest complete result. Both resume from
    ``checkpoint``, so a second call adds only what arrived since.
    """
    if mode == "append":
        query = (sdf.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).option("path", output)
                 .trigger(availableNow=True).start())
        drain(query, timeout)
        return sdf.sparkSession.read.schema(sdf.schema).parquet(output)
    if mode == "complete":
        query = (sdf.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                 .foreachBatch(write_latest(output)).trigger(availableNow=True).start())
        drain(query, timeout)
        return read_latest(sdf.sparkSession, output, sdf.schema)
    raise ValueError(f"mode must be 'append' or 'complete', not {mode!r}")


def conversions_by_campaign(sdf: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Running ``responses`` (rows with a known outcome, 0 and 1 alike) and
    ``conversions`` per discount amount, most conversions first."""
    result = running_aggregate(
        sdf, ["campaign"],
        [F.count("conversion").alias("responses"),
         F.count_if(F.col("conversion") == 1).alias("conversions")],
        output, checkpoint)
    return result.orderBy(F.col("conversions").desc(), F.col("campaign").asc_nulls_last())


def spend_by_channel(sdf: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Running ``row_count`` and total rounded ``spend`` per channel, lowest first."""
    result = running_aggregate(
        sdf, ["channel"], [F.count("*").alias("row_count"), F.sum("spend").alias("spend")],
        output, checkpoint)
    return result.select("channel", "row_count", "spend").orderBy(F.col("spend").asc_nulls_first())


def campaign_report(sdf: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """The average-spend-per-conversion report, kept current: converted rows
    and their mean spend per discount amount."""
    converted = sdf.where(F.col("conversion") == 1)
    return running_aggregate(
        converted, ["campaign"],
        [F.count("*").alias("converted_rows"), F.avg("spend").alias("average_spend")],
        output, checkpoint)


def landing_gaps(sdf: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """How long after the file before it by name each delivered file landed.

    The stream keeps the earliest landing time per file name. The gaps follow
    from that state, so a file that lands late corrects the gap of the next one.
    """
    return feed_landing_gaps(running_aggregate(
        sdf, ["source_file"], [F.min("landed_at").alias("landed_at")], output, checkpoint))


def compare_with_past(past: DataFrame, sdf: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Per discount amount, known outcomes, conversion rate and average spend
    per conversion of the ``past`` campaign rows beside those of the cleaned
    feed so far. A discount found on one side only has a row too."""
    def figures(cards: DataFrame, side: str) -> DataFrame:
        return cards.select(F.col("campaign").alias(f"{side}_campaign"), F.col("labelled").alias(f"{side}_labelled"),
                            F.col("conversion_rate").alias(f"{side}_rate"),
                            F.col("average_spend").alias(f"{side}_average_spend"))

    live = stream_snapshot(scorecard(clean_feed(sdf), ["campaign"]), output, checkpoint, "complete")
    both = figures(scorecard(past, ["campaign"]), "past").join(
        figures(live, "live"), F.col("past_campaign").eqNullSafe(F.col("live_campaign")), "full_outer")
    known = lambda side: F.coalesce(f"{side}_labelled", F.lit(0)).alias(f"{side}_labelled")
    return both.select(F.coalesce("past_campaign", "live_campaign").alias("campaign"),
                       known("past"), "past_rate", "past_average_spend",
                       known("live"), "live_rate", "live_average_spend")


def stream_from_table(spark: SparkSession, name: str) -> DataFrame:
    """A stream-fed table as a stream: the rows already there, then new ones."""
    return spark.readStream.table(name)


def table_snapshot(spark: SparkSession, name: str) -> DataFrame:
    """A batch read of the rows committed to a stream-fed table so far."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_readback(spark: SparkSession, name: str, output: str, checkpoint: str) -> DataFrame:
    """Count a stream-fed table's rows as a stream (existing rows, then new
    ones, until caught up) and as a batch snapshot after a catalog refresh.
    One row: ``streamed_rows`` and ``snapshot_rows``."""
    streamed = running_aggregate(stream_from_table(spark, name), [],
                                 [F.count("*").alias("streamed_rows")], output, checkpoint)
    snapshot = table_snapshot(spark, name).select(F.count("*")).scalar()
    # No micro-batch runs for an empty table, so the count may have no row.
    total = streamed.agg(F.coalesce(F.sum("streamed_rows"), F.lit(0)).cast("long").alias("streamed_rows"))
    return total.select("streamed_rows", snapshot.alias("snapshot_rows"))
