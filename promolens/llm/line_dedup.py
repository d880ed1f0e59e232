"""Remove lines that many sites repeat.

How many distinct sites hold a line is estimated with HyperLogLog sketches,
which merge over any number of tasks. Only lines whose estimate is close to the
threshold get an exact count. Such a line stays where it comes first and goes
everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from promolens.llm.words import trimmed

#: Rows of the document table, under a name that no other column can clash with.
ROW = "_row"
#: Lines of fewer characters, such as "So it is.", recur by chance.
BRIEF_CHARS = 12


def _digest(text: Column, names: tuple[str, str]) -> list[Column]:
    """128 bits of hash in two longs."""
    return [F.xxhash64(text).alias(names[0]), F.xxhash64(F.lit("second"), text).alias(names[1])]


def _lines(rows: DataFrame) -> DataFrame:
    """The lines of each document, with the document's key and digest. A line
    without a word gets a digest of its own place, so it equals no other."""
    parts = rows.select("key", "t1", "t2", "site", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    blank = trimmed(F.col("line")) == ""
    place = F.concat_ws(":", F.lit("\n"), "key", "t1", "at")
    return parts.select("key", "t1", "t2", "site", "at", (~blank).alias("worded"),
                        (F.length("line") < BRIEF_CHARS).alias("brief"),
                        *_digest(F.when(blank, place).otherwise(F.col("line")), ("l1", "l2")))


def widespread_lines(lines: DataFrame, min_sites: int, brief_min_sites: int, precision: int = 12) -> DataFrame:
    """Digest (`l1`, `l2`), `first` place and number of `places` of each line on `min_sites` or more
    distinct sites; brief lines need `brief_min_sites` too. Null sites do not count."""
    error = 3 * 1.04 / 2 ** (precision / 2)  # three standard errors of the sketch
    needed = F.when(F.max("brief"), max(min_sites, brief_min_sites)).otherwise(min_sites)
    spread = (lines.where("worded").groupBy("l1", "l2")
              .agg(F.hll_sketch_agg("site", F.lit(precision)).alias("sites"), F.min(F.struct("key", "t1", "at")).alias("first"),
                   F.count("*").alias("places"), needed.alias("needed"))
              .select("l1", "l2", "first", "places", "needed", F.hll_sketch_estimate("sites").alias("estimate"))
              .where(F.col("estimate") >= F.floor(F.col("needed") * (1 - error))).checkpoint())
    clear = F.col("estimate") > F.col("needed") * (1 + error)
    near = spread.where(~clear)
    exact = (find_lines(lines.where(F.col("site").isNotNull()), near.select("l1", "l2", "places", "needed"), "inner")
             .select("l1", "l2", "needed", "site").distinct().groupBy("l1", "l2", "needed").count()
             .where(F.col("count") >= F.col("needed")))
    return spread.where(clear).select("l1", "l2", "first", "places").union(
        near.join(exact, ["l1", "l2"], "left_semi").select("l1", "l2", "first", "places"))


def find_lines(lines: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join the lines to `found`, some of them by digest with their number of
    `places`. The places of a very common line are spread over many tasks."""
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = (found.agg(F.sum("places")).first()[0] or 0) // partitions + 1
    spread = found.withColumn("tasks", F.ceil(F.col("places") / share).cast("int"))
    # fewer lines than there are partitions can exceed the share
    common = spread.where("tasks > 1").select(F.col("l1").alias("c1"), F.col("l2").alias("c2"), "tasks")
    dealt = (lines.join(F.broadcast(common), (F.col("l1") == F.col("c1")) & (F.col("l2") == F.col("c2")), "left")
             .withColumn("task", F.pmod(F.hash("key", "t1", "at"), F.coalesce("tasks", F.lit(1)))).drop("c1", "c2", "tasks"))
    copied = spread.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks", "places")
    return dealt.join(copied, ["l1", "l2", "task"], how)


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                          min_sites: int = 5, brief_min_sites: int = 10, into: str = "removed_lines") -> DataFrame:
    """The documents without lines that `min_sites` or more distinct sites
    hold, plus the column `into`, their number in each document.

    Five sites suffice by default, as a passage that many documents share can
    lie mostly on one large site. Lines under BRIEF_CHARS characters must be on
    `brief_min_sites` as well, so that chance repeats stay.

    A removed line stays in the document of the smallest key that has it, at
    its first place. Lines without a word are kept. A null text stays null.
    Rows with equal key and text share one result; keys may be null. All other
    columns stay as they are, but an incoming one named `into` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW)).select(
        ROW, F.col(f"{ROW}.{key}").alias("key"), F.col(f"{ROW}.{site}").cast("string").alias("site"),
        F.col(f"{ROW}.{text}").alias("text")).select("*", *_digest(F.col("text"), ("t1", "t2")))
    lines = _lines(rows)
    found = widespread_lines(lines, min_sites, brief_min_sites).checkpoint()
    here = F.struct("key", "t1", "at")
    marked = find_lines(lines, found, "left").select(
        F.col("key").alias("k"), F.col("t1").alias("k1"), F.col("t2").alias("k2"), "at",
        (F.col("first").isNotNull() & ~F.col("first").eqNullSafe(here)).alias("goes"))
    goes = (marked.groupBy("k", "k1", "k2").agg(F.collect_set(F.when(F.col("goes"), F.col("at"))).alias("out"))
            .where(F.size("out") > 0))
    joined = rows.join(goes, F.col("key").eqNullSafe(F.col("k")) & (F.col("t1") == F.col("k1"))
                       & (F.col("t2") == F.col("k2")), "left")
    joined = joined.withColumn("parts", F.when(F.size("out") > 0, F.split("text", "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "out")
    kept = F.array_join(F.transform(stay, lambda at: F.get(F.col("parts"), at)), "\n")
    cut = joined.select(ROW, F.when(F.size("out") > 0, kept).otherwise(F.col("text")).alias("new"),
                        F.when(F.size("out") > 0, F.size("out")).otherwise(F.lit(0)).alias("n"))
    return cut.select(*[F.col("new").alias(c) if c == text else F.col(f"{ROW}.`{c}`").alias(c)
                        for c in docs.columns if c != into], F.col("n").alias(into))
