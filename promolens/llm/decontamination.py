"""Find benchmark items inside documents.

An item counts as contained when a document holds at least `least` of its word
shingles. Items are partitioned by size. From each, as many shingles of least
hash (its MinHash sample) are taken as leave no way to miss a document: with
80 % contained, one of any 20 % and one more of the shingles must be there.
Documents that hold one of these and are large enough are then compared
shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from promolens.llm.words import run_hashes

SHINGLE_WORDS = 5
#: Thai and Lao, Burmese, Khmer, Japanese syllables and Chinese characters.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF]"


def _hashes(words: Column, lengths: list[int]) -> Column:
    """Distinct hashes of all runs of these many words."""
    each = [run_hashes(words, n) for n in lengths]
    return F.array_distinct(F.concat(*each) if len(each) > 1 else each[0])


def _worded(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add `words`: lower-case runs of letters, marks and digits. In scripts
    without spaces each character is a word."""
    whole = F.lower(F.coalesce(F.col(text), F.lit("")))
    apart = F.when(whole.rlike(UNSPACED), F.regexp_replace(whole, f"({UNSPACED})", " $1 ")).otherwise(whole)
    parts = F.split(apart, r"[^\p{L}\p{M}\p{N}]+")
    return rows.withColumn("words", F.array_remove(parts, ""))


def benchmark_shingles(benchmark: DataFrame, key: str, text: str, length: int, least: float) -> DataFrame:
    """`ref` and `item` (key) of each benchmark text, its distinct `shingles` as hashes, `size` and the MinHash
    `sample`. An item shorter than a shingle is one of its own `length`. Items without a word hold nothing to find."""
    rows = _worded(benchmark.select(F.col(key).alias("item"), F.col(text).alias("text")).distinct())
    rows = rows.select("item", F.xxhash64("item", "text").alias("ref"), "words").withColumn(
        "length", F.least(F.size("words"), F.lit(length)))
    own = F.coalesce(*[F.when(F.col("length") == n, run_hashes(F.col("words"), n)) for n in range(length, 0, -1)],
                     F.array().cast("array<long>"))
    rows = rows.withColumn("shingles", F.sort_array(F.array_distinct(own)))
    rows = rows.where(F.size("shingles") > 0).withColumn("size", F.size("shingles"))
    # items of one partition: sizes that may lack equally many shingles
    lacking = F.floor(F.col("size") * (1 - least) + 1e-9).cast("int")
    return rows.select("ref", "item", "length", "shingles", "size", F.slice("shingles", 1, lacking + 1).alias("sample"))


def contained_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item_key: str = "item_id", item_text: str = "text", length: int = SHINGLE_WORDS,
                    least: float = 0.8, min_words: int = 1) -> DataFrame:
    """One row per document and benchmark item that it contains: their keys,
    `shared` and `size` (shingles) and `containment`, at least `least`.

    Case and punctuation do not count. An item of fewer words than a shingle is
    found where its words stand in a row; such short items recur by chance, and
    `min_words` leaves them out. Null and empty texts contain nothing.
    Rows with a null key on either side are compared too; repeated rows with
    equal keys and texts give one row. Whole texts are compared.
    """
    items = benchmark_shingles(benchmark, item_key, item_text, length, least).where(
        F.col("length") >= min(min_words, length)).checkpoint()
    lengths = sorted(r[0] for r in items.select("length").distinct().collect()) or [length]  # at most `length` numbers
    sampled = items.select("ref", "size", F.explode("sample").alias("hash"))
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    hashed = (_worded(rows).select("doc", F.xxhash64("text").alias("digest"), "words")
              .withColumn("hashes", _hashes(F.col("words"), lengths))
              .select("doc", "digest", F.size("hashes").alias("held"), "hashes")
              # explode() would have the optimizer compute the hashes once more, to filter empty ones
              .select("doc", "digest", "held", F.explode_outer("hashes").alias("hash")))
    found = (hashed.join(sampled, "hash").where(F.col("held") >= F.col("size") * least)
             .groupBy("doc", "digest").agg(F.collect_set("ref").alias("found")).checkpoint())
    again = rows.withColumn("digest", F.xxhash64("text")).join(
        found.withColumnRenamed("doc", "d").withColumnRenamed("digest", "g"),
        F.col("doc").eqNullSafe(F.col("d")) & (F.col("digest") == F.col("g")))
    held = (_worded(again).select("doc", "words", "found").distinct()
            .withColumn("hashes", _hashes(F.col("words"), lengths))
            .select("doc", "hashes", F.explode_outer("found").alias("ref")))
    shared = F.size(F.array_intersect("hashes", "shingles"))
    return (held.join(items.select("ref", "item", "shingles", "size"), "ref").withColumn("shared", shared)
            .where(F.col("shared") >= F.col("size") * least)
            .select(F.col("doc").alias(key), F.col("item").alias(item_key), "shared", "size",
                    (F.col("shared") / F.col("size")).alias("containment")).distinct())
