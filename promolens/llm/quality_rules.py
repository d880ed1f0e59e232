"""Quality filtering with thresholds that adapt to language and source.

Each document gets a few measures. Quantile sketches of every measure, per
language and source, merge over any number of tasks; from them follows how far
a document may stand out from its own kind. They are read at the median and
below it, where bad documents have no say while they are the smaller part. The
thresholds are joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from promolens.llm.words import run_hashes, trimmed, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Measures; how far above the median of its kind a text may always be; and how far
#: a source's bound may lie above that of its language.
MEASURES = {"symbol_share": (0.02, 0.15), "repeat_share": (0.10, 0.05), "dup_line_share": (0.30, 0.15),
            "word_length": (1.5, 3.0)}


def with_repeated_words(rows: DataFrame, items: str = "words", window: int = WINDOW) -> DataFrame:
    """Add `n_repeat_words`: how many words lie in windows of `window` words
    that the text holds twice or more, the first included.

    Each step is a column of its own and compares neighbours by shifted
    arrays, so the work stays linear in a text's length but for its sorting."""
    def with_next(name: str) -> Column:
        column = F.col(name)
        return F.arrays_zip(F.slice(column, 1, F.greatest(F.size(column) - 1, F.lit(0))),
                            F.slice(column, 2, F.greatest(F.size(column) - 1, F.lit(0))))

    rows = rows.withColumn("_hashes", run_hashes(F.col(items), window))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_hashes", lambda h, at: F.struct(h.alias("h"), at.alias("at"))))))
    rows = rows.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.transform(
        F.filter(with_next("_sorted"), lambda pair: pair["0"]["h"] == pair["1"]["h"]),
        lambda pair: F.array(pair["0"]["at"], pair["1"]["at"]))))))
    covered = F.aggregate(with_next("_places"), F.lit(window), lambda n, pair: n + F.least(
        F.lit(window), pair["1"] - pair["0"]))
    return (rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_hashes", "_sorted", "_places"))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
            source: str = "source") -> DataFrame:
    """Word, symbol and repetition counts of each document, with its language
    and source. A null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"),
                       F.col(source).cast("string").alias("source"), whole.alias("text"), words(F.col(text)).alias("words"))
    rows = with_repeated_words(rows).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: trimmed(line) != ""))
    counts = {"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
              "n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")),
              "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_repeat_words": F.col("n_repeat_words"), "n_lines": F.size("lines")}
    return rows.select(F.col("key").alias(key), "lang", "source", *[c.cast("long").alias(n) for n, c in counts.items()])


def judge(measured: DataFrame, key: str = "doc_id", spread: float = 8.0, prior_docs: int = 50) -> DataFrame:
    """Add `base_failed`, `failed` (names of the adaptive rules broken) and `kept`.

    base_failed: fewer than 20 words, or over 30 % of them in repeated windows.
    The adaptive rules look at documents that pass these: a measure fails above
    its median plus `spread` times the distance from the lower quartile to it, or
    plus the first number in MEASURES if that is more. A source's bound is weighed
    with that of its language, which counts as `prior_docs` documents, and is at
    most the second number in MEASURES above it, so a source full of bad documents
    does not set its own standard. This holds while most texts of a language are
    good and much alike. Null languages and sources form groups of their own.
    Repeated rows count, and are judged, each; other columns are left out.
    """
    share = lambda n, of: F.when(F.col(of) > 0, F.col(n) / F.col(of)).otherwise(F.lit(0.0))
    rows = measured.withColumn("base_failed", (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).withColumns({
            "symbol_share": share("n_symbols", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"), "word_length": share("word_chars", "n_words")})
    by_source = rows.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]).checkpoint()
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])

    def reach(sketch: str, least: float) -> Column:
        low, middle = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.25, 0.5))
        return middle + F.greatest(F.lit(least), spread * (middle - low))

    def bound(name: str, least: float, room: float) -> Column:
        common = reach(f"all_{name}", least)
        blended = (F.col("n") * reach(name, least) + prior_docs * common) / (F.col("n") + prior_docs)
        return F.least(blended, common + room).alias(f"most_{name}")

    bounds = (by_source.join(by_lang.withColumnRenamed("lang", "own"), F.col("lang").eqNullSafe(F.col("own")))
              .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                      *[bound(name, *limits) for name, limits in MEASURES.items()]))
    joined = rows.join(bounds, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
                       "left")
    failed = F.array_compact(F.array(*[F.when(F.col(m) > F.col(f"most_{m}"), F.lit(m)) for m in MEASURES]))
    return joined.select(*measured.columns, "base_failed", failed.alias("failed"),
                         (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"))


def quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """Measures and verdict of every row of a document table. The measures are
    written once to a reliable checkpoint; texts are read once."""
    return judge(measure(docs, key, text, lang, source).checkpoint(), key)
