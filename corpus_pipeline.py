"""From raw documents to token ids, in five stages.

Every stage takes a session, the documents that its predecessor kept and the
folder of landed tables. All but the last return documents with the columns
they came with, whatever their names. Empty tables pass through all stages, and
repeated rows are treated alike. `run` writes each stage's result under spark.checkpoint.dir, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from promolens.llm import decontamination, language_id, line_dedup, sentencepiece_codec, simhash
from promolens.llm.queries import tokenizer
from promolens.workspace import fresh_dir


def _new_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have yet."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learned language: null ones and those without letters."""
    lang, score = _new_name(docs, "predicted"), _new_name(docs, "predicted_score")
    known = language_id.identify_languages(docs, language_id.train(docs), into=(lang, score))
    return known.where(F.col(lang) != language_id.UNKNOWN).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share and bring `n_chars` up to date."""
    cut = line_dedup.remove_repeated_lines(docs, into=_new_name(docs, "lines_removed"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each near-duplicate group. Rows
    of equal id are one document; documents without an id stay."""
    gone = simhash.near_duplicates(docs).groupBy("doc_id").agg(F.max("component").alias("kept")).where("kept < doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; those without an id
    stay. Items of fewer than five words would take clean documents with them."""
    leaks = decontamination.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), min_words=5)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return sentencepiece_codec.encode_decode(docs, tokenizer("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the last stage's result."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
