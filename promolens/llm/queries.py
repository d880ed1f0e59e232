"""The corpus operators applied to a folder of landed tables.

Each function takes a session and the folder, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from promolens.llm import (decontamination, language_id, line_dedup, quality_rules, sentencepiece_codec, simhash,
                           suffix_dedup, token_counts, toxicity, url_reputation, warc_archive)
from promolens.workspace import fresh_dir

#: Editorial rules for urls; anything else is left to the host's reputation.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    cut = line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))
    return cut.select("doc_id", "text", "removed_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of each document and whether it stays."""
    judged = quality_rules.quality_rules(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    coded = sentencepiece_codec.encode_decode(_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's url. A page shows the document whose number
    its path holds, so that document's labels are the page's outcome."""
    pages = _table(spark, folder, "pages")
    shown = pages.select("url", F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/[^?#]*?([0-9]+)[^/?#]*/?(?:[?#]|$)', 1) "
                                       "as bigint)").alias("doc_id")).where("doc_id is not null")
    outcomes = shown.join(_table(spark, folder, "labels"), "doc_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return url_reputation.filter_urls(pages, outcomes, URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the
    labelled ones; `held_out` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the records back and say what they hold."""
    path = fresh_dir(spark, "pages")
    warc_archive.write_archive(_table(spark, folder, "pages"), path)
    return warc_archive.describe_records(warc_archive.read_records(spark, path))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings that occur earlier."""
    cut = suffix_dedup.remove_repeated_strings(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from three quarters of the
    labelled ones; `held_out` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    network = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), network, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
