"""Each stage of the corpus pipeline on odd rows, which are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from promolens.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score long, lang_pred string, removed_lines string"
PROSE = "the first of many words in a plain text that goes on and on {}"


@pytest.fixture()
def docs(spark):
    texts = [None, "", "12 ½", PROSE.format("here"), PROSE.format("here"), "Привет мир", "xqz " * 3000]
    shared = [f"a passage that very many documents share\n{PROSE.format(chr(97 + i) * 9)} number {i}" for i in range(12)]
    rows = [(i, t, "en", f"s{i}", None, -7, "own", "own") for i, t in enumerate(texts + shared)]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA)


def test_stages_keep_columns_and_clean_documents(spark, docs, scratch):
    spark.createDataFrame([(1, "a question of the benchmark that no document holds at all")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(scratch)).count() == 0
        docs = stage(spark, docs, str(scratch)).checkpoint()
        rows = docs.collect()
        left[name] = sorted(r.doc_id for r in rows)
        assert docs.columns == [part.split()[0] for part in SCHEMA.split(", ")]
        assert {(r.score, r.lang_pred, r.removed_lines) for r in rows} == {(-7, "own", "own")}
    assert left["language"] == [3, 3, *range(4, 19)]
    assert left["lines"] == left["language"]
    assert 3 in left["near duplicates"] and 4 not in left["near duplicates"]
    assert left["benchmark"] == left["near duplicates"]
    _, encode = corpus_pipeline.STAGES[-1]
    assert encode(spark, docs, str(scratch)).count() == len(left["benchmark"])


def test_every_text_with_a_letter_gets_a_language(spark):
    words = {f"l{i:03d}": " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}xu" for k in range(20)) for i in range(100)}
    rows = [(i * 10 + k, text, lang) for i, (lang, text) in enumerate(words.items()) for k in range(1 if i else 9)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [lang for lang, _ in model.predict(list(words.values()))] == list(words)
    assert model.predict(["Привет мир", "Ω", "12 ½", "", None]) == [("l000", 0.0)] * 2 + [("und", 0.0)] * 3
