"""The recurrent network: its gradients, and held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from promolens.llm import toxicity


def test_gradients_equal_differences():
    network = toxicity.ToxicityNetwork()
    network.weights = {k: a.astype(np.float64) for k, a in network.weights.items()}
    v = toxicity.Vocabulary(["one two three " * 20, None, "", "été four, FIVE 6"])
    weight = np.arange(1, len(v.ids) + 1.0)
    notes: dict = {}
    table = network.inputs(v)
    network.forward(table, v.ids, v.filled, notes)
    gradients = network.backward(table, v, v.ids, v.filled, weight, notes)
    for name, values in network.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), values.shape)
        sums = []
        for change in (1e-4, -2e-4):
            values[at] += change
            sums.append(network.forward(network.inputs(v), v.ids, v.filled) @ weight)
        values[at] += 1e-4
        assert np.isclose((sums[0] - sums[1]) / 2e-4, gradients[name][at], rtol=1e-3), name


def test_windows_cover_every_word():
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    for n in (0, 1, 31, 32, 33, 48, 49, 200):
        v = toxicity.Vocabulary([" ".join(words[:n]), "other"])
        seen = {v.words[i] for i in v.ids[:v.first[1]][v.filled[:v.first[1]]]}
        assert seen == set(words[:n])


def test_held_out_documents(spark, data_dir):
    """Toxic documents of the languages with many labels are found, clean ones left alone."""
    read = lambda name: spark.read.parquet(str(data_dir / "sf0.1" / f"{name}.parquet"))
    labels = read("labels").select("doc_id", "toxic")
    network = toxicity.train(read("documents"), labels.where("doc_id % 4 != 2"))
    held = toxicity.score_toxicity(read("documents").join(labels.where("doc_id % 4 = 2"), "doc_id"), network).groupBy("toxic").agg(
        F.avg((F.col("toxicity") >= 0.3).cast("int")).alias("found")).collect()
    found = {r.toxic: r.found for r in held}
    assert found[1] > 0.8 and found[0] < 0.03, found


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame([(1, None, "own"), (2, "", "own"), (3, "12 .", "own"), (4, "word " * 5000, "own"), (4, "word", None)],
                                 "doc_id long, text string, toxicity string")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic"))))
    assert scored.columns == ["doc_id", "text", "toxicity"]
    assert all(0 <= r.toxicity <= 1 for r in scored.collect()) and scored.count() == 5
    assert toxicity.score_toxicity(docs.limit(0), toxicity.ToxicityNetwork()).count() == 0
