"""Encode texts with a SentencePiece model and decode them again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from promolens.llm.arrow import by_bytes, read_file
from promolens.llm.bpe import PieceEncoder


def encode_decode(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, `ids` (array<int>) and `decoded`, the text those ids give.

    Ids are those of the SentencePiece library without begin or end marks.
    A null text counts as empty: no ids, and an empty decoded text. Repeated
    rows are encoded each, other columns are left out. One pass over the
    texts without a shuffle; a text is never cut.
    """
    model = read_file(docs.sparkSession, model_path)
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in by_bytes(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = [encoder.encode(t) for t in texts]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                 pa.array([encoder.decode(x) for x in ids], pa.string())], ["key", "ids", "decoded"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {key_type}, ids array<int>, decoded string")
            .withColumnRenamed("key", key))
