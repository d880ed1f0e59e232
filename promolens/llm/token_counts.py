"""Count tokens without keeping them."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from promolens.llm.arrow import by_bytes, read_file

#: Counted pieces kept per Python worker.
CACHED_PIECES = 1_000_000


class ByteLevelCounter(dict):
    """Token counts by a tokenizer file of the tokenizers library.

    Byte-level tokenizers never form a token over a single space between two
    other characters, except at the token's start. Texts are cut there, each
    distinct piece is counted once, and a text's count is the sum. Tokenizers
    of other kinds get whole texts."""

    def __init__(self, definition: bytes, cached: int = CACHED_PIECES):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cached = cached
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        added = [t["content"] for t in spec.get("added_tokens", [])]
        self.cuts = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                     and not split.get("add_prefix_space") and not spec.get("normalizer")
                     and not any(re.search(r"\s", t) for t in added)
                     and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word")
                                 for t in spec.get("added_tokens", [])))
        self.boundary = re.compile(r"(?<=[^\s]) (?=[^\s])")

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.cuts:
            return self.lengths(texts)
        cut = [self.boundary.split(t) for t in texts]
        first = self.lengths([pieces[0] for pieces in cut])
        wanted = set().union(*(pieces[1:] for pieces in cut))
        if len(self) > self.cached:
            self.clear()
        new = [piece for piece in wanted if piece not in self]
        self.update(zip(new, self.lengths([" " + piece for piece in new]), strict=True))
        return [n + sum(map(self.__getitem__, pieces[1:])) for n, pieces in zip(first, cut, strict=True)]


def _piece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)]


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 max_tokens: int = 512) -> DataFrame:
    """Each row's key, `n_bytes` (UTF-8), `n_tokens` and `over_limit`
    (n_tokens > max_tokens).

    `tokenizer_path` names a file of the tokenizers (.json) or sentencepiece
    (.model) library, whose default counts hold, without begin or end marks,
    truncation or padding. A null text counts as empty. Repeated rows are
    counted each, other columns are left out. One pass without a shuffle, in
    batches of about equal bytes.
    """
    content = read_file(docs.sparkSession, tokenizer_path)
    is_json = tokenizer_path.endswith(".json")
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        count = ByteLevelCounter(content).count if is_json else _piece_counter(content)
        for batch in by_bytes(batches, "text"):
            counts = count([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.array(counts, np.int64)),
                 pa.compute.binary_length(batch["text"].cast(pa.binary())).fill_null(0).cast(pa.int64())],
                ["key", "n_tokens", "n_bytes"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {key_type}, n_tokens long, n_bytes long")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")))
