"""Language identification with a bit-sliced Bloom filter of n-grams.

Every slot of the filter holds one bit per language. The slots of an n-gram,
taken together with AND, name all languages that contain it, so one lookup
answers for every language at once. A text's language is the one that contains
the largest share of its n-grams, after taking off the share that the filter
reports by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from promolens.llm.arrow import by_bytes

UNKNOWN = "und"
WORDLIKE = re.compile(r"[^\W\d_]")
#: A-Z become a-z, and ASCII characters that are no letters become a space.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)
BLOCK_BYTES = 1 << 20


def has_letter(text: str) -> bool:
    """Fractions and other numerals are no letters, though patterns take them for such."""
    return any(found.group().isalpha() for found in WORDLIKE.finditer(text))


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The four-byte grams of texts that a space begins and ends, and where
    each text's grams start."""
    joined = b"".join(b" " + t + b"  " for t in texts)
    b = FOLDED[np.frombuffer(joined, np.uint8)]
    starts = np.cumsum([0] + [len(t) + 3 for t in texts])
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24, starts


@dataclass
class LanguageFilter:
    """languages: by bit; slots: rows of 64 languages each, as long as a power
    of two; usual: the language of texts that share no n-gram with any."""

    languages: list[str]
    slots: np.ndarray
    by_chance: np.ndarray | None = None
    usual: str = UNKNOWN

    @classmethod
    def build(cls, rows: list[tuple[str, int]], usual: str = UNKNOWN, size: int = 1 << 20) -> LanguageFilter:
        languages = sorted({lang for lang, _ in rows})
        kind = np.uint64 if len(languages) > 8 else np.uint8
        out = cls(languages, np.zeros((-(-len(languages) // 64), size), kind), usual=usual)
        own: dict[str, list[int]] = {}
        for lang, gram in rows:
            own.setdefault(lang, []).append(gram)
        for at, lang in enumerate(languages):
            for slot in out.places(np.array(own[lang], np.uint32)):
                out.slots[at // 64, slot] |= kind(1 << at % 64)
        filled = [np.count_nonzero(out.slots[at // 64] & kind(1 << at % 64)) for at in range(len(languages))]
        out.by_chance = (np.array(filled) / size) ** 2  # both slots of a gram set by others
        return out

    def places(self, gram: np.ndarray) -> list[np.ndarray]:
        shift = np.uint32(32 - (self.slots.shape[1].bit_length() - 1))
        return [gram * np.uint32(m) >> shift for m in (0x9E3779B1, 0x85EBCA77)]

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Per text and language, the corrected share of grams it contains."""
        gram, starts = grams(texts)
        first, second = self.places(gram)
        counts = np.diff(starts).astype(float)
        out = np.empty((len(texts), len(self.languages)))
        for at in range(len(self.languages)):
            if at % 64 == 0:
                held = self.slots[at // 64][first] & self.slots[at // 64][second]
            one = self.slots.dtype.type(1 << at % 64)
            out[:, at] = np.add.reduceat((held & one) != 0, starts[:-1], dtype=np.int64) / counts
        return np.clip((out - self.by_chance) / (1 - self.by_chance), 0, 1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text. A long text's grams are added up by
        blocks. The score is the winner's part of all shares, and 0 for texts
        without any; ties go to the first language by name."""
        out: list[tuple[str, float]] = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            if not self.languages or not text or not has_letter(text):
                out.append((UNKNOWN, 0.0))
                continue
            blocks = [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
            shares = sum(self.shares([block])[0] * len(block) for block in blocks)
            total = shares.sum()
            best = int(shares.argmax())
            out.append((self.languages[best], float(shares[best] / total)) if total > 0 else (self.usual, 0.0))
        return out


def train(labelled: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
          max_docs: int = 2_000, grams_per_language: int = 20_000) -> LanguageFilter:
    """Learn the most frequent n-grams of each language.

    About `max_docs` rows of each language are used, chosen by a hash of their
    key, and all of a rare one, so the sample is bounded whatever the table's
    size. Each document counts an n-gram once. Rows with a null or blank text
    or label teach nothing.
    """
    rows = labelled.where(F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}  # one row per language
    if not counts:
        return LanguageFilter.build([])
    most = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, int(min(1.0, max_docs / n) * (1 << 40)))])
    chosen = (rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40)) < F.element_at(most, F.col(lang)))
              .select(F.col(lang).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            seen: dict[str, list[np.ndarray]] = {}
            for name, doc in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                seen.setdefault(name, []).append(np.unique(grams([doc.encode("utf-8", "replace")])[0]))
            for name, own in seen.items():
                gram, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= grams_per_language)
    learned = [(r.lang, r.gram) for r in top.select("lang", "gram").collect()]
    return LanguageFilter.build(learned, min(counts, key=lambda name: (-counts[name], name)))


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text",
                       into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The documents with two columns `into`, the language and its score (0 to
    1), which replace columns of these names.

    `und` with score 0 stands for null and empty texts and texts without a
    letter. A text that shares no n-gram with a learned language gets the most
    frequent one, with score 0. Whole texts are read, whatever their length.
    Only the text goes to Python; every row stays where it is, so the result
    can be filtered without a join.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    others = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c not in into])
    found = docs.select(others.alias("row"), predict(F.col(text)).alias("found"))
    return found.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in into],
                        F.col("found.lang").alias(into[0]), F.col("found.score").alias(into[1]))
