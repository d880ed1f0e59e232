"""Group spellings that lie one edit apart around the most frequent one.

One inserted, deleted or replaced character leaves the first or the second half
of a word as it is, so words meet in blocks that share a half and hold two
neighbouring lengths. In each block, the product of the words' letter counts
(their Gram matrix) gives the squared distances between them. One edit moves
these counts by two at most; the few pairs that are as near are then compared
letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Columns of letter counts. Letters that share one only let more pairs through.
COUNTED = 32
#: Words of a block that are compared in one task; larger blocks are cut in parts.
MOST_WORDS = 4096
#: Small blocks are multiplied together, up to so many words.
PACKED_WORDS = 256
#: Distances held at once.
MOST_DISTANCES = 1 << 22


def document_words(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 7) -> DataFrame:
    """`key` and `word` of each run of at least `min_chars` Latin letters in whole
    texts, A-Z lower-cased. Null texts have none."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0))
    return docs.select(F.col(key).alias(key), F.explode_outer(found).alias("word")).where("word is not null")


def _blocks(vocabulary: DataFrame, min_chars: int) -> DataFrame:
    """Each word in its four blocks: by either half, with words of its own
    length and one more, and with words of its own length and one less."""
    size = F.length("word")
    entries = []
    for base, skipped in ((size, 0), (size - 1, 1)):  # in the second, the half after one more letter
        half = F.floor(base / 2).cast("int")
        entries += [F.struct(base.alias("base"), F.lit(side).alias("side"), part.alias("half"))
                    for side, part in enumerate((F.substring("word", F.lit(1), half),
                                                 F.substring("word", half + 1 + skipped, size)))]
    rows = vocabulary.select("word", "n", F.explode(F.array(*entries)).alias("of")).where(F.col("of.base") >= min_chars)
    rows = rows.select("word", "n", F.col("of.base").alias("base"), F.col("of.side").alias("side"),
                       F.xxhash64("of.half").alias("half"))
    block = ["base", "side", "half"]
    large = (rows.groupBy(*block).count().where(F.col("count") > MOST_WORDS)
             .select(*block, F.ceil(F.col("count") / MOST_WORDS).cast("int").alias("parts")))
    # every pair of parts of a large block is a block of its own
    parts = F.coalesce("parts", F.lit(1))
    return (rows.join(large, block, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .select(*block, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "part", "word", "n"))


def near_pairs(words: list[str], base: np.ndarray, side: np.ndarray, block: np.ndarray,
               part: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of each pair that one edit separates, every pair once.

    Pairs lie in one `block`, and where it is `split`, in different parts. The
    shorter word has `base` letters. Blocks of second halves leave out pairs
    that share the first half, too."""
    size = np.array([len(w) for w in words])
    width = int(size.max())
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(words)), size)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    counts = np.bincount(owner * COUNTED + flat % COUNTED, minlength=len(words) * COUNTED)
    counts = counts.reshape(-1, COUNTED).astype(np.float32)
    norm = (counts ** 2).sum(1)
    firsts, seconds = [], []
    rows = max(1, MOST_DISTANCES // len(words))
    for start in range(0, len(words), rows):
        near = counts[start:start + rows] @ counts[start:].T
        near *= -2
        near += norm[start:start + rows, None]
        near += norm[start:]
        a, b = np.nonzero(near <= 2)
        a, b = a + start, b + start
        fits = (a < b) & (block[a] == block[b]) & (np.minimum(size[a], size[b]) == base[a]) & (
            ~split[a] | (part[a] != part[b]))
        firsts.append(a[fits])
        seconds.append(b[fits])
    a, b = np.concatenate(firsts), np.concatenate(seconds)
    left = np.zeros((len(words), width), np.uint32)
    right = np.zeros((len(words), width), np.uint32)
    left[owner, at] = flat
    right[owner, np.repeat(size, size) - 1 - at] = flat
    keep = np.zeros(len(a), bool)
    step = max(1, MOST_DISTANCES // width)
    for start in range(0, len(a), step):
        i, j = a[start:start + step], b[start:start + step]
        shorter, longer = np.minimum(size[i], size[j]), np.maximum(size[i], size[j])
        ahead, behind = (_shared(x[i] != x[j]) for x in (left, right))
        keep[start:start + step] = (ahead + behind >= longer - 1) & ((side[i] == 0) | (ahead < shorter // 2))
    return a[keep], b[keep]


def _shared(differs: np.ndarray) -> np.ndarray:
    """Letters before the first difference."""
    return np.where(differs.any(1), differs.argmax(1), differs.shape[1])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and block with near words: their number and the best of them."""
    def compare(rows: pa.Table, block: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        column = lambda name: rows[name].to_numpy()
        a, b = near_pairs(words, column("base"), column("side"), block, column("part"), column("low") != column("high"))
        if not len(a):
            return
        word, near = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((near, -n[near], word))  # rows come in the order of their words
        word, near = word[order], near[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in word[first]]), pa.array(np.diff(np.append(first, len(word)))),
             pa.array(n[near[first]]), pa.array([words[i] for i in near[first]])], ["word", "n_near", "form_n", "form"])

    held = None
    for batch in _with_end(batches):
        if batch is not None:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
        if held is None or not held.num_rows:
            continue
        change = np.zeros(held.num_rows, bool)
        for name in ("base", "side", "half", "low", "high"):
            values = held[name].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        block = np.cumsum(change)
        starts = np.append(np.flatnonzero(change), held.num_rows)
        start = last = 0
        for end in starts.tolist():
            if end - start > PACKED_WORDS and last > start:
                yield from compare(held.slice(start, last - start), block[start:last])
                start = last
            last = end
        if batch is None:
            yield from compare(held.slice(start), block[start:])
        else:
            held = held.slice(start).combine_chunks()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def spelling_variants(words: DataFrame, word: str = "word", min_chars: int = 7, min_count: int = 2,
                      dominance: int = 10) -> DataFrame:
    """One row per distinct word of at least `min_chars` characters that occurs
    `min_count` times or more in `words`.

    `n` counts the word and `n_near` its near words, one inserted, deleted or
    replaced character away. `form` is the most frequent of these (the first in
    code-point order among equals) if it occurs at least `dominance` times as
    often as the word, and `form_n` its count; both are null otherwise. `root`
    is where following the forms ends, the word itself without one. Null words
    do not count, other columns are left out, an empty table gives an empty one.
    """
    counted = (words.select(F.col(word).alias("word")).where(F.length("word") >= min_chars)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint())
    blocks = _blocks(counted, min_chars).repartition("base", "side", "half", "low", "high").sortWithinPartitions(
        "base", "side", "half", "low", "high", "word")
    partial = blocks.mapInArrow(_neighbours, "word string, n_near long, form_n long, form string")
    best = partial.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                       F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    strong = -F.col("best.less") >= dominance * F.col("n")
    judged = counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("best.form")).alias("form"),
        F.when(strong, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # each form is `dominance` times as frequent, so the longest chain is known; each pass doubles the steps taken
    most = judged.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, max(dominance, 2))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return judged.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
