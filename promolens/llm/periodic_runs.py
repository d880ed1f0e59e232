"""Find stretches of a text that repeat with a period, and keep one period of each.

Blocks of 2, 4, 8, ... words are compared with the words that follow them. The
sum of squared differences between a block and every place in its window comes
from one convolution, done as a number-theoretic transform on whole numbers, so
a sum of zero marks an equal stretch. Its distance is a possible period, which
is then extended to both sides. A run with period q holds a whole block of the
scale that belongs to q, together with its copy q words later, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from promolens.llm.arrow import by_bytes

#: Prime with roots of unity for every power of two up to 65,536; 3 generates them.
PRIME, GENERATOR = 65537, 3
#: Words compared by one transform. Longer blocks are found by their first words.
LONGEST_SPAN = 1 << 14
#: Numbers transformed at once, so that they stay in the processor's cache.
CHUNK = 1 << 16
SHORTEST_RUN = 12
#: Text whose words are compared at once, in bytes.
BATCH_BYTES = 2 << 20


class Runs(NamedTuple):
    """Parallel arrays; `start` counts words from the start of the input."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _reduce(x: np.ndarray) -> np.ndarray:
    """Whole numbers modulo PRIME in place, as values around zero."""
    quotient = np.rint(x * (1 / PRIME))
    quotient *= PRIME
    x -= quotient
    return x


def _roots(size: int, exponents: np.ndarray, sign: int) -> np.ndarray:
    """The size-th root of unity raised to each exponent."""
    root = pow(GENERATOR, sign * (PRIME - 1) // size, PRIME)
    table = np.array([pow(root, e, PRIME) for e in range(size)], np.float64)
    return _reduce(table[exponents % size])


@lru_cache(None)
def _tables(size: int, sign: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of the two halves of a transform, and the factors between them."""
    inner = 1 << (size.bit_length() - 1) // 2 if size > 64 else 1
    outer = size // inner
    square = lambda n: _roots(n, np.outer(np.arange(n), np.arange(n)), sign)
    return square(outer), square(inner), _roots(size, np.outer(np.arange(inner), np.arange(outer)), sign)


def _transform(x: np.ndarray) -> np.ndarray:
    """The transform of each row, in an order of its own that `_restore` expects."""
    outer, inner, between = _tables(x.shape[1], 1)
    if len(inner) == 1:
        return _reduce(x @ outer)
    x = x.reshape(len(x), len(outer), len(inner)).transpose(0, 2, 1)
    x = _reduce(np.ascontiguousarray(x).reshape(-1, len(outer)) @ outer).reshape(-1, len(inner), len(outer))
    x = _reduce(x * between).transpose(0, 2, 1)
    return _reduce(np.ascontiguousarray(x).reshape(-1, len(inner)) @ inner).reshape(-1, len(outer) * len(inner))


def _restore(x: np.ndarray) -> np.ndarray:
    size = x.shape[1]
    outer, inner, between = _tables(size, -1)
    if len(inner) > 1:
        x = _reduce(x.reshape(-1, len(inner)) @ inner).reshape(-1, len(outer), len(inner)).transpose(0, 2, 1)
        x = _reduce(x * between).reshape(-1, len(outer))
        x = _reduce(x @ outer).reshape(-1, len(inner), len(outer)).transpose(0, 2, 1).reshape(-1, size)
    else:
        x = _reduce(x @ outer)
    x = x * pow(size, -1, PRIME)
    return _reduce(x)


def equal_places(values: np.ndarray, squares: np.ndarray, blocks: np.ndarray, span: int, first: int,
                 last: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(block, distance) for every distance from `first` to `last` at which the
    squared differences between the `span` values of a block and those further
    on add up to zero. `squares` are running sums of the squared values."""
    size = 4 * span
    step = size - span + 1
    for start in range(first, last + 1, step):
        reach = min(step, last + 1 - start)
        for at in range(0, len(blocks), max(1, CHUNK // size)):
            own = blocks[at:at + max(1, CHUNK // size)]
            reversed_blocks = np.zeros((len(own), size))
            reversed_blocks[:, :span] = values[own[:, None] + np.arange(span - 1, -1, -1)]
            windows = values[own[:, None] + np.arange(start, start + size)]
            products = _restore(_reduce(_transform(reversed_blocks) * _transform(windows)))[:, span - 1:span - 1 + reach]
            there = own[:, None] + np.arange(start, start + reach)
            total = (squares[own + span] - squares[own])[:, None] + squares[there + span] - squares[there]
            which, distance = np.nonzero(_reduce(total - 2 * products) == 0)
            yield own[which], distance + start


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ x >> np.uint64(32)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Names:
    """A 64-bit name of the 1, 2, 4, ... words at each place, made when asked for."""

    def __init__(self, words: np.ndarray):
        self.levels = [_mixed(words.astype(np.uint64) + np.uint64(1))]

    def same(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        while len(self.levels) <= level:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            joined = last * np.uint64(0x9E3779B97F4A7C15)
            joined[:-half] += last[half:]
            self.levels.append(_mixed(joined))
        return self.levels[level][a] == self.levels[level][b]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> Runs:
    """Every run of texts given as word numbers, one text after the other.

    A run is a stretch whose words equal those one smallest period earlier. It
    has at least SHORTEST_RUN words and two periods, and no neighbouring word
    of its text continues it. `sizes` are the texts' numbers of words."""
    n = len(words)
    ends = np.cumsum(sizes)
    text_end, text_start = np.repeat(ends, sizes), np.repeat(ends - sizes, sizes)
    room = text_end - np.arange(n)
    values = _reduce(_mixed(words.astype(np.uint64) + np.uint64(7)).astype(np.uint32).astype(np.float64))
    names = Names(words)
    found = []
    level = 1
    while True:
        block = 1 << level
        first, last = (1 if level == 1 else 2 * block - 1), 4 * block - 2
        blocks = np.arange(0, n, block)
        blocks = blocks[room[blocks] >= block + first]
        if not len(blocks):
            break
        span = min(block, LONGEST_SPAN)
        padding = last + 5 * span + 1 - (len(values) - n)
        if padding > 0:
            values = np.concatenate([values, np.zeros(padding)])
            squares = np.concatenate([[0.0], np.cumsum(_reduce(values ** 2))])
        hits = list(equal_places(values, squares, blocks, span, first, last))
        at, period = (np.concatenate(x) for x in zip(*hits))
        inside = room[at] >= block + period
        at, period = at[inside], period[inside]
        equal = names.same(level, at, at + period)
        at, period = at[equal], period[equal]
        # blocks in a row with one distance are one stretch
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        begins = np.ones(len(at), bool)
        begins[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + block)
        start, period = at[begins], period[begins]
        end = at[np.append(begins[1:], True)[:len(at)]] + block
        lower, upper = text_start[start], text_end[start]
        for part in range(level - 1, -1, -1):  # less than a block is missing on either side
            more = 1 << part
            fits = end + period + more <= upper
            fits[fits] = names.same(part, end[fits], end[fits] + period[fits])
            end = end + more * fits
            fits = start - more >= lower
            fits[fits] = names.same(part, start[fits] - more, start[fits] - more + period[fits])
            start = start - more * fits
        length = end - start + period
        long_enough = length >= np.maximum(SHORTEST_RUN, 2 * period)
        found.append((start[long_enough], length[long_enough], period[long_enough]))
        level += 1
    if not found:
        return Runs(*[np.empty(0, np.int64)] * 3)
    start, length, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # the same stretch is found again with multiples of its period
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, `runs` (start, length and period in words, by start and
    period) and `collapsed`: the words outside all runs and those of each run's
    first period that no other run drops, joined by one space.

    Words are runs of characters other than ASCII white space, numbered from 0.
    Null and blank texts have no runs and an empty `collapsed`. Repeated rows
    are treated each, other columns are left out, an empty table gives an empty
    one. Whole texts are compared, in one pass without a shuffle; a task holds
    one long text or a few megabytes of short ones.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            texts = [(t or "").encode("utf-8", "replace").split() for t in batch["text"].to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            joined = [word for t in texts for word in t]
            runs = find_runs(pa.array(joined, pa.binary()).dictionary_encode().indices.to_numpy(), sizes)
            change = np.zeros(len(joined) + 1, np.int64)
            np.add.at(change, runs.start + runs.period, 1)
            np.add.at(change, runs.start + runs.length, -1)
            kept = np.cumsum(change) == 0
            ends = np.cumsum(sizes)
            owner = np.searchsorted(ends, runs.start, "right")
            parts = []
            for words, end in zip(texts, ends.tolist()):
                own = kept[end - len(words):end]
                parts.append(b" ".join(words if own.all() else [w for w, k in zip(words, own.tolist()) if k]))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
            relative = runs.start - (ends - sizes)[owner] if len(owner) else runs.start
            items = pa.StructArray.from_arrays([pa.array(relative), pa.array(runs.length), pa.array(runs.period)],
                                               ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.ListArray.from_arrays(pa.array(offsets), items),
                 pa.array([p.decode("utf-8", "replace") for p in parts], pa.string())], ["key", "runs", "collapsed"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {key_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("key", key))
