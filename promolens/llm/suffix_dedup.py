"""Remove long byte strings that occur earlier in the corpus.

Only the order of suffixes up to `LENGTH` bytes matters, so the difference-cover
construction of suffix arrays can stop early. A difference cover picks 8 of
every 57 positions such that any two positions reach picked ones after the same
step. Round one names the string at each picked position and sorts the names.
Two equal prefixes hold equal names at that step, so a suffix that reaches only
names of its own is settled. Round two names the prefixes of all remaining
suffixes, sorts them, and compares neighbours: of equal ones, all but the first
are repeats.

Texts stay in blocks of consecutive documents. Blocks send out only sorted
64-bit names, each once, and get back one bit for each name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from promolens.workspace import fresh_dir

LENGTH = 100
PERIOD = 57
#: Every difference modulo 57 occurs between two of these.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
SAMPLE_LENGTH = LENGTH - PERIOD + 1
BLOCK_BYTES = 12 << 20
#: Text whose names meet in one bucket, on average.
BUCKET_TEXT = 32 << 20
CHUNK = 1 << 20
DOCUMENT, SAMPLE, PREFIX = range(3)
#: Bytes of a name that are compared. Samples only sort out; 40 bits suffice there.
NAME_BYTES = {DOCUMENT: 8, SAMPLE: 5, PREFIX: 8}

_BYTES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    if base not in _POWERS:
        out = np.full(CHUNK + LENGTH, base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base]


def names(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name of the `length` bytes at each of the ascending positions."""
    up, down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    out = np.empty(len(at), np.uint64)
    for start in range(0, len(data), CHUNK):
        a, b = np.searchsorted(at, (start, start + CHUNK))
        if a == b:
            continue
        part = _BYTES[data[start:start + CHUNK + length - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        own = at[a:b] - start
        out[a:b] = (sums[own + length] - sums[own]) * down[own]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class Block:
    """Consecutive documents as one array of bytes, with the answers so far."""

    def __init__(self, data: bytes, ends: list[int], answers: list[dict] | None):
        self.data = np.frombuffer(data, np.uint8)
        self.ends = np.array(ends, np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.answers: dict[int, np.ndarray] = {}
        for kind in {a["kind"] for a in answers or []}:
            own = sorted((a for a in answers if a["kind"] == kind), key=lambda a: a["bucket"])
            self.answers[kind] = np.concatenate([np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"])
                                                 for a in own]).astype(bool)

    def room(self, at: np.ndarray) -> np.ndarray:
        """Bytes from each position to its document's end."""
        return self.ends[np.searchsorted(self.ends, at, "right")] - at

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Documents long enough to repeat anything, and their names."""
        which = np.flatnonzero(self.ends - self.starts >= LENGTH)
        return which, np.array([xxhash.xxh64_intdigest(self.data[self.starts[i]:self.ends[i]]) for i in which], np.uint64)

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        at = (np.arange(0, len(self.data), PERIOD)[:, None] + np.array(COVER)).ravel()
        at = at[at < len(self.data)]
        at = at[self.room(at) >= SAMPLE_LENGTH]
        return at, names(self.data, at, SAMPLE_LENGTH)

    def copies(self) -> np.ndarray:
        """Documents that equal an earlier one."""
        which, name = self.documents()
        return which[_repeats(name, DOCUMENT, self.answers.get(DOCUMENT))]

    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions that reach a sample with a repeated name within a period,
        outside copies, and the names of their prefixes."""
        at, name = self.samples()
        _, inverse, counts = np.unique(_cut(name, SAMPLE), return_inverse=True, return_counts=True)
        elsewhere = self.answers.get(SAMPLE, np.zeros(len(counts), bool)) | (counts > 1)
        seen = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        seen[at[elsewhere[inverse]] + 1] = 1
        np.cumsum(seen, out=seen)
        open_ = seen[PERIOD:PERIOD + len(self.data)] > seen[:len(self.data)]
        for i in self.copies():
            open_[self.starts[i]:self.ends[i]] = False
        at = np.flatnonzero(open_)
        at = at[self.room(at) >= LENGTH]
        return at, names(self.data, at, LENGTH)

    def removed(self) -> np.ndarray:
        """Which bytes lie in a string that starts earlier, too."""
        at, name = self.prefixes()
        at = at[_repeats(name, PREFIX, self.answers.get(PREFIX))]
        change = np.zeros(len(self.data) + 1, np.int8)
        change[at] += 1
        change[at + LENGTH] -= 1
        out = np.cumsum(change[:-1], dtype=np.int32) > 0
        for i in self.copies():
            out[self.starts[i]:self.ends[i]] = True
        return out


def _cut(name: np.ndarray, kind: int) -> np.ndarray:
    return name >> np.uint64(64 - 8 * NAME_BYTES[kind]) << np.uint64(64 - 8 * NAME_BYTES[kind])


def _repeats(name: np.ndarray, kind: int, earlier: np.ndarray | None) -> np.ndarray:
    """Which names occur in an earlier block or before in this one."""
    distinct, first, inverse = np.unique(_cut(name, kind), return_index=True, return_inverse=True)
    again = np.arange(len(name)) != first[inverse]
    return again if earlier is None else again | earlier[inverse]


def _blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents in the order of their keys, packed into numbered blocks."""
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, keys, data, held = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([keys], pa.list_(kind)), pa.array([np.cumsum([len(d) for d in data])]),
                 pa.array([b"".join(data)], pa.binary())], ["block", "keys", "ends", "data"])

        for batch in batches:
            kind = batch["key"].type
            for k, d in zip(batch["key"].to_pylist(), batch["data"].to_pylist()):
                if held and held + len(d) > BLOCK_BYTES:
                    yield block()
                    number, keys, data, held = number + 1, [], [], 0
                keys.append(k)
                data.append(d)
                held += len(d)
        if keys:
            yield block()

    return (rows.repartitionByRange("key").sortWithinPartitions("key")
            .mapInArrow(pack, f"block long, keys array<{key_type}>, ends array<long>, data binary"))


def _ask(blocks: DataFrame, say: Callable[[Block], list[tuple[int, np.ndarray]]], buckets: int) -> DataFrame:
    """Send the names that `say` gives for each block to a bucket each, and
    return the answers: for samples whether another block has the name, else
    whether an earlier one has."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for kind, name in say(Block(row["data"], row["ends"], row.get("answers"))):
                distinct = np.unique(_cut(name, kind))
                cuts = np.searchsorted(distinct, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64))
                for bucket, part in enumerate(np.split(distinct, cuts)):
                    if not len(part):
                        continue
                    planes = part.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES[kind]].T
                    yield pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([bucket]), pa.array([row["block"]]),
                                                      pa.array([planes.tobytes()])], ["kind", "bucket", "block", "names"])

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        kind = table["kind"][0].as_py()
        parts = []
        for packed in table["names"]:
            planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(NAME_BYTES[kind], -1)
            full = np.zeros((planes.shape[1], 8), np.uint8)
            full[:, :NAME_BYTES[kind]] = planes.T
            parts.append(full.view(">u8").ravel().astype(np.uint64))
        name = np.concatenate(parts)
        order = np.argsort(name, kind="stable")
        ordered = name[order]
        same = ordered[1:] == ordered[:-1]
        found = np.zeros(len(name), bool)
        found[order[1:][same]] = True
        if kind == SAMPLE:
            found[order[:-1][same]] = True
        bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"block": table["block"], "kind": table["kind"], "bucket": table["bucket"],
                         "n": pa.array([len(p) for p in parts], pa.int64()), "bits": pa.array(bits, pa.binary())})

    sent = blocks.mapInArrow(send, "kind long, bucket long, block long, names binary")
    answers = sent.groupBy("kind", "bucket").applyInArrow(answer, "block long, kind long, bucket long, n long, bits binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("kind", "bucket", "n", "bits")).alias("answers"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key, `n_bytes`, `n_removed`, `n_spans` (runs of removed
    bytes) and `kept`, the bytes that remain.

    A byte goes when a 100-byte string over it also starts earlier: in a
    document of smaller key, or before in the same one. Strings never reach
    over documents. Null texts count as empty; null keys come first, and
    repeated keys count as documents one after the other. Strings are taken as
    equal when their 64-bit names are.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"blocks_{uuid.uuid4().hex}"
    # Stored in buckets, so that only answers are shuffled when they are joined to the blocks.
    (_blocks(docs, key, text).write.bucketBy(partitions, "block").option("path", fresh_dir(spark, "blocks"))
     .option("compression", "zstd").saveAsTable(table))
    blocks = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name: the files stay, and `blocks` reads them
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    buckets = max(partitions, size // BUCKET_TEXT)
    first = _ask(blocks, lambda b: [(DOCUMENT, b.documents()[1]), (SAMPLE, b.samples()[1])], buckets).checkpoint()
    informed = blocks.join(first, "block", "left")
    second = _ask(informed, lambda b: [(PREFIX, b.prefixes()[1])], buckets)
    both = first.union(second).groupBy("block").agg(F.flatten(F.collect_list("answers")).alias("answers"))
    key_type = docs.schema[key].dataType.simpleString()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row["data"], row["ends"], row["answers"])
            gone = block.removed()
            out = []
            for name, a, b in zip(row["keys"], block.starts.tolist(), block.ends.tolist()):
                own = gone[a:b]
                spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(b > a and own[0])
                out.append((name, b - a, int(np.count_nonzero(own)), spans, block.data[a:b][~own].tobytes()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("key", "n_bytes", "n_removed", "n_spans", "kept"), x)) for x in out],
                pa.schema([("key", kinds[key_type]), *[(n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")],
                           ("kept", pa.binary())]))

    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return (blocks.join(both, "block", "left")
            .mapInArrow(finish, f"key {key_type}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("key", key))
