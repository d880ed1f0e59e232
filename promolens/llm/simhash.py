"""Near-duplicate groups by SimHash fingerprints.

Two fingerprints within `max_bits` of each other are linked. Cut both into
more segments than `max_bits`, in a ring: then from some segment on, every
chain of consecutive segments differs in no more bits than its share of
`max_bits`. The join looks up chains of `chain` segments, with the few bits
that this share allows flipped on one side, and only then counts all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from promolens.llm.arrow import by_bytes
from promolens.llm.components import connected_components
from promolens.operators.joins import left_join


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0
    without a word. A-Z count as a-z; words end at ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    last = max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)):][:last] - 1
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(starts[:last].tolist(), ends.tolist())]),
                           np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 255):  # sums of up to 255 bits fit a byte
        ones += np.add.reduce(np.unpackbits(hashes[at:at + 255], axis=1), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Each row's key and `bits`, its fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(bits.view(np.int64))], ["key", "bits"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, "key long, bits long").withColumnRenamed("key", key))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def chains(max_bits: int, segments: int, chain: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """(segment, mask) of every chain, and (segment, mask, flipped bits) for
    every difference within the chain that its prefixes' shares allow."""
    if not max_bits < segments <= 64 or not 0 < chain <= segments:
        raise ValueError("more segments than max_bits are needed, and a chain of at most all of them")
    edges = [round(i * 64 / segments) for i in range(segments + 1)]
    bits = [range(a, b) for a, b in zip(edges, edges[1:])]
    masks, flips = [], []
    for start in range(segments):
        ring = [bits[(start + k) % segments] for k in range(chain)]
        mask = sum(1 << b for part in ring for b in part)
        masks.append((start, _signed(mask)))
        found = [(0, 0)]
        for length, part in enumerate(ring, 1):
            share = length * max_bits // segments
            found = [(n + more, flip | sum(1 << b for b in extra)) for n, flip in found
                     for more in range(share - n + 1) for extra in combinations(part, more)]
        flips += [(start, _signed(mask), _signed(flip)) for _, flip in found]
    return masks, flips


def _each(rows: list[tuple[int, ...]], names: list[str]) -> Column:
    """One output row for each of the given rows of numbers."""
    return F.explode(F.array(*[F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(names, row)]) for row in rows]))


def _parts(distinct: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """`a`, `a_bits` and each chain (`at`) of every fingerprint with its bits there (`part`)."""
    return (distinct.select("node", "bits", _each(masks, ["at", "mask"]).alias("c"))
            .select(F.col("node").alias("a"), F.col("bits").alias("a_bits"), "c.at",
                    F.col("bits").bitwiseAND(F.col("c.mask")).alias("part")))


def _near(max_bits: int) -> Column:
    return F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= max_bits


def centre_links(distinct: DataFrame, max_bits: int = 4, segments: int = 5, chain: int = 2) -> DataFrame:
    """Pairs `a`, `b` of near fingerprints, as `fingerprint_links` has them, but
    only those with the smallest `b` that shares a chain with `a`: at most one
    for each chain, however large a group is."""
    parts = _parts(distinct, chains(max_bits, segments, chain)[0])
    centres = parts.groupBy("at", "part").agg(F.min(F.struct("a", "a_bits")).alias("centre"), F.count("*").alias("n"))
    centres = centres.where("n > 1").select(F.col("at").alias("c_at"), F.col("part").alias("c_part"),
                                            F.col("centre.a").alias("b"), F.col("centre.a_bits").alias("b_bits"))
    return (parts.join(centres, (F.col("at") == F.col("c_at")) & (F.col("part") == F.col("c_part"))
                       & (F.col("a") != F.col("b")) & _near(max_bits)).select("a", "b"))


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, segments: int = 5, chain: int = 2) -> DataFrame:
    """Pairs `a`, `b` of the `node` values of distinct `bits` that differ in at
    most `max_bits` bits; fingerprints of one `node` make no pair. A longer
    `chain` makes fewer candidates of more rows: two segments suit up to about a
    billion fingerprints, three more."""
    masks, flips = chains(max_bits, segments, chain)
    left = _parts(distinct, masks)
    right = (distinct.select("node", "bits", _each(flips, ["at", "mask", "flip"]).alias("c"))
             .select(F.col("node").alias("b"), F.col("bits").alias("b_bits"), "c.at",
                     F.col("bits").bitwiseXOR(F.col("c.flip")).bitwiseAND(F.col("c.mask")).alias("part")))
    return (left.join(right, (left["at"] == right["at"]) & (left["part"] == right["part"])
                      & (F.col("a_bits") < F.col("b_bits")) & (F.col("a") != F.col("b"))
                      & _near(max_bits)).select("a", "b"))


def _grouped(distinct: DataFrame, reached: DataFrame) -> DataFrame:
    """`bits` with the component of their node as the new `node`."""
    reached = reached.withColumnRenamed("node", "member")
    return (distinct.join(reached, F.col("node") == F.col("member"), "left")
            .select("bits", F.coalesce("component", "node").alias("node")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, segments: int = 5, chain: int = 2) -> DataFrame:
    """Each row's key (long), `bits` and `component`, the smallest key that its
    fingerprint reaches over links of at most `max_bits` bits.

    Texts without a word, null ones included, have the fingerprint 0 and are
    linked like any other. Equal fingerprints are joined as one, so copies of a
    text cost nothing; repeated keys keep a row each. Most of a large group hangs
    together by links with its centres, so that only pairs between such parts
    are looked for. `segments` and `chain` are those of `fingerprint_links`.
    """
    marked = fingerprints(docs, key, text, shingle_words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(key).alias("node")).checkpoint()
    how = {"max_bits": max_bits, "segments": segments, "chain": chain}
    parts = _grouped(distinct, connected_components(centre_links(distinct, **how))).checkpoint()
    groups = _grouped(parts, connected_components(fingerprint_links(parts, **how)))
    groups = groups.select(F.col("bits").alias("group_bits"), F.col("node").alias("component")).checkpoint()
    return left_join(marked, groups, "bits", "group_bits").select(key, "bits", "component")
