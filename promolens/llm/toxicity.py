"""Score texts for toxicity with a bidirectional gated recurrent network, written and trained in numpy.

A text is read in overlapping windows of words. Each word enters as a vector
for the word itself and the mean of vectors for its character n-grams, which
carry over to words never seen. Two gated recurrent layers read the window in
either direction, attention weighs their states, and the window's score follows
from their weighted mean. A text is as toxic as its worst window.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from promolens.llm.arrow import by_bytes

WORD = re.compile(r"[^\W\d_]+")
#: Words of a window, and from one window's start to the next.
WINDOW, STEP = 32, 16
GRAM_SIZES = (3, 4, 5)
GRAM_SLOTS = 1 << 17
WORD_SLOTS = 1 << 15
#: Numbers for the word itself and for its characters, and states of each direction.
WORD_SIZE, GRAM_SIZE, STATES = 8, 8, 12
#: Windows read side by side.
WINDOWS = 4096
#: Text whose words are looked up at once, in bytes.
BATCH_BYTES = 1 << 20


class Vocabulary:
    """The distinct words of some texts, and the windows that the texts make of them."""

    def __init__(self, texts: Sequence[str | None]):
        found = [WORD.findall((t or "").lower()) for t in texts]
        sizes = np.array([len(t) for t in found], np.int64)
        encoded = pa.array([w for t in found for w in t], pa.string()).dictionary_encode()
        self.words = encoded.dictionary.to_pylist()
        ids = np.append(encoded.indices.to_numpy(), 0)
        count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP))
        self.first = np.cumsum(count) - count
        text = np.repeat(np.arange(len(texts)), count)
        start = (np.arange(len(text)) - self.first[text]) * STEP
        at = start[:, None] + np.arange(WINDOW)
        self.filled = at < sizes[text, None]
        self.ids = np.where(self.filled, ids[np.minimum((np.cumsum(sizes) - sizes)[text, None] + at, len(ids) - 1)], 0)
        self._slots()

    def _slots(self) -> None:
        """Hashes of each word and of its n-grams, which a space begins and ends."""
        letters = np.frombuffer("".join(f" {w} " for w in self.words).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = letters.astype(np.uint64)
        size = np.array([len(w) + 2 for w in self.words], np.int64)
        start = np.cumsum(size) - size
        left = np.repeat(start + size, size) - np.arange(len(letters))
        slots, owners = [], []
        owner = np.repeat(np.arange(len(size)), size)
        for n in GRAM_SIZES:
            fits = np.flatnonzero(left >= n)
            code = np.full(len(fits), n, np.uint64)
            for k in range(n):
                code = (code + letters[fits + k]) * np.uint64(0x9E3779B97F4A7C15)
                code ^= code >> np.uint64(29)
            slots.append(code % np.uint64(GRAM_SLOTS))
            owners.append(owner[fits])
        self.gram = np.concatenate(slots).astype(np.int64)
        self.gram_word = np.concatenate(owners)
        order = np.argsort(self.gram_word, kind="stable")
        self.gram, self.gram_word = self.gram[order], self.gram_word[order]
        self.gram_count = np.sqrt(np.maximum(1, np.bincount(self.gram_word, minlength=len(size))))[:, None].astype(np.float32)
        value = (letters + np.uint64(1)) * (np.arange(len(letters)) - np.repeat(start, size) + 1).astype(np.uint64)
        value = (value ^ value >> np.uint64(7)) * np.uint64(0xD6E8FEB86659FD93)
        total = np.add.reduceat(value, start) if len(start) else value
        self.word = ((total ^ total >> np.uint64(31)) % np.uint64(WORD_SLOTS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityNetwork:
    """`weights` by name; every array is trained."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        inputs = WORD_SIZE + GRAM_SIZE
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"word": draw(WORD_SLOTS, WORD_SIZE, scale=0.1), "gram": draw(GRAM_SLOTS, GRAM_SIZE, scale=0.3),
                        "score": draw(2 * STATES, scale=0.3), "look": draw(2 * STATES, scale=0.3),
                        "bias": np.full(1, -2, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(inputs, 3 * STATES, scale=inputs ** -0.5),
                             f"{way}_state": draw(STATES, 3 * STATES, scale=STATES ** -0.5),
                             f"{way}_bias": np.zeros(3 * STATES, np.float32)}

    def inputs(self, v: Vocabulary) -> np.ndarray:
        """The vector of each distinct word."""
        if not v.words:
            return np.zeros((1, WORD_SIZE + GRAM_SIZE), np.float32)
        starts = np.searchsorted(v.gram_word, np.arange(len(v.words)))
        grams = np.add.reduceat(self.weights["gram"][v.gram], starts) / v.gram_count
        return np.hstack([self.weights["word"][v.word], grams])

    def read(self, gates: np.ndarray, filled: np.ndarray, way: str, notes: list | None = None) -> np.ndarray:
        """States after each word, for windows as (word, window, gates)."""
        u = self.weights[f"{way}_state"]
        out = np.zeros((len(gates), gates.shape[1], STATES), np.float32)
        h = np.zeros(out.shape[1:], np.float32)
        for t in range(len(gates)) if way == "ahead" else range(len(gates) - 1, -1, -1):
            own = h @ u
            both = _sigmoid(gates[t, :, :2 * STATES] + own[:, :2 * STATES])
            r, z = both[:, :STATES], both[:, STATES:]
            new = np.tanh(gates[t, :, 2 * STATES:] + r * own[:, 2 * STATES:])
            if notes is not None:
                notes.append((t, h, r, z, new, own[:, 2 * STATES:]))
            h = (new + z * (h - new)) * filled[t][:, None]
            out[t] = h
        return out

    def forward(self, table: np.ndarray, ids: np.ndarray, filled: np.ndarray, notes: dict | None = None) -> np.ndarray:
        """Log-odds of each window, given the distinct words' vectors."""
        ids, filled = ids.T, filled.T
        states = []
        for way in ("ahead", "back"):
            own = None if notes is None else notes.setdefault(way, [])
            gates = table @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
            states.append(self.read(gates[ids], filled, way, own))
        h = np.concatenate(states, 2)
        look = np.exp(np.clip(h @ self.weights["look"], -30, 30)) * filled
        look /= look.sum(0) + 1e-9
        pooled = (h * look[:, :, None]).sum(0)
        if notes is not None:
            notes |= {"h": h, "look": look, "pooled": pooled}
        return pooled @ self.weights["score"] + self.weights["bias"]

    def backward(self, table: np.ndarray, v: Vocabulary, ids: np.ndarray, filled: np.ndarray, error: np.ndarray,
                 notes: dict) -> dict[str, np.ndarray]:
        """Gradients, given `error`, that of each window's log-odds."""
        w, grad = self.weights, {}
        ids, filled = ids.T, filled.T
        h, look, pooled = notes["h"], notes["look"], notes["pooled"]
        grad["bias"], grad["score"] = error.sum(keepdims=True), pooled.T @ error
        to_pooled = error[:, None] * w["score"]
        to_look = look * ((h * to_pooled).sum(2) - (pooled * to_pooled).sum(1))
        grad["look"] = np.einsum("twh,tw->h", h, to_look)
        to_h = look[:, :, None] * to_pooled + to_look[:, :, None] * w["look"]
        to_table = np.zeros_like(table)
        for side, way in enumerate(("ahead", "back")):
            u = w[f"{way}_state"]
            to_gates = np.zeros((*ids.shape, 3 * STATES), np.float32)
            grad[f"{way}_state"], onward = np.zeros_like(u), 0
            for t, before, r, z, new, own in reversed(notes[way]):
                d = (to_h[t, :, side * STATES:(side + 1) * STATES] + onward) * filled[t][:, None]
                d_new = d * (1 - z) * (1 - new ** 2)
                to_gates[t] = np.hstack([d_new * own * r * (1 - r), d * (before - new) * z * (1 - z), d_new])
                through = to_gates[t].copy()
                through[:, 2 * STATES:] *= r
                grad[f"{way}_state"] += before.T @ through
                onward = d * z + through @ u.T
            flat = to_gates.reshape(-1, 3 * STATES)
            grad[f"{way}_bias"] = flat.sum(0)
            grad[f"{way}_in"] = table[ids].reshape(len(flat), -1).T @ flat
            np.add.at(to_table, ids.ravel(), flat @ w[f"{way}_in"].T)
        grad["word"], grad["gram"] = np.zeros_like(w["word"]), np.zeros_like(w["gram"])
        np.add.at(grad["word"], v.word, to_table[:, :WORD_SIZE])
        np.add.at(grad["gram"], v.gram, (to_table[:, WORD_SIZE:] / v.gram_count)[v.gram_word])
        return grad

    def window_odds(self, table: np.ndarray, v: Vocabulary) -> np.ndarray:
        """Log-odds of all windows, read in parts."""
        return np.concatenate([self.forward(table, v.ids[i:i + WINDOWS], v.filled[i:i + WINDOWS])
                               for i in range(0, len(v.ids), WINDOWS)])

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic, by its worst window."""
        if not len(texts):
            return np.empty(0)
        v = Vocabulary(texts)
        return _sigmoid(np.maximum.reduceat(self.window_odds(self.inputs(v), v), v.first)).astype(np.float64)

    def fit(self, texts: Sequence[str], labels: Sequence[int], epochs: int = 3, rate: float = 0.01,
            batch: int = 64, seed: int = 1) -> ToxicityNetwork:
        """Learn from whole texts, of which only the worst windows count.

        The first number of each word and n-gram starts at its log-odds of
        toxic texts. Words are left out at random, so that the network reads
        characters as well. The rate falls to zero, by the Adam rule."""
        rng, y = np.random.default_rng(seed), np.array(labels, np.float32)
        self._start_from_counts(texts, y)
        mean, square = ({k: np.zeros_like(a) for k, a in self.weights.items()} for _ in range(2))
        steps, step = epochs * -(-len(texts) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(texts), batch):
                own = order[at:at + batch]
                v = Vocabulary([texts[i] for i in own])
                table = self.inputs(v)
                table[:, :WORD_SIZE] *= rng.random((len(table), 1)) > 0.5
                grad = self._gradient(table, v, y[own])
                step += 1
                for k, a in self.weights.items():
                    mean[k] += 0.1 * (grad[k] - mean[k])
                    square[k] += 0.01 * (grad[k] ** 2 - square[k])
                    a -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                    if k in ("word", "gram"):
                        a *= 0.999
        return self

    def _gradient(self, table: np.ndarray, v: Vocabulary, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log-loss over the two worst windows of each text."""
        odds = self.window_odds(table, v)
        text = np.repeat(np.arange(len(y)), np.diff(np.append(v.first, len(odds))))
        worst = np.lexsort((-odds, text))[np.arange(len(odds)) - v.first[text] < 2]
        notes: dict = {}
        odds, text = self.forward(table, v.ids[worst], v.filled[worst], notes), text[worst]
        first = np.flatnonzero(np.diff(text, prepend=-1))
        most = np.maximum.reduceat(odds, first)
        part = np.exp(odds - most[text])
        part /= np.add.reduceat(part, first)[text]
        error = ((_sigmoid(most) - y)[text] * part / len(y)).astype(np.float32)
        return self.backward(table, v, v.ids[worst], v.filled[worst], error, notes)

    def _start_from_counts(self, texts: Sequence[str], y: np.ndarray, prior: float = 10, least: int = 4) -> None:
        share = (y.sum() + 1) / (len(y) + 2)
        for name, slots in (("word", WORD_SLOTS), ("gram", GRAM_SLOTS)):
            held = np.zeros((2, slots))
            for text, label in zip(texts, y.astype(int).tolist()):
                held[label, np.unique(getattr(Vocabulary([text]), name))] += 1
            total = held.sum(0)
            odds = np.log((held[1] + prior * share) / ((total + prior) * share))
            self.weights[name][:, 0] = np.where(total < least, 0, odds)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
          max_docs: int = 4_000, max_chars: int = 20_000) -> ToxicityNetwork:
    """Fit the network to a bounded sample of the documents that `labels` names.

    At most `max_docs` keys are drawn from the labels alone, by a hash, a third
    of them toxic at most; only these documents are then read. Null labels and
    texts, and texts of more than `max_chars` characters, teach nothing. Of
    rows with equal keys one counts. Without both labels nothing is learned,
    and every score stays near that of a new network.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg((F.max(label) == 1).cast("int").alias("label"))
    drawn = [known.where(F.col("label") == toxic).orderBy(F.xxhash64(key), key).limit(most)
             for toxic, most in ((1, max_docs // 3), (0, max_docs - max_docs // 3))]
    chosen = F.broadcast(drawn[0].union(drawn[1]))  # at most max_docs rows
    rows = docs.select(key, F.col(text).alias("text")).where(F.length("text") <= max_chars)
    sample = sorted(rows.join(chosen, key).dropDuplicates([key]).select("text", "label").collect())
    network = ToxicityNetwork()
    return network.fit([r.text for r in sample], [r.label for r in sample]) if len({r.label for r in sample}) == 2 else network


def score_toxicity(docs: DataFrame, network: ToxicityNetwork, text: str = "text", into: str = "toxicity") -> DataFrame:
    """The documents with the column `into` (0 to 1), which replaces one of this name.

    All overlapping windows of a text are scored, whatever its length. Null
    texts and texts without letters have a score as well, that of an empty
    window. Rows stay where they are; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([shared.value.scores(part["text"].to_pylist())
                                        for part in by_bytes([batch], "text", BATCH_BYTES)] or [np.empty(0)]))

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != into], score(F.col(text)).alias(into))
