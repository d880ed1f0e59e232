"""Byte-pair encoding with a SentencePiece model, by backtracking.

The encoder takes the longest piece at each position and keeps it when the
boundary to the piece before it survives re-merging; otherwise it tries the
next shorter piece, and steps back when none fits. Positions from which the
text cannot be continued are remembered in a bit field, so each is tried once.
The result is the one that merging pairs in order of priority gives. Words after
two or more spaces are merged in that order, as runs of spaces tie.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from heapq import heappop, heappush

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Encoded words kept per Python worker: about 200 MB at most.
CACHED_WORDS = 900_000


class PieceEncoder(dict):
    """Encodes and decodes as the library does for merge-type models without
    text normalisation. The dictionary itself holds words already encoded."""

    def __init__(self, model_bytes: bytes, cached_words: int = CACHED_WORDS):
        super().__init__()
        model = SentencePieceProcessor(model_proto=model_bytes)
        if model.normalize("ﬁ  a") != f"{SPACE}ﬁ{SPACE * 2}a":
            raise ValueError("the model rewrites text before encoding; only models that keep it are supported")
        self.cached_words = cached_words
        ids = range(model.get_piece_size())
        text = {i: model.id_to_piece(i) for i in ids}
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {text[i]: i for i in plain}
        self.priority = {text[i]: model.get_score(i) for i in plain}
        self.bytes = {int(text[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        raw = {i: b for b, i in self.bytes.items()}
        self.decoded = [bytes([raw[i]]) if i in raw else b" \xe2\x81\x87 " if model.is_unknown(i)
                        else b"" if model.is_control(i) else text[i].replace(SPACE, " ").encode() for i in ids]
        self.parts = {piece: self._parts(piece) for piece in self.ids}
        whole = [piece for piece, parts in self.parts.items() if parts is not None]
        self.whole = set(whole)
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.whole), "")
                        for piece in whole}
        self.matcher = ahocorasick.Automaton()
        for piece in whole:
            self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        self.known = {c for piece in self.ids for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            self.words = re.compile(r"(?s).+")
        elif "\n" in self.known:
            self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        else:  # no piece holds a line break, so none reaches over it
            self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.boundary_holds = lru_cache(1 << 18)(self._boundary_holds)

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(marked))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        raw = b"".join(map(self.decoded.__getitem__, ids.tolist()))
        if raw[:1] == b" " and self.decoded[ids[0]][:1] == b" ":
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _replace_invalid(raw)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.cached_words:
            self.clear()
        out: list[int] = []
        for piece in self.pieces(word):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            else:
                out.append(self.unknown)
        self[word] = packed = array("i", out).tobytes()
        return packed

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word; characters that no piece holds stand alone."""
        if word in self.whole:
            return [word]
        if SPACE * 2 in word:  # runs of spaces merge with equal priority, from the left
            return self.merge(word)
        longest = {end - length + 1: length for end, length in self.matcher.iter(word)}
        open_ends = bytearray(b"\1") * (len(word) + 1)
        found: list[str] = []
        at, piece, holds = 0, word[:longest.get(0, 1)], self.boundary_holds
        while True:
            end = at + len(piece)
            if open_ends[end] and (not found or holds(found[-1], piece)):
                found.append(piece)
                if end == len(word):
                    return found
                at = end
                piece = word[at:at + longest.get(at, 1)]
                continue
            piece = self.shorter.get(piece)
            while not piece:  # nothing fits here: step back and shorten the piece before
                if not found:
                    return self.merge(word)
                open_ends[at] = 0
                piece = found.pop()
                at -= len(piece)
                piece = self.shorter.get(piece)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours in order of priority, the leftmost first among equals."""
        parts, end = list(text), len(text)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if after[left] < end:
                joined = parts[left] + parts[after[left]]
                if joined in self.priority:
                    heappush(waiting, (-self.priority[joined], left, joined))

        for left in range(end):
            offer(left)
        while waiting:
            _, left, joined = heappop(waiting)
            right = after[left]
            if not parts[left] or right >= end or parts[left] + parts[right] != joined:
                continue  # one of them has been merged since
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [part for part in parts if part]

    def _parts(self, piece: str) -> tuple[str, str] | tuple[()] | None:
        """The two pieces whose merge gives this one; () for a character, None
        for a piece that merging never forms from its own text."""
        if len(piece) == 1:
            return ()
        parts = list(piece)
        while len(parts) > 2:
            best, at = None, -1
            for i in range(len(parts) - 1):
                p = self.priority.get(parts[i] + parts[i + 1])
                if p is not None and (best is None or p > best):
                    best, at = p, i
            if at < 0:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1])

    def _boundary_holds(self, left: str, right: str) -> bool:
        """Whether merging left + right ends with the boundary between them.

        Both sides are taken apart from the last merge back. While a side is
        in parts, the pair across the boundary must not come before the merge
        that joins them."""
        left_joined = right_joined = float("-inf")
        while True:
            across = self.priority.get(left + right)
            if across is not None and across > left_joined and across >= right_joined:
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and self.priority[left] <= self.priority[right]:
                left_joined = max(left_joined, self.priority[left])
                left = self.parts[left][1]
            else:
                right_joined = max(right_joined, self.priority[right])
                right = self.parts[right][0]


def _replace_invalid(raw: bytes) -> str:
    """UTF-8 text in which every byte outside a character becomes U+FFFD."""
    out, at = [], 0
    while at < len(raw):
        try:
            out.append(raw[at:].decode())
            break
        except UnicodeDecodeError as e:
            out.append(raw[at:at + e.start].decode() + "�")
            at += e.start + 1
    return "".join(out)
