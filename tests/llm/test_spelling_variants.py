"""Near spellings against brute force, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from promolens.llm import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(words):
    n = {w: k for w, k in Counter(w for w in words if w and len(w) >= 7).items() if k >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


@pytest.mark.parametrize("most_words", [5, spelling_variants.MOST_WORDS])
def test_variants_equal_brute_force(spark, monkeypatch, most_words):
    monkeypatch.setattr(spelling_variants, "MOST_WORDS", most_words)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé", k=rng.randrange(5, 11))) for _ in range(150)]
    for word in words[:100]:
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", "ö", word[at] * 2]) + word[at + 1:])
    words = [w for w in words for _ in range(rng.choice([1, 2, 3, 25]))]
    words += ["z" * 300] * 2 + ["z" * 301] * 30 + ["z" * 302] * 400 + [None, None, ""]
    found = spelling_variants.spelling_variants(spark.createDataFrame([(w, "own") for w in words], "word string, n string"))
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == brute_variants(words) and len(rows) == len(set(rows))


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Überall ÜBERALL_x überalles7 a-b"), (2, None), (3, ""), (3, "Letters")], "doc_id long, text string")
    got = sorted(tuple(r) for r in spelling_variants.document_words(docs).collect())
    assert got == [(1, "Überall"), (1, "Überall"), (1, "überalles"), (3, "letters")]
    assert spelling_variants.spelling_variants(spelling_variants.document_words(docs.limit(0))).count() == 0
