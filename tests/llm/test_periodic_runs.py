"""Runs against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from promolens.llm import periodic_runs


def brute_runs(words):
    """(start, length, period) of every run, by trying every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + q >= max(12, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repeating(rng, n, vocabulary):
    words = [rng.randrange(vocabulary) for _ in range(n)]
    if n > 10 and rng.random() < 0.7:
        a = rng.randrange(n)
        period = rng.randrange(1, 2 + (n - a) // 2)
        words = words[:a] + [words[a + i % period] for i in range(n - a)]
    return words


@pytest.mark.parametrize("span", [4, periodic_runs.LONGEST_SPAN])
def test_runs_equal_brute_force(monkeypatch, span):
    monkeypatch.setattr(periodic_runs, "LONGEST_SPAN", span)
    rng = random.Random(1)
    for _ in range(300):
        texts = [repeating(rng, rng.randrange(rng.choice([5, 20, 60, 250])), rng.choice([1, 2, 3, 50])) for _ in range(3)]
        sizes = np.array([len(t) for t in texts])
        found = periodic_runs.find_runs(np.array([w for t in texts for w in t], np.int64), sizes)
        starts = np.cumsum(sizes) - sizes
        expected = [(s + int(at), n, q) for t, at in zip(texts, starts) for s, n, q in brute_runs(t)]
        assert list(zip(*(x.tolist() for x in found))) == expected


def test_a_very_long_run_is_found():
    for period in (1, 33_000):
        words = np.arange(150_000) % period
        found = periodic_runs.find_runs(words, np.array([len(words)]))
        assert [x.tolist() for x in found] == [[0], [150_000], [period]]


def test_documents_keep_one_period(spark):
    texts = [None, "", " \n\t", "a b c", "x " * 12 + "end", "go\ta  b c d e f a b c d e f a b stop", "x " * 12 + "end"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a b c"), 4: ([(0, 12, 1)], "x end"),
                   5: ([(1, 14, 6)], "go a b c d e f stop"), 6: ([(0, 12, 1)], "x end")}
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
