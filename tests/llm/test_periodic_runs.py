"""Periodic runs against a search through all periods and places."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from fundwatch.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)  # the smallest period comes first
                start = i - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive(rng: random.Random) -> list[int]:
    out = []
    while rng.random() < 0.85:
        phrase = [rng.randrange(3) for _ in range(rng.randrange(1, 9))]
        out += (phrase * rng.randrange(1, 9))[: rng.randrange(1, 60)]
    return out


def test_extensions_match_plain_comparison():
    rng = random.Random(1)
    for words in [repetitive(rng) for _ in range(60)] + [[0] * 100, list(range(50)), [0], [0, 0]]:
        index, n = periodic_runs.Extensions(np.array(words, np.int64)), len(words)
        pairs = [(a, b) for b in range(n) for a in range(b)]
        if pairs:
            a, b = np.array(pairs).T
            want = [next((k for k in range(n - y) if words[x + k] != words[y + k]), n - y) for x, y in pairs]
            assert index.common(a, b).tolist() == want


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_a_search_of_all_periods(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng) for _ in range(150)] + [[], [1], [1] * 6, [1] * 5, [1, 2] * 4, [1] * 400]
    for words in texts:
        assert [*map(tuple, periodic_runs.find_runs(np.array(words, np.int64)).tolist())] == all_runs(words)
    together = periodic_runs._runs_of_texts([[b"%d" % w for w in words] for words in texts])
    assert [[*map(tuple, runs.tolist())] for runs in together] == [all_runs(words) for words in texts]


def test_documents_keep_each_phrase_once(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "a", "x y " * 5 + "z", "no break " * 8, "é\x1c " * 7, "w " * 50_000,
             " ".join(f"w{k}" for k in range(30_000)),
             *[" ".join(map(str, repetitive(rng))) for _ in range(60)]]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)] + [(4, texts[4], "old")],
                                 "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs, batch_words=300)
    got = {r.doc_id: r for r in periodic_runs.run_digests(found).collect()}
    assert found.count() == len(texts) + 1 and len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 30_000 else [(0, len(words), 1)] * (text[0:2] == "w ")
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        rest = b" ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        exponent = best[1] and best[1] * 1000 // best[2]
        assert tuple(got[k]) == (k, len(runs), *best, exponent, sha256(lines.encode()).hexdigest(),
                                 sha256(rest).hexdigest()), text and text[:80]
    assert periodic_runs.collapse_runs(docs.limit(0)).isEmpty()
