"""Character models against the smoothing formula in plain Python, and accuracy on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from fundwatch.llm import language_id as li
from tests.conftest import data_root


def plain_chance(counts: Counter, gram: str) -> float:
    """Interpolated Kneser-Ney chance of a gram's last letter after the others, by definition."""
    levels = [counts]
    while len(next(iter(levels[-1]))) > 1:
        before = defaultdict(set)
        for g in levels[-1]:
            before[g[1:]].add(g[0])
        levels.append(Counter({g: len(s) for g, s in before.items()}))

    def chance(g: str) -> float:
        if not g:
            return 1 / 65536
        table = levels[4 - len(g)]
        once, twice = (sum(n == k for n in table.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        follow = [n for other, n in table.items() if other[:-1] == g[:-1]]
        if not follow:
            return chance(g[1:])
        own = max(table[g] - discount, 0) if g in table else 0
        return (own + discount * len(follow) * chance(g[1:])) / sum(follow)

    return chance(gram)


def test_chances_follow_the_smoothing_formula():
    rng, counts, hashed = random.Random(2), [], []
    for letters in ("abcde", "cdeé日"):
        words = Counter("".join(rng.choices(letters, k=rng.randrange(1, 6))) for _ in range(80))
        hashes, owner = li._grams([*words])
        hashed.append(li._sums(hashes, np.array([*words.values()])[owner])[:2])
        grams = Counter()
        for word, n in words.items():
            marked = f"\1\1\1{word}\2"
            for k in range(3, len(marked)):
                grams[marked[k - 3: k + 1]] += n
        counts.append(grams)
    model = li.fit(["x", "y"], hashed)
    for word in ["abc", "cde", "é", "日c", "zz", "aaaaaaa"]:
        marked = f"\1\1\1{word}\2"
        for k in (0, 1):
            want = sum(math.log(plain_chance(counts[k], marked[i - 3: i + 1])) for i in range(3, len(marked)))
            assert abs(model._score([word])[0, k] - want) < 1e-9


def test_unseen_documents_get_their_language(spark):
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet")
    model = li.learn(docs.where(~li.held_out()))
    unseen = li.with_languages(docs.where(li.held_out() & F.col("lang").isNotNull()), model)
    right, clean, n = unseen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                 F.avg((~F.col("rejected")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97 and clean > 0.95


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", "12 ½ ² _ !", "a", "the house and this other thing with " * 10_000, "日本語", "xqzkw jjqxz vvkqj"]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)],
                                 "doc_id long, text string, score string")
    words = {"en": "the house and this other thing with", "de": "das haus und dieses andere ding mit"}
    taught = spark.createDataFrame(
        [(k, " ".join(random.Random(k).sample(words[lang].split(), 5)), lang)
         for k, lang in enumerate(["en", "de"] * 60)] + [(999, "the", None), (998, None, "en")],
        "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in li.with_languages(docs, li.learn(taught)).collect()}
    assert [got[k].lang_pred for k in range(3)] == ["und"] * 3 and got[4].lang_pred == "en"
    assert all(got[k].lang_pred in words for k in range(3, 7)) and got[6].rejected and not got[4].rejected
    assert all(0 <= r.score <= 1 for r in got.values())
    assert li.learn(taught.limit(0)) is None
    assert {r.lang_pred for r in li.with_languages(docs, None).collect()} == {"und"}
    assert li.with_languages(docs.limit(0), li.learn(taught)).isEmpty()
