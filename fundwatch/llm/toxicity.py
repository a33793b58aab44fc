"""Toxicity scores from a linear classifier that is indifferent to who is mentioned.

The classifier is a sparse logistic regression on the words and word beginnings of a text. In every
labelled text that names a group of people, the group's word is swapped for a neutral one and for
another group's; the fit penalises the square of each change of score. So a group's name gets no
weight of its own, even where the labelled toxic texts mention that group more often.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwatch.llm.storage import values

WORD = re.compile(r"[^\W\d_]+")
MOST_LABELLED = 20_000
MOST_TERMS = 4096
BEGINNINGS = (3, 5, 7)
NEVER = -9.0  # bias of a model without labelled rows
# Words for groups of people by language; the first of each row is the neutral one.
GROUP_WORDS = (
    "people women men girls boys muslims christians jews hindus buddhists atheists immigrants "
    "refugees foreigners blacks whites asians africans latinos arabs gays lesbians transgender "
    "disabled elderly".split(),
    "person woman man girl boy muslim christian jew jewish hindu buddhist atheist immigrant "
    "refugee foreigner black white asian african latino arab gay lesbian".split(),
    "leute frauen männer mädchen jungen muslime christen juden migranten flüchtlinge ausländer "
    "schwarze weiße asiaten afrikaner araber schwule lesben behinderte".split(),
    "gens femmes hommes filles garçons musulmans chrétiens juifs immigrés réfugiés étrangers "
    "noirs blancs asiatiques africains arabes homosexuels lesbiennes handicapés".split(),
    "gente mujeres hombres niñas niños musulmanes cristianos judíos inmigrantes refugiados "
    "extranjeros negros blancos asiáticos africanos árabes homosexuales lesbianas".split(),
)


def features(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which its inflected forms share."""
    return word, *[word[:n] + "*" for n in BEGINNINGS if len(word) > n]


def names(texts: set[str]) -> list[int]:
    """Signed 64-bit names of features, in order."""
    return sorted(int.from_bytes(xxhash.xxh3_64_digest(t), "big", signed=True) for t in texts)


def features_of(text: str | None) -> list[int]:
    """Names of all features of a text's words."""
    return names({f for word in set(WORD.findall((text or "").lower())) for f in features(word)})


# For each group's word: its own name, its features, and those of the word that replaces it.
SWAPS = [(names({row[k]})[0], names(set(features(row[k]))), names(set(features(other))))
         for row in GROUP_WORDS for k in range(1, len(row))
         for other in (row[0], row[k % (len(row) - 1) + 1])]


def fit(texts: list[np.ndarray], labels: np.ndarray, sparsity: float = 2e-4,
        indifference: float = 10.0, steps: int = 400) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, weights, bias) from each text's distinct features and its 0/1 label.

    Minimises the class-balanced log loss, ``sparsity`` times the weights' absolute sum, and
    ``indifference`` times the mean squared change of score over the counterfactual swaps, by
    accelerated proximal gradient steps. With one class only, the bias states its rate.
    """
    n, positive = len(labels), float(labels.sum())
    prior = (positive + 0.5) / (n + 1)
    if not 0 < positive < n:
        return np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior)))
    terms, at, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(t) for t in texts])
    toxic = np.bincount(at, labels[row], len(terms))
    spread = (toxic - count * positive / n) / np.sqrt(count * prior * (1 - prior) + 1)
    chosen = np.zeros(len(terms), bool)
    chosen[np.argsort(-np.abs(spread), kind="stable")[:MOST_TERMS]] = True
    chosen |= np.isin(terms, [name for _, own, other in SWAPS for name in own + other])
    place = np.cumsum(chosen) - 1
    row, at = row[chosen[at]], place[at[chosen[at]]]
    terms, count = terms[chosen], count[chosen]
    size, known = len(terms), {int(t): k for k, t in enumerate(terms)}
    # Swaps of words that occur, as (swap, feature, sign); features of no labelled text weigh 0.
    active = [swap for swap in SWAPS if swap[0] in known]
    rate = np.array([count[known[word]] / n for word, _, _ in active])
    parts = [(k, known[name], sign) for k, (_, own, other) in enumerate(active)
             for sign, side in ((1, own), (-1, other)) for name in side if name in known]
    swap, moved, sign = np.array(parts, np.int64).reshape(-1, 3).T
    weight = np.where(labels > 0, 0.5 / positive, 0.5 / (n - positive))

    def scores(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[at], n) + w[size]

    def slope(w: np.ndarray, error: np.ndarray) -> np.ndarray:
        change = 2 * indifference * rate * np.bincount(swap, sign * w[moved], len(active))
        return np.append(np.bincount(at, error[row], size)
                         + np.bincount(moved, change[swap] * sign, size), error.sum())

    # The step length follows from the largest curvature, which power iteration finds.
    w = np.ones(size + 1)
    for _ in range(30):
        w = slope(w, weight * scores(w) / 4)
        curvature = np.linalg.norm(w)
        w /= curvature
    step, momentum = 0.9 / curvature, 1.0
    w = ahead = np.zeros(size + 1)
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-scores(ahead))) - labels)
        new = ahead - step * slope(ahead, error)
        new[:size] = np.sign(new[:size]) * np.maximum(np.abs(new[:size]) - step * sparsity, 0)
        momentum, last = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2, momentum
        ahead, w = new + (last - 1) / momentum * (new - w), new
    used = np.flatnonzero(w[:size])
    return terms[used], w[used], float(w[size])


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED
          ) -> tuple[dict[int, float], float]:
    """(weight by feature, bias) learnt from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``most_labelled`` labelled rows are used, chosen by a hash of doc_id; rows without a
    label are skipped. The fit runs in one task on that bounded sample.
    """
    chosen = (labels.where("toxic is not null")
              .select("doc_id", F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))

    def reduce(batches):
        for batch in batches:
            sets = [features_of(text) for text in values(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.list_(pa.int64())), batch.column(1)], ["terms", "toxic"])

    def learn(batches):
        texts, marks = [], []
        for batch in batches:
            texts += [np.array(t, np.int64) for t in values(batch.column(0))]
            marks += batch.column(1).to_pylist()
        if not marks:
            return
        terms, weights, bias = fit(texts, np.array(marks, float))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *terms.tolist()], pa.int64()), pa.array([bias, *weights.tolist()])],
            ["term", "weight"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = (sample.select("text", "toxic").mapInArrow(reduce, "terms array<long>, toxic double")
             .repartition(1).mapInArrow(learn, "term long, weight double").collect())
    weights = {r["term"]: r["weight"] for r in model}
    return weights, weights.pop(None, NEVER)


def toxicity_scores(docs: DataFrame, model: tuple[dict[int, float], float]) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, from all its words.

    Other columns stay; an existing ``score`` is replaced. Null and empty texts score as the
    model's bias alone.
    """
    weights, bias = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = [sum(weights.get(f, 0.0) for f in features_of(text)) for text in values(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(bias + np.array(sums, float), -500, 500))))

    return docs.withColumn("score", score("text"))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Marks a fifth of all documents, by their id, that no label is learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
