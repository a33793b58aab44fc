"""Languages of texts by character language models with interpolated Kneser-Ney smoothing.

Each language has a model of the next letter of a word after the three before it. An n-gram's chance
is its discounted count over its context's count, plus what the discount freed times the chance of the
shorter n-gram; a shorter n-gram counts the different letters that it follows, not how often it occurs.
The n-grams of all languages stand in one sorted array for each length, named by hashes that hold
their letters in 16 bits each, with one column of chances for a language. A text gets the language with
the lowest cross-entropy for a letter. Where that is higher than nearly all labelled texts of the
language show, the text is marked as rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwatch.llm.storage import values

ORDER = 4
WORD = re.compile(r"[^\W\d_]+")
MOST_LABELLED = 4000  # labelled texts to learn from, about, for each language
MOST_LANGUAGES = 200
ACCEPTED = 0.995  # share of a language's own texts that the rejection lets pass
UNKNOWN = "und"
MOST_KEPT = 150_000


def _words(text: str | None) -> list[str]:
    """Lower-case words of a text; none if it has no letter."""
    return WORD.findall(text.lower()) if text and any(map(str.isalpha, text)) else []


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each letter and the three before it, number of its word) for all ``words``."""
    marked = "".join([f"\1\1\1{word}\2" for word in words]).encode("utf-16-le", "surrogatepass")
    letters = np.frombuffer(marked, "<u2").astype(np.uint64)
    ends = np.flatnonzero(letters[ORDER - 1:] != 1) + ORDER - 1
    hashes = letters[ends]
    for back in range(1, ORDER):
        hashes = hashes | letters[ends - back] << np.uint64(16 * back)
    return hashes, np.append(0, np.cumsum(letters[ends] == 2))[:-1]


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """(distinct keys, sum of weights, number of rows), and each row's place among them last."""
    keys, place, rows = np.unique(keys, return_inverse=True, return_counts=True)
    return keys, np.bincount(place, weights, len(keys)), rows, place


@dataclass
class Languages:
    """Models of all languages, and the highest cross-entropy that each accepts."""

    names: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]  # by length: hashes, chance for each language
    contexts: list[tuple[np.ndarray, np.ndarray]]  # by length: hashes, weight of shorter n-grams
    limits: np.ndarray

    def __post_init__(self):
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(self.names) + 1))

    def __reduce__(self):
        return Languages, (self.names, self.grams, self.contexts, self.limits)

    def _score(self, words: list[str]) -> np.ndarray:
        """Log chance of each word in each language, and its number of letters and ends last."""
        hashes, owner = _grams(words)
        chance = np.full((len(hashes), len(self.names)), 1 / 65536)
        for k in range(1, ORDER + 1):
            part = hashes & np.uint64((1 << 16 * k) - 1)
            chance *= _look_up(self.contexts[k - 1], part >> np.uint64(16), 1.0)
            chance += _look_up(self.grams[k - 1], part, 0.0)
        logs = np.column_stack([np.log(chance), np.ones(len(hashes))])
        return np.add.reduceat(logs, np.flatnonzero(np.diff(owner, prepend=-1)))

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Cross-entropy of each text for a letter in each language, and its letters last."""
        split = [_words(text) for text in texts]
        if len(self.known) > MOST_KEPT:
            self.known, self.scores = {}, self.scores[:0]
        new = list({word for words in split for word in words}.difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, self._score(new)])
        out = np.zeros((len(texts), len(self.names) + 1))
        for k, words in enumerate(split):
            places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            out[k] = self.scores[places].sum(0)
        out[:, :-1] /= -np.maximum(out[:, -1:], 1)
        return out


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: float) -> np.ndarray:
    hashes, columns = table
    place = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where((hashes[place] == keys)[:, None], columns[place], default)


def fit(names: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> Languages:
    """Models from each language's (hashes, counts) of n-grams of full length."""
    grams, contexts = [], []
    for k in range(ORDER, 0, -1):
        chances, weights, shorter = [], [], []
        for hashes, n in counts:
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, total, kinds, place = _sums(hashes >> np.uint64(16), n)
            chances.append((hashes, (n - discount) / total[place]))
            weights.append((context, discount * kinds / total))
            # Of a shorter n-gram count the letters before it.
            suffix, _, before, _ = _sums(hashes & np.uint64((1 << 16 * (k - 1)) - 1), n)
            shorter.append((suffix, before))
        grams.append(_together(chances, 0.0))
        contexts.append(_together(weights, 1.0))
        counts = shorter
    return Languages(names, grams[::-1], contexts[::-1], np.full(len(names), np.inf))


def _together(columns: list[tuple[np.ndarray, np.ndarray]], default: float
              ) -> tuple[np.ndarray, np.ndarray]:
    """One sorted array of all keys with a column for each language."""
    keys = np.unique(np.concatenate([k for k, _ in columns]))
    out = np.full((len(keys), len(columns)), default)
    for j, (own, column) in enumerate(columns):
        out[np.searchsorted(keys, own), j] = column
    return keys, out


def learn(docs: DataFrame, most_labelled: int = MOST_LABELLED,
          most_languages: int = MOST_LANGUAGES) -> Languages | None:
    """Models from ``docs`` (doc_id, text, lang); null languages are skipped. None without any text.

    The ``most_languages`` languages with most texts are learnt, each from about ``most_labelled`` texts
    chosen by a hash of doc_id: three quarters to learn from, the rest to find the highest cross-entropy
    that passes. Each language's share of texts is part of the filter on the scan, so no text is moved.
    N-grams are counted on the executors; what comes back is bounded by that sample.
    """
    labelled = docs.where("lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    shares = [F.lit(x) for lang, n in sizes.collect() for x in (lang, min(1.0, most_labelled / n))]
    if not shares:
        return None
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.try_element_at(F.create_map(*shares), F.col("lang"))
    sample = labelled.where(lot < share).select("lang", "text", (lot < 0.75 * share).alias("taught"))

    def count(batches):
        for batch in batches:
            texts: dict[str, dict[str, int]] = {}
            for text, lang in zip(values(batch.column(0)), batch.column(1).to_pylist()):
                words = texts.setdefault(lang, {})
                for word in _words(text):
                    words[word] = words.get(word, 0) + 1
            for lang, words in texts.items():
                if words:
                    hashes, owner = _grams([*words])
                    keys, n, _, _ = _sums(hashes, np.fromiter(words.values(), np.int64)[owner])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)),
                         pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    found = (sample.where("taught").select("text", "lang")
             .mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs = np.array(found["lang"].to_pylist(), object)
    names = sorted(set(langs.tolist()))
    if not names:
        return None
    hashes, n = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    model = fit(names, [(hashes[langs == name], n[langs == name]) for name in names])
    own = with_languages(sample.where("NOT taught").select("text", F.col("lang").alias("own")), model)
    limits = own.where("own = lang_pred").groupBy("own").agg(
        F.percentile_approx("entropy", ACCEPTED, 10_000)).collect()
    for name, limit in limits:
        model.limits[names.index(name)] = limit
    return model


def with_languages(docs: DataFrame, model: Languages | None) -> DataFrame:
    """``docs`` with lang_pred, score, entropy and rejected, from all words of each text.

    ``score`` is the language's share among all, each weighted by its chance to produce the text; as
    neighbouring letters depend on each other, n of them count as sqrt(n). Ties go to the first name.
    A null text, or one without any letter, gets ``und``, score 0 and no entropy, and is rejected; so
    do all without a model. Other columns stay, those of the same names go.
    """
    kind = "lang_pred string, score double, entropy double, rejected boolean"

    @F.arrow_udf(kind)
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts) if model else 0, 256):
            found = model.entropies(texts.slice(at, 256).to_pylist())
            entropies, letters = found[:, :-1], found[:, -1]
            best = entropies.argmin(1)
            least = entropies[np.arange(len(best)), best]
            share = 1 / np.exp((least[:, None] - entropies) * np.sqrt(letters)[:, None]).sum(1)
            rejected = least > model.limits[best]
            rows += [(model.names[b], s, e, r) if n else (UNKNOWN, 0.0, None, True) for b, s, e, r, n in
                     zip(best.tolist(), share.tolist(), least.tolist(), rejected.tolist(), letters)]
        columns = [*zip(*rows)] if rows else [[UNKNOWN] * len(texts), [0.0] * len(texts),
                                              [None] * len(texts), [True] * len(texts)]
        types = [pa.string(), pa.float64(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["lang_pred", "score", "entropy", "rejected"])

    once = judge.asNondeterministic()  # or each use of a field would read the text again
    return (docs.drop("lang_pred", "score", "entropy", "rejected").withColumn("judged", once("text"))
            .select("*", "judged.*").drop("judged"))


def held_out() -> Column:
    """Marks a third of all documents, by their id, that no language is learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
