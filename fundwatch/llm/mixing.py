"""Mixing a corpus to target weights of domains that documents belong to only in part.

A naive Bayes classifier, learnt from labelled rows, gives each document a probability for every
domain. Each document then gets a rate, how often it should occur, so that the expected tokens of
each domain, summed over rate * tokens * probability, match the targets. Rates come from projected
gradient steps on the squared misses: every step sums the domains' tokens over the whole corpus on
the executors, moves all rates along the scaled gradient, and cuts them off at the lowest rate.
As a rate depends only on a document's probabilities and on the steps so far, none is stored.
"""

from __future__ import annotations

import warnings
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.llm.storage import values
from fundwatch.llm.tokens import encoder

BUCKETS = 1 << 15
MOST_LABELLED = 20_000


@dataclass(frozen=True)
class Domains:
    """Log probability of each word bucket in each domain, one column for a domain."""

    names: tuple[str, ...]
    logs: np.ndarray

    def posterior(self, text: str | None) -> tuple[int, np.ndarray]:
        """(words, probability of each domain); a text without words is split evenly.

        The evidence of n words counts as that of sqrt(n), since neighbouring words depend on
        each other; so mixed texts keep a share in each of their domains.
        """
        words = (text or "").lower().encode().split()
        if not words:
            return 0, np.full(len(self.names), 1 / len(self.names))
        at = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
        score = self.logs.take(at, 0).sum(0) / np.sqrt(len(words))
        likely = np.exp(score - score.max())
        return len(words), likely / likely.sum()


def learn_domains(docs: DataFrame, labelled: DataFrame, names: tuple[str, ...],
                  most_labelled: int = MOST_LABELLED) -> Domains:
    """Classifier from ``docs`` (doc_id, text) and ``labelled`` (doc_id, domain).

    Uses at most ``most_labelled`` labelled rows, chosen by a hash of doc_id; labels outside
    ``names`` and null labels are skipped. Word counts are summed on the executors; what comes
    back is bounded by domains and buckets.
    """
    chosen = (labelled.where(F.col("domain").isin(*names)).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))

    def count(batches):
        sums = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            for text, domain in zip(values(batch.column(0)), batch.column(1).to_pylist()):
                words = (text or "").lower().encode().split()
                at = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
                sums[names.index(domain)] += np.bincount(at, minlength=BUCKETS)
        domain, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(domain), pa.array(bucket),
                                          pa.array(sums[domain, bucket])], ["d", "b", "n"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts = (sample.select("text", "domain").mapInArrow(count, "d long, b long, n long")
              .groupBy("d", "b").agg(F.sum("n").alias("n")).toArrow())
    sums = np.full((BUCKETS, len(names)), 0.1)
    sums[counts["b"].to_numpy(), counts["d"].to_numpy()] += counts["n"].to_numpy()
    return Domains(names, np.log(sums / sums.sum(0)))


@dataclass(frozen=True)
class Rates:
    """Rates as the trail of gradient steps that leads to them, one row for a step."""

    domains: Domains
    lowest: float
    steps: np.ndarray

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), max(1.0, self.lowest))
        for step in self.steps:
            rates = np.maximum(self.lowest, rates + posteriors @ step)
        return rates


def with_domains(docs: DataFrame, domains: Domains, tokenizer: str | None = None) -> DataFrame:
    """``docs`` (text, ...) with n_tokens and posterior, the text's probability for each domain.

    Tokens are those of the file ``tokenizer``, or words parted by white space if it is None. Other
    columns stay, those of the same names go. Reading a text costs far more than all that follows, so
    store the result, without what isn't needed, before fitting rates to it.
    """
    @F.arrow_udf("n_tokens long, posterior array<double>")
    def read(texts: pa.Array) -> pa.Array:
        count = encoder(tokenizer, special_strings=False, count_only=True).encode if tokenizer else None
        counts, shares = [], []
        for text in values(texts):
            n, p = domains.posterior(text)
            counts.append(count(text) if count else n)
            shares.append(p.tolist())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()),
                                           pa.array(shares, pa.list_(pa.float64()))],
                                          ["n_tokens", "posterior"])

    once = read.asNondeterministic()  # or each use of a field would read the text again
    return (docs.drop("n_tokens", "posterior").withColumn("mix", once("text"))
            .select("*", "mix.*").drop("mix"))


def fit_rates(known: DataFrame, domains: Domains, targets: dict[str, float], lowest: float = 0.0,
              total: float | None = None, most_steps: int = 30, close: float = 1e-3) -> Rates:
    """Rates of at least ``lowest`` under which the domains' expected tokens match ``targets``.

    ``known`` is the stored result of ``with_domains``; ``targets`` are weights by domain. ``total``,
    in tokens, defaults to the corpus's own total, or, with ``lowest`` of 1 or more, to the least
    total at which no domain has to shrink. Stops once every domain is within ``close`` of the total
    from its target; warns if ``most_steps`` don't get there, as when no text belongs to a domain.
    """
    size = len(domains.names)

    def expected(rates: Rates) -> tuple[np.ndarray, np.ndarray]:
        """Each domain's tokens at these rates, and how they answer to a common change of rates."""

        def sums(batches):
            encoder.cache_clear()  # all tokens are counted; later steps share the worker's memory
            total = np.zeros((size, size + 1))
            for batch in batches:
                n = batch.column(0).to_numpy()
                p = batch.column(1).flatten().to_numpy().reshape(-1, size)
                rate = rates.of(p)
                free = n * (rate > rates.lowest)
                total[:, 0] += (rate * n) @ p
                total[:, 1:] += (p * free[:, None]).T @ p
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)),
                                              pa.array(total.ravel())], ["k", "v"])

        parts = (known.select("n_tokens", "posterior").mapInArrow(sums, "k long, v double")
                 .groupBy("k").agg(F.sum("v")).collect())
        total = np.zeros(size * (size + 1))
        for k, v in parts:
            total[k] = v
        total = total.reshape(size, size + 1)
        return total[:, 0], total[:, 1:]

    weights = np.array([targets.get(name, 0.0) for name in domains.names], float)
    weights /= weights.sum()
    rates = Rates(domains, lowest, np.empty((0, size)))
    tokens, answer = expected(rates)
    if not tokens.sum():
        return rates
    if total is None:
        total = tokens.sum()
        if lowest >= 1:
            total = max(n / t for n, t in zip(tokens, weights) if t > 0)
    for _ in range(most_steps):
        miss = weights * total - tokens
        if np.abs(miss).max() <= close * total:
            return rates
        scale = answer + np.eye(size) * 0.02 * total / size
        rates = Rates(domains, lowest, np.vstack([rates.steps, np.linalg.solve(scale, miss)]))
        tokens, answer = expected(rates)
    reached = dict(zip(domains.names, np.round(tokens / total, 4).tolist()))
    if np.abs(weights * total - tokens).max() > close * total:
        warnings.warn(f"after {most_steps} steps the domains' shares are {reached}", stacklevel=2)
    return rates


def with_rates(known: DataFrame, rates: Rates) -> DataFrame:
    """The rows of ``with_domains`` with rate, copies and posterior by domain name.

    ``copies`` rounds the rate up or down by a hash of doc_id, so that sums stay as expected.
    """
    names, size = rates.domains.names, len(rates.domains.names)

    @F.arrow_udf("double")
    def rate(posteriors: pa.Array) -> pa.Array:
        return pa.array(rates.of(posteriors.flatten().to_numpy().reshape(-1, size)))

    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return (known.withColumn("rate", rate("posterior"))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
            .withColumn("posterior", F.map_from_arrays(F.array(*map(F.lit, names)), "posterior")))


def mix(known: DataFrame, rates: Rates, columns: list[str]) -> DataFrame:
    """``columns`` of the rows of ``with_domains``, each as often as its rate says."""
    rows = with_rates(known, rates).where("copies > 0")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)
