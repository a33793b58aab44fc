"""Periodic runs: stretches of words that repeat one phrase over and over, found and collapsed.

A run of period q has equal words q places apart. One that repeats its phrase at least four times
covers three neighbouring multiples of q at which the text equals itself q words on. So for every
period only a grid of places is compared, and the grids of all periods together hold n log n places.
Where a grid shows a repetition, two longest common extensions, one to the right and one to the left,
give the run's ends. They come from an index over a difference cover: a sample of places such that
any two places reach sampled ones within a few steps together. Only the sampled suffixes are sorted.
An extension compares those few words, then takes the least common prefix between the two sampled
suffixes in sorted order from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.llm.storage import values

LEAST_LENGTH = 6
REPEATS = 4
COVER = (13, (0, 1, 3, 9))  # every difference modulo 13 occurs between two of the four residues
BATCH_WORDS = 200_000
RUNS = "array<struct<start:long,length:long,period:long>>"


class Extensions:
    """How far a text equals itself from any two places on; words are numbers below 2**31."""

    def __init__(self, words: np.ndarray):
        step, residues = COVER
        n, self.words = len(words), np.append(words, -1)
        inside = np.isin(np.arange(step), residues)
        # For two places, by their residues: the steps after which both are sampled.
        both = inside[(np.arange(step)[:, None, None] + np.arange(step)) % step]
        self.steps = (both & both.transpose(1, 0, 2)).argmax(2)
        places = np.flatnonzero(inside[np.arange(n) % step])
        self.at = np.full(n + 2 * step, len(places))  # the sampled suffix at a place, if any
        self.at[places] = np.arange(len(places))
        # Sort by the first step words, then by twice as many, and so on; a shorter suffix is less.
        padded, rank = np.append(words, np.full(step, -1)), np.zeros(len(places), np.int64)
        for k in range(step):
            rank = self._ranks(rank * (1 << 31) + padded[places + k] + 1)
        levels, length = [rank], step
        while len(places) and rank.max() < len(places) - 1:
            later = np.append(rank + 1, 0)[self.at[np.minimum(places + length, n)]]
            rank, length = self._ranks(rank * (len(places) + 1) + later), 2 * length
            levels.append(rank)
        self.rank, order = rank, np.argsort(rank)
        # Common prefixes of neighbours in sorted order: the doublings on which they agree, and the
        # words that follow.
        a, b = places[order[:-1]], places[order[1:]]
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            known = np.append(levels[k], -1)
            x, y = self.at[np.minimum(a + common, n)], self.at[np.minimum(b + common, n)]
            whole = np.maximum(a, b) + common + (step << k) <= n
            common += np.where((known[x] == known[y]) & whole, step << k, 0)
        common += self._compare(a + common, b + common, np.full(len(a), step))
        self.least = [common]  # over 1, 2, 4, ... neighbours
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _ranks(keys: np.ndarray) -> np.ndarray:
        return np.unique(keys, return_inverse=True)[1]

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, ``most`` at most."""
        n, equal, going = len(self.words) - 1, np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(int(most.max(initial=0))):
            going &= (k < most) & (np.maximum(a, b) + k < n)
            going &= self.words[np.minimum(a + k, n)] == self.words[np.minimum(b + k, n)]
            if not going.any():
                break
            equal += going
        return equal

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the longest common extensions from places ``a`` and ``b``, a < b."""
        steps = self.steps[a % COVER[0], b % COVER[0]]
        out = self._compare(a, b, steps)
        more = np.flatnonzero((out == steps) & (b + steps < len(self.words) - 1))
        x, y = (self.rank[self.at[place[more] + steps[more]]] for place in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1  # the greatest power of two within the distance
        for k in np.unique(level):
            of = level == k
            out[more[of]] += np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
        return out


def _grid(words: np.ndarray, period: int) -> np.ndarray:
    """Multiples of ``period`` from which three in a row show a word equal to that a period on.

    The words between them must be equal as well; a look at the first one rules out most accidents.
    """
    here = words[::period]
    equal = here[:-1] == here[1:]
    hits = np.flatnonzero(equal[:-2] & equal[1:-1] & equal[2:]) * period
    return hits[words[hits + 1] == words[hits + 1 + period]] if len(hits) else hits


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Runs as (start, length, period) rows, by start and period.

    A run has at least ``LEAST_LENGTH`` words and ``REPEATS`` times its smallest period, and no
    neighbouring word continues it. ``longest`` bounds the length of a run where it is known.
    """
    n, found = len(words), []
    reach = np.zeros(n + 1, np.int64)  # the farthest end of the runs that start up to a place
    right = left = None
    for period in range(1, min(n, longest or n) // REPEATS + 1):
        hits = _grid(words, period)
        # What lies inside a run of a smaller period belongs to that run.
        hits = hits[reach[hits] < hits + 2 * period]
        while len(hits):
            if right is None:
                right, left = Extensions(words), Extensions(words[::-1].copy())
            # One place for each series of neighbours on the grid tells a whole run.
            leads = np.append(True, np.diff(hits) != period)
            first = hits[leads]
            end = first + period + right.common(first, first + period)
            start = first - left.common(n - first - period, n - first)
            whole = (end - start >= max(LEAST_LENGTH, REPEATS * period)) & (reach[start] < end)
            runs = np.unique(np.stack([start, end - start], 1)[whole], axis=0)
            found.append(np.column_stack([runs, np.full(len(runs), period)]))
            np.maximum.at(reach, runs[:, 0], runs.sum(1))
            hits = hits[hits + period > end[np.cumsum(leads) - 1]]
        if found and len(found[-1]) and found[-1][0, 2] == period:
            reach = np.maximum.accumulate(reach)
    out = np.concatenate([np.empty((0, 3), np.int64), *found])
    out = np.unique(out, axis=0)
    return out[np.lexsort([out[:, 2], out[:, 0]])]


def _runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Runs of each text, given as words. All texts are searched as one, with marks between them."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    parts = []
    for words in texts:
        new = set(words).difference(numbers)
        numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))

    def joined(chosen: list[int]) -> np.ndarray:
        marks = np.arange(len(chosen)) + len(numbers)
        return np.concatenate([x for k, mark in zip(chosen, marks) for x in (parts[k], [mark])])

    out = [np.empty((0, 3), np.int64)] * len(texts)
    if not len(texts):
        return out
    # Few texts repeat anything on a grid: find them first, and index only those.
    every, ends = joined(list(range(len(texts)))), np.cumsum(sizes + 1)
    suspects: set[int] = set()
    for period in range(1, int(sizes.max()) // REPEATS + 1):
        suspects.update(np.searchsorted(ends, _grid(every, period), "right").tolist())
    chosen = sorted(suspects)
    if chosen:
        runs = find_runs(joined(chosen), int(sizes[chosen].max()))
        ends = np.cumsum(sizes[chosen] + 1)
        owner = np.searchsorted(ends, runs[:, 0], "right")
        runs[:, 0] -= np.append(0, ends)[owner]
        for k, text in enumerate(chosen):
            out[text] = runs[owner == k]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """Words that no run holds after its first period, parted by spaces."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)])


def collapse_runs(docs: DataFrame, batch_words: int = BATCH_WORDS) -> DataFrame:
    """doc_id, runs and collapsed text of every row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period) in words from 0, by start and period; words are parted by
    ASCII white space. The collapsed text holds each run's phrase once, its words parted by single
    spaces. Null, empty and blank texts have no runs and an empty collapsed text. Texts are searched
    about ``batch_words`` words at a time, a longer text by itself.
    """
    def search(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, waiting, size = batch.column(0), [], 0
            done = 0
            for k, text in enumerate(values(batch.column(1))):
                waiting.append((text or "").encode().split())
                size += len(waiting[-1])
                if size < batch_words and k + 1 < len(doc_ids):
                    continue
                runs = _runs_of_texts(waiting)
                rows = [[dict(zip(("start", "length", "period"), run)) for run in r.tolist()]
                        for r in runs]
                texts = [_collapsed(words, r).decode() for words, r in zip(waiting, runs)]
                ids = doc_ids.slice(done, len(waiting))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(rows, RUN_TYPE), pa.array(texts, "string")],
                    ["doc_id", "runs", "collapsed"])
                done, waiting, size = done + len(waiting), [], 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, runs {RUNS}, collapsed string")


RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest, and digests of all runs and of the rest."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    some = F.size("runs") > 0
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(some, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
