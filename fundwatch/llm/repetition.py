"""Quality rules on how much of a document repeats itself.

Words are runs of characters other than the space and the control characters 9 to 13. A rolling
hash over word hashes names every n-gram; the characters of words inside n-grams that occur at
least twice, and the characters of lines seen before, are set against all word characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundwatch.llm.storage import values

# Largest share of word characters inside repeated n-grams, by n, of a document that is kept.
MOST_REPEATED = {5: 0.15, 7: 0.13, 10: 0.10}
MOST_IN_LINES = 0.20
FEWEST_WORDS = 50
SYMBOLS = b"#*$%&|<>"
RATIO = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(hashes: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each n-gram length, a mask of the words inside n-grams that occur twice or more."""
    out, rolling = {}, hashes
    for n in range(1, max(lengths) + 1):
        if n > len(hashes):
            rolling = hashes[:0]
        elif n > 1:
            rolling = rolling[:-1] * RATIO + hashes[n - 1:]
        if n in lengths:
            ordered = np.sort(rolling)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            inside = np.zeros(len(hashes), bool)
            if len(twice):
                near = np.minimum(np.searchsorted(twice, rolling), len(twice) - 1)
                starts = np.flatnonzero(twice[near] == rolling)
                edges = np.zeros(len(hashes) + 1, np.int64)
                edges[starts] += 1
                edges[starts + n] -= 1
                inside = np.cumsum(edges[:-1]) > 0
            out[n] = inside
    return out


def measure(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, dup_line_chars and the
    characters inside repeated n-grams for each length of ``MOST_REPEATED``."""
    data = (text or "").encode()
    words = data.split()  # bytes split at exactly the space and the characters 9 to 13
    if not words:
        return 0, 0, sum(map(data.count, SYMBOLS)), 0, 0, 0, *[0] * len(MOST_REPEATED)
    chars = np.fromiter(map(len, words if data.isascii() else map(bytes.decode, words)), np.int64,
                        len(words))
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    inside = repeated_words(hashes, (3, *MOST_REPEATED))
    seen, again, again_chars = set(), 0, 0
    for line in data.split(b"\n"):
        if line in seen:
            again += 1
            again_chars += sum(len(w.decode()) for w in line.split())
        elif line.strip():
            seen.add(line)
    return (len(words), int(chars.sum()), sum(map(data.count, SYMBOLS)), again,
            int(inside[3].sum()), again_chars, *(int(chars[inside[n]].sum()) for n in MOST_REPEATED))


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Repetition measures and verdict of every row of ``docs`` (doc_id, text).

    ``base_failed``: under 50 words, or over half the words in repeated 3-word windows. ``kept``:
    not that, and neither repeated lines nor repeated n-grams of any length hold more than their
    share of the characters. Null and empty texts have no words and fail. Repeated rows are
    measured one by one.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "dup_line_chars", *[f"repeat_chars_{n}" for n in MOST_REPEATED]]
    names = ["doc_id", *counts[:5], "base_failed", "kept", *counts[5:]]

    def rules(batches):
        for batch in batches:
            rows = [measure(text) for text in values(batch.column(1))]
            m = np.array(rows, np.int64).reshape(len(rows), len(counts)).T
            failed = (m[0] < FEWEST_WORDS) | (100 * m[4] > 50 * m[0])
            kept = ~failed & (m[5] <= MOST_IN_LINES * m[1])
            for k, most in enumerate(MOST_REPEATED.values()):
                kept &= m[6 + k] <= most * m[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, [*m[:5], failed, kept, *m[5:]])], names)

    kinds = ["boolean" if n in ("base_failed", "kept") else "long" for n in names]
    kinds[0] = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rules, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
