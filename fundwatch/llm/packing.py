"""Packing of tokenised documents into training windows of equal length.

Documents are cut into pieces; the pieces of a group go to windows by Karmarkar-Karp multiway
differencing. Each piece starts as a partition of its own: one full window and otherwise empty
ones. The two partitions with the largest spread merge again and again, the fullest windows of
one with the emptiest of the other, so that their imbalances cancel. All windows end up nearly
equal. If the fullest one exceeds the capacity, the group gets one window more and starts anew.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwatch.llm.storage import values
from fundwatch.llm.tokens import encoder

WINDOW = 1024
LARGEST_TAIL = 256
GROUP_PIECES = 1536


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Places of ``sizes`` in each of ``windows`` lists whose sums are nearly equal."""
    after = [-1] * len(sizes)  # the next piece of the same window
    heap = []
    for k, size in enumerate(sizes):
        # Only the loaded windows of a partial partition, fullest first: load, first, last piece.
        heap.append((-size, k, [(size, k, k)]))
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free = windows - len(a)  # a's empty windows take the fullest of b
        merged = a + b[:free] if len(b) > free else a + b
        for k, (load, first, last) in enumerate(b[free:]):
            # What is left of b meets a's windows, fullest with emptiest.
            own, head, tail = merged[len(a) - 1 - k]
            after[tail] = first
            merged[len(a) - 1 - k] = (own + load, head, last)
        merged.sort(key=lambda x: -x[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
        order += 1
    out = []
    for _, first, _ in heap[0][2] if heap else []:
        out.append([])
        while first >= 0:
            out[-1].append(first)
            first = after[first]
    return out


def fit_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """``balance`` over the fewest windows, one more as long as the fullest exceeds capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        out = balance(sizes, windows)
        if all(sum(sizes[k] for k in window) <= capacity for window in out):
            return out
        windows += 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW,
                   largest_tail: int = LARGEST_TAIL, group_pieces: int = GROUP_PIECES,
                   special_strings: bool = True, keep_words: bool = True) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) in windows of at most ``window`` tokens.

    A document is its text's ids and ``end_id``; a null text counts as empty. What fills a whole
    window gets one; the rest is cut into pieces of at most ``largest_tail`` tokens, which are
    balanced over shared windows, ``group_pieces`` at a time. Each task packs the documents it
    reads: nothing is shuffled, and a repeated task gives the same windows. Repeated rows are
    packed as often as they occur. Special strings inside a text, such as the end mark's, get their
    own ids unless ``special_strings`` is False; then they are ordinary text. Workers keep the words
    they have encoded for their next task; with ``keep_words`` False they free that memory instead.

    Returns doc_id, start (the document's ids before the piece), length, doc_tokens,
    sequence_id, offset (place in the window) and ids (little-endian u32 bytes).
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches):
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 40
        encode, waiting, rows = encoder(tokenizer, special_strings).encode, [], []

        def place(pieces):
            nonlocal next_id
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids) // 4, total, next_id, offset, ids))
                offset += len(ids) // 4
            next_id += 1

        def settle():
            for members in fit_windows([len(p[2]) // 4 for p in waiting], window):
                place([waiting[k] for k in members])
            waiting.clear()

        def out():
            columns = [pa.array(c, pa.binary() if k == 6 else pa.int64())
                       for k, c in enumerate(zip(*rows))]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                ids = encode(text) + end
                total = len(ids) // 4
                whole = total - total % window
                for at in range(0, whole, window):
                    place([(doc_id, at, ids[4 * at: 4 * (at + window)], total)])
                for at in range(whole, total, largest_tail):
                    waiting.append((doc_id, at, ids[4 * at: 4 * (at + largest_tail)], total))
                if len(waiting) >= group_pieces:
                    settle()
                if len(rows) >= 4096:
                    yield out()
        if waiting:
            settle()
        if rows:
            yield out()
        if not keep_words:
            encoder.cache_clear()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
