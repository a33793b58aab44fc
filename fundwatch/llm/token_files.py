"""Token ids in binary files that give any id by its place, without decoding a block.

The ids of a segment are kept as directly addressable codes. An id is cut into chunks of
``CHUNK_BITS`` bits, lowest first. Level 0 holds the first chunk of every id; a bitmap marks the
ids that go on, and level 1 holds the next chunk of just those, and so on. The place of an id in
the next level is the number of marks before it, which a rank directory (marks before every
512th bit) and one short bit count give in constant time.

A segment file, all numbers little-endian:

==============================  ===============================================================
``DAC1``                        4 bytes
shard, segment                  2 x u32: the file's place in document order
ids, documents, levels          u64, u32, u32
size of each level              levels x u64
document ids                    documents x i64
first id of each document       documents x u64, counted from the segment's start
for each level                  chunks (u8), then, but for the last level, the bitmap padded to
                                64 bytes, then its rank directory (u64 for every 512 bits)
==============================  ===============================================================

Documents lie in ascending order over shards and segments, whole documents in each segment.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundwatch.llm.storage import stored, values
from fundwatch.llm.tokens import encoder

CHUNK_BITS = 8
RANK_BITS = 512
HEAD = struct.Struct("<4sIIQII")
SEGMENT_IDS = 2_000_000


def pack_segment(shard: int, segment: int, doc_ids: list[int], docs: list[bytes]) -> bytes:
    """Bytes of a segment file from documents' ids, each given as u32 bytes."""
    ids = np.frombuffer(b"".join(docs), "<u4")
    starts = np.cumsum([0, *[len(d) // 4 for d in docs]][:-1] or [0], dtype="<u8")[: len(docs)]
    levels, body, rest = [], [], ids
    while len(rest) or not levels:
        levels.append(len(rest))
        body.append((rest & 255).astype("u1").tobytes())
        more = (rest >> CHUNK_BITS) > 0
        rest = rest[more] >> CHUNK_BITS
        if not len(rest):
            break
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        marks = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(1, dtype="<u8")
        body += [bits.tobytes(), (np.cumsum(marks, dtype="<u8") - marks).tobytes()]
    head = HEAD.pack(b"DAC1", shard, segment, len(ids), len(docs), len(levels))
    return b"".join([head, np.array(levels, "<u8").tobytes(), np.array(doc_ids, "<i8").tobytes(),
                     starts.tobytes(), *body])


class Segment:
    """Reader of one segment, over bytes or a memory-mapped file."""

    def __init__(self, data):
        magic, self.shard, self.segment, self.n_ids, n_docs, n_levels = HEAD.unpack_from(data)
        if magic != b"DAC1":
            raise ValueError("not a token segment")
        self.at, self.data = HEAD.size, data
        sizes = self._take("<u8", n_levels).tolist()
        self.doc_ids, self.starts = self._take("<i8", n_docs), self._take("<u8", n_docs)
        self.levels = []  # chunks, bitmap, rank directory
        for k, size in enumerate(sizes):
            chunks, blocks = self._take("u1", size), -(-size // RANK_BITS)
            last = k == n_levels - 1
            self.levels.append((chunks, None, None) if last else (
                chunks, self._take("u1", blocks * RANK_BITS // 8), self._take("<u8", blocks)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self.data, kind, n, self.at)
        self.at += out.nbytes
        return out

    def __len__(self) -> int:
        return self.n_ids

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``; reads a few bytes of each level it reaches."""
        if not 0 <= i < self.n_ids:
            raise IndexError(i)
        out = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            out |= int(chunks[i]) << (CHUNK_BITS * k)
            if bits is None or not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            whole = bits[block * RANK_BITS // 8: i >> 3]
            partial = int(bits[i >> 3]) & ((1 << (i & 7)) - 1)
            i = int(ranks[block]) + int(np.bitwise_count(whole).sum()) + partial.bit_count()
        return out

    def all_ids(self) -> np.ndarray:
        """Every id in order, level by level."""
        out, where = np.zeros(self.n_ids, "<u4"), slice(None)
        for k, (chunks, bits, _) in enumerate(self.levels):
            out[where] |= chunks.astype("<u4") << np.uint32(CHUNK_BITS * k)
            if bits is not None:
                more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
                where = np.flatnonzero(more) if k == 0 else where[more]
        return out

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, first place, ids) of every document."""
        ids, ends = self.all_ids(), [*self.starts[1:].tolist(), self.n_ids]
        for doc_id, start, end in zip(self.doc_ids.tolist(), self.starts.tolist(), ends):
            yield doc_id, start, ids[start:end]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``docs`` (doc_id, text) into segment files below ``folder``, in doc_id order.

    ``end_id`` follows each document; a null text counts as empty, a null doc_id fails. A file
    holds about ``segment_ids`` ids, more only where one document does. Repeated doc_ids stay
    as separate documents. Files go out through Spark's own writer, so any store that Spark
    writes will do and a retried task leaves no partial file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches):
        from pyspark import TaskContext

        shard, n, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer).encode
        doc_ids, parts, size = [], [], 0

        def row():
            data = pack_segment(shard, n, doc_ids, parts)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                doc_ids.append(doc_id)
                parts.append(encode(text) + end)
                size += len(parts[-1]) // 4
                if size >= segment_ids:
                    yield row()
                    doc_ids, parts, size, n = [], [], 0, n + 1
        if parts:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    # The text writer puts a string's bytes out as they are; one row makes one file.
    (ordered.sortWithinPartitions("doc_id", "text").mapInArrow(segments, "value binary")
     .select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``write_token_files``: doc_id, start, n_tokens, ids_crc32, ids.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian u32 bytes.
    """
    return _with_starts(spark, folder, keep_ids=True)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """``read_token_files`` without the ids themselves."""
    return _with_starts(spark, folder, keep_ids=False)


def _with_starts(spark: SparkSession, folder: str, keep_ids: bool) -> DataFrame:
    schema = "shard long, segment long, place long, doc_id long, n_tokens long, ids_crc32 long"
    schema += ", ids binary" * keep_ids

    def documents(batches):
        for batch in batches:
            for content in values(batch.column(0), 1):
                seg = Segment(content)
                rows = [(seg.shard, seg.segment, place, doc_id, len(ids), zlib.crc32(ids),
                         *[ids.tobytes()] * keep_ids) for doc_id, place, ids in seg.documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k == 6 else pa.int64())
                     for k, c in enumerate(zip(*rows))],
                    ["shard", "segment", "place", "doc_id", "n_tokens", "ids_crc32",
                     "ids"][: 6 + keep_ids])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    docs = stored(files.select("content").mapInArrow(documents, schema), "token-index")
    # What earlier segments of the same shard hold, and what earlier shards hold.
    sizes = docs.groupBy("shard", "segment").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n")
    sizes = sizes.select("shard", "segment", earlier.alias("inside"))
    bases, before = [], 0
    for shard, n in sorted(docs.groupBy("shard").agg(F.sum("n_tokens")).collect()):
        bases.append((shard, before))
        before += n
    base = spark.createDataFrame(bases, "shard long, base long")
    return docs.join(sizes, ["shard", "segment"]).join(base, "shard").select(
        "doc_id", (F.col("base") + F.col("inside") + F.col("place")).alias("start"), "n_tokens",
        "ids_crc32", *["ids"] * keep_ids)
