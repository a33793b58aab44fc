"""Near-duplicate documents by one-permutation MinHash.

One hash of each word shingle fills all bins of a sketch: the high bits choose the bin, the least
value in a bin is its entry, and an empty bin copies a full one that a second hash names (optimal
densification). Bands of bins put similar documents into common buckets. Every document of a
bucket is paired with the bucket's first document only, so the candidate pairs form stars and
their number stays linear. Each star is then settled exactly on full shingle sets: its leaves are
compared with the centre, and those that aren't near it with each other, in blocks. So a link is
lost only if two documents share no bucket, which at a similarity of 0.8 happens three times in a
million. Documents with equal shingle sets count as one throughout.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwatch.llm.storage import stored, values

WORDS = 5
SIMILAR = 80  # percent of the union that the intersection must reach
BANDS, BAND_BINS = 24, 4
BINS = BANDS * BAND_BINS
# What one task compares at once: so many documents, or fewer if they are long.
BLOCK, BLOCK_SHINGLES = 512, 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
# Only A to Z change; other letters keep their case.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit names of the runs of ``words`` words in a text.

    A text with fewer words has its whole sequence as its one shingle; one without words, none.
    """
    split = (text or "").encode().translate(LOWER).split()
    if not split:
        return np.empty(0, np.uint64)
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    size = min(words, len(split))
    out = names[: len(names) - size + 1].copy()
    for k in range(1, size):
        out = out * MIX + names[k: len(names) - size + 1 + k]
    out ^= out >> np.uint64(29)
    return np.unique(out * MIX + np.uint64(size))


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each attempt and bin, the bin to copy from."""
    return np.random.default_rng(17).integers(0, BINS, (512, BINS))


def buckets(names: np.ndarray) -> np.ndarray:
    """One bucket for each band of the sketch of a shingle set."""
    bins = ((names >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    ranks = (names ^ (names >> np.uint64(31))) * MIX
    sketch = np.full(BINS, np.iinfo(np.uint64).max)
    np.minimum.at(sketch, bins.astype(np.int64), ranks)
    full = np.zeros(BINS, bool)
    full[bins.astype(np.int64)] = True
    empty = np.flatnonzero(~full)
    for lenders in _lenders():
        if not len(empty):
            break
        lends = full[lenders[empty]]
        sketch[empty[lends]] = sketch[lenders[empty[lends]]]
        empty = empty[~lends]
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_BINS):
        out = (out ^ (out >> np.uint64(32))) * MIX + sketch.reshape(BANDS, BAND_BINS)[:, k]
    return out.view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, content, buckets); content names the shingle set."""

    def sketch(batches):
        for batch in batches:
            ids, sizes, contents, bands = batch.column(0).to_pylist(), [], [], []
            for doc_id, text in zip(ids, values(batch.column(1))):
                names = shingles(text, words)
                sizes.append(len(names))
                # Without words a document is like no other.
                contents.append(hashlib.blake2b(names.tobytes() or f"empty {doc_id}".encode(),
                                                digest_size=16).digest())
                bands.append(buckets(names).tolist() if len(names) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, content binary, buckets array<long>")


def links_among(ids: list[int], sets: list[np.ndarray], asking: np.ndarray, percent: int
                ) -> list[tuple[int, int]]:
    """Links between similar sets, at least one of the two ``asking``; enough to connect them.

    A link between documents that earlier links already connect is left out.
    """
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    group, links, own = np.arange(len(ids)), [], np.zeros(flat.max() + 1, np.int32)
    for k in np.flatnonzero(asking):
        mine = flat[ends[k] - sizes[k]: ends[k]]
        own[mine] = 1
        common = np.add.reduceat(own[flat], ends - sizes)
        own[mine] = 0
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[k] - common))
        for other in near:
            if group[other] != group[k]:
                links.append((ids[k], ids[other]))
                group[group == group[other]] = group[k]
    return links


def _settle(percent: int, words: int):
    """Links of one block of a star: rows (doc_id, text, role), role 0 being the centre.

    Roles 2 ask the rest. Where there is none, the documents that aren't near the centre ask;
    each of these is also returned as a link with itself, so that other blocks can hear them.
    """

    def links(table: pa.Table) -> pa.Table:
        ids, role = table["doc_id"].to_pylist(), table["role"].to_numpy()
        sets = [shingles(text, words) for text in values(table["text"].combine_chunks())]
        if (role == 2).any():
            found = links_among(ids, sets, role == 2, percent)
        else:
            found = links_among(ids, sets, role == 0, percent)
            near = {b for _, b in found}
            far = np.array([r == 1 and i not in near for i, r in zip(ids, role)])
            found += links_among(ids, sets, far, percent) if far.any() else []
            found += [(i, i) for i, f in zip(ids, far) if f]
        hub = table["hub"][0].as_py()
        return pa.table({"hub": pa.array([hub] * len(found), pa.int64()),
                         "a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return links


def _blocks() -> Column:
    """How many blocks a group of documents needs, by their number and by their shingles."""
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def similar_links(docs: DataFrame, bands: DataFrame, percent: int, words: int) -> DataFrame:
    """(a, b) pairs that connect all similar documents of ``bands`` (doc_id, n_shingles, buckets)."""
    placed = bands.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    centres = stored(placed.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias(
        "n")).where("n > 1").select("bucket", "hub"), "bucket-centres")
    stars = stored(placed.join(centres, "bucket").where("doc_id != hub").select(
        "hub", "doc_id", "n_shingles").distinct(), "stars")
    involved = stars.select("doc_id").union(stars.select("hub")).distinct()
    # Candidates grow with the corpus, so they are never copied to all tasks.
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(
        involved.hint("merge"), "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    sizes = stored(stars.groupBy("hub").agg(_blocks().alias("blocks")), "star-sizes")
    leaves = stars.join(sizes, "hub").select(
        "hub", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), "doc_id", "blocks")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    rows = leaves.select("hub", "block", "doc_id", F.lit(1).alias("role")).union(
        sizes.select("hub", every_block, F.col("hub").alias("doc_id"), F.lit(0).alias("role")))
    settle, schema = _settle(percent, words), "hub long, a long, b long"
    near = stored(rows.join(texts, "doc_id").groupBy("hub", "block").applyInArrow(settle, schema),
                  "star-links")
    # In stars of several blocks, documents far from the centre also ask the other blocks.
    far = near.where("a = b").select("hub", F.col("a").alias("doc_id"))
    large = sizes.where("blocks > 1")
    askers = stored(far.join(large, "hub").join(stars, ["hub", "doc_id"]).select(
        "hub", "doc_id", "n_shingles", "blocks", F.xxhash64("doc_id").alias("dealt")), "far-documents")
    asker_blocks = askers.groupBy("hub").agg(_blocks().alias("parts"))
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    asked = leaves.where("blocks > 1").join(asker_blocks, "hub").select(
        "hub", "block", parts, "doc_id", F.lit(1).alias("role"))
    asking = askers.join(asker_blocks, "hub").select(
        "hub", every_block, F.pmod("dealt", "parts").cast("int").alias("part"), "doc_id",
        F.lit(2).alias("role"))
    others = asked.join(asking.select("hub", "block", "part", "doc_id"),
                        ["hub", "block", "part", "doc_id"], "left_anti").unionByName(asking)
    across = others.join(texts, "doc_id").groupBy("hub", "block", "part").applyInArrow(
        settle, schema)
    return near.where("a != b").union(across).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of all linked documents: the least doc_id that links lead to.

    Each round hands every document its neighbours' least label and then that label's own label,
    until nothing changes.
    """
    both = stored(links.union(links.select("b", "a")).toDF("doc_id", "other").distinct(), "links")
    labels = stored(both.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("label")),
                    "labels")
    while True:
        offered = both.join(labels.toDF("other", "label"), "other").groupBy("doc_id").agg(
            F.min("label").alias("offered"))
        lower = labels.join(offered, "doc_id").select(
            "doc_id", F.least("label", "offered").alias("label"), F.col("label").alias("was"))
        jumped = stored(lower.join(labels.toDF("label", "next"), "label").select(
            "doc_id", F.least("label", "next").alias("label"), "was"), "labels")
        labels = jumped.select("doc_id", "label")
        if jumped.where("label != was").isEmpty():
            return labels.withColumnRenamed("label", "component_id")


def near_duplicates(docs: DataFrame, percent: int = SIMILAR, words: int = WORDS) -> DataFrame:
    """The group of near duplicates of every row of ``docs`` (doc_id, text).

    Two documents are linked if the distinct ``words``-word shingles they share make up at least
    ``percent`` of those that either has; letters A to Z compare without case. Returns doc_id,
    n_shingles, component_id (the least doc_id that links lead to) and kept (whether that is the
    document itself). Null and empty texts are linked with nothing. A doc_id must name one text;
    repeated rows share their result.
    """
    sketches = stored(_sketches(docs, words), "sketches")
    # Equal shingle sets have equal buckets, so any of them will do.
    firsts = stored(sketches.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("buckets").alias("buckets")), "first-copies")
    links = similar_links(docs, firsts.select(F.col("first_id").alias("doc_id"), "n_shingles",
                                              "buckets"), percent, words)
    groups = connected(links).withColumnRenamed("doc_id", "first_id")
    named = stored(firsts.select("content", "first_id").join(groups, "first_id", "left").select(
        "content", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return sketches.join(named, "content").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id"))
        .alias("kept"))
