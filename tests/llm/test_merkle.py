"""Manifest proofs against trees built node by node in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fundwatch.llm import merkle

SCHEMA = "doc_id long, lang string, text string, path string, place int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def top_and_siblings(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top of a tree and, for each leaf, its siblings from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place - place % fanout
            siblings[leaf] += nodes[first:place] + nodes[place + 1: first + fanout]
        nodes = [digest(*nodes[k: k + fanout]) for k in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout, sizes", [
    (2, {None: 1, "": 2, "b": 9}), (8, {"de": 64, "en": 65, "É": 7, "fr": 1, None: 9}), (8, {"x": 1}),
    (8, {f"l{k}": 1 for k in range(10)})])
def test_proofs_match_a_plain_tree(spark, fanout, sizes):
    rows, want, groups = [], {}, []
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        leaves = []
        for _ in range(sizes[lang]):
            text = [None, "", "É-Text " * len(rows)][len(rows) % 3]
            rows.append((len(rows), lang, text, "old", 0))
            fields = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in rows[-1][:3])
            leaves.append(digest(*fields))
        subroot, siblings = top_and_siblings(leaves, fanout)
        groups.append((subroot, leaves, siblings))
    root, above = top_and_siblings([g[0] for g in groups], fanout)
    for (subroot, leaves, siblings), rest in zip(groups, above):
        for leaf, beside in zip(leaves, siblings):
            want[len(want)] = (leaf, subroot, root, digest(*beside, *rest), True)
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3).withColumn(
        "leaf", merkle.row_digest("doc_id", "lang", "text")).withColumn("other", F.lit("a" * 64))
    found = merkle.with_proofs(docs, "lang", "doc_id", fanout)
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(),
                       merkle.fold("leaf") == F.col("root"), (merkle.fold("other") == F.col("root")).alias("forged"))
    assert {r[0]: r[1:6] for r in got.collect()} == want
    assert got.where("forged").isEmpty()


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "t", "", 0)] * 20 + [(None, None, None, None, None)], SCHEMA)
    docs = docs.withColumn("leaf", merkle.row_digest("doc_id", "lang", "text"))
    found = merkle.with_proofs(docs, "lang", "doc_id")
    assert found.where(merkle.fold("leaf") == F.col("root")).count() == 21
    assert merkle.with_proofs(docs.limit(0), "lang", "doc_id").isEmpty()
