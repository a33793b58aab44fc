"""Merkle trees over the rows of a table, with a proof for each row.

Rows become leaves, the leaves of each group a tree, and the groups' tops one more tree, whose top
stands for the whole table. A node is the SHA-256 of up to ``FANOUT`` consecutive nodes of the level
below, as lowercase hex text. On every level each node sends its digest to the places of its siblings,
which follow from its own place; an equijoin on the place brings them together, and the node in slot
zero emits the parent. The siblings on the way up are a row's proof: with them, anyone who has only
that row and the table's top can tell whether the row is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundwatch.llm.storage import stored

FANOUT = 8
PATH = "array<struct<left:binary,right:binary>>"


def _text(digests: Column | str) -> Column:
    """Digests as nodes are made from them: lowercase hex text, one behind the other."""
    return F.lower(F.hex(digests))


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values: ``-`` for null, else the text's length in bytes, ``:``, the text."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                                F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The table's top as it follows from a leaf and its siblings on the way up."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, level: F.sha2(
        F.concat(_text(level["left"]), node, _text(level["right"])), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """Digest of all siblings in a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(
        path, lambda x: _text(F.concat(x["left"], x["right"]))), ""), 256)


def with_proofs(leaves: DataFrame, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """``leaves`` (with a column leaf) with subroot, root and path, the row's proof.

    Within a group, leaves stand in the order of ``order``, then of their digests; groups stand in
    the order of their names. Null comes first in either. A group with one leaf has that leaf as its
    subroot, and a table of one group has that subroot as its root. Repeated rows are leaves of their
    own. Other columns stay, such as digests of rows received later, which ``fold`` can then check;
    subroot, root and path, which holds bytes, are replaced. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    mine = leaves.drop("subroot", "root", "path")
    rows = mine.select(F.struct("*").alias("row"), tree.alias("tree"), F.unhex("leaf").alias("digest"))
    # Digests are stored first: putting rows in order reads them twice.
    rows = stored(rows, "leaves")
    lower, tops = _paths(_numbered(rows, f"row.{order}"), fanout)
    groups = stored(tops.select(F.lit("").alias("tree"), "digest", F.struct(
        F.col("tree").alias("name")).alias("row")), "subroots")
    upper, _ = _paths(_numbered(groups, "row.name"), fanout)
    upper = upper.select(F.col("row.name").alias("tree"), F.col("path").alias("rest"),
                         _text("top").alias("root"))
    return lower.join(upper, "tree").select("row.*", _text("top").alias("subroot"), "root",
                                            F.concat("path", "rest").alias("path"))


def _numbered(nodes: DataFrame, order: str) -> DataFrame:
    """``nodes`` with their place in their tree, from 0, and the tree's size.

    A tree may hold most rows, so places aren't counted in a window over it: rows are put in order
    over all partitions, each partition's share of a tree is counted, and the shares are added up.
    """
    keys = ["tree", order, "digest"]
    ordered = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", 33)  # the partition, by the way these ids are made up
    shares = ordered.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"),
                                                             F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    shares = shares.select("tree", "part", "first", F.sum("n").over(tree).alias("size"),
                           (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
    return ordered.withColumn("part", part).join(shares, ["tree", "part"]).select(
        "row", "tree", "digest", (F.col("at") - F.col("first") + F.col("before")).alias("place"),
        "size")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the digests of their siblings to the left and to the right."""
    slot = F.col("place") % fanout
    first = F.col("place") - slot
    last = F.least(first + fanout, F.col("size")) - 1
    sent = (nodes.where("size > 1").select(
        "tree", F.col("place").alias("sender"), "digest",
        F.explode(F.sequence(first, last)).alias("place")).where("place != sender")
        .groupBy("tree", "place").agg(F.sort_array(F.collect_list(F.struct("sender", "digest")))
                                      .alias("siblings")))

    def side(of) -> Column:
        found = F.filter("siblings", lambda s: of(s["sender"], F.col("place")))
        return F.aggregate(F.coalesce(found, F.array().cast("array<struct<sender:long,digest:binary>>")),
                           F.lit(b""), lambda all_, s: F.concat(all_, s["digest"]))

    return nodes.join(sent, ["tree", "place"], "left").select(
        *nodes.columns, side(lambda a, b: a < b).alias("left"), side(lambda a, b: a > b).alias("right"))


def _paths(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """(``nodes`` with path and top, their tree's top; the tops by tree)."""
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    tops = nodes.where("size = 1").select("tree", "digest")
    while most > 1:
        levels.append(stored(_with_siblings(nodes, fanout), "tree-level"))
        nodes = levels[-1].where(f"size > 1 AND place % {fanout} = 0").select(
            "tree", F.floor(F.col("place") / fanout).alias("place"),
            F.ceil(F.col("size") / fanout).alias("size"),
            F.unhex(F.sha2(_text(F.concat("digest", "right")), 256)).alias("digest"))
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "digest"))
        most = -(-most // fanout)
    none = F.array().cast(PATH)
    found = nodes.withColumns({"path": none, "top": F.col("digest")})
    for level in reversed(levels):
        above = found.select("tree", F.col("place").alias("parent"), F.col("path").alias("rest"), "top")
        parent = F.when(F.col("size") > 1, F.floor(F.col("place") / fanout))
        step = F.array(F.struct("left", "right")).cast(PATH)
        found = (level.withColumn("parent", parent).join(above, ["tree", "parent"], "left")
                 .withColumn("path", F.when(F.col("size") > 1, F.concat(step, "rest")).otherwise(none))
                 .withColumn("top", F.coalesce("top", "digest")).drop("parent", "rest"))
    return found, tops
