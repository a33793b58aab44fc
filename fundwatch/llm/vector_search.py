"""Exact search for the highest inner products, with cover trees over queries and data.

Data are dealt into cells of nearby vectors, and each query is sent only to the cells whose covering
radius leaves room for a score as high as ``k`` rows are already known to reach. Cells and the queries
that need them meet in blocks. A task
builds one cover tree for its data and one for its queries: every node has a centre and a covering
radius, and its children cover it with balls of about half that radius. The search walks both
trees together. With centres q and x and radii r and s, no inner product between two nodes exceeds
``q.x + r|x| + s|q| + rs``; where that is below the worst k-th score among the node's queries, the
pair of nodes is skipped. Scores are whole numbers, so the result is exact, ties included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 64
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 256
SEED_ROWS = 2_048
CELLS = 64
NOTHING = -np.inf


class CoverTree:
    """Nodes as arrays, root first: centre, radius, rows below, children."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_ROWS):
        self.centres, self.radii, self.rows, self.children = [], [], [], []
        self._add(points, np.arange(len(points)), leaf)
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)
        self.norms = np.linalg.norm(self.centres, axis=1)

    def _add(self, points: np.ndarray, rows: np.ndarray, leaf: int) -> int:
        node, own = len(self.radii), points[rows]
        centre = own.mean(0)
        away = np.linalg.norm(own - centre, axis=1)
        self.centres.append(centre)
        # A hair more, so that rounding never lets a ball miss its rim.
        self.radii.append(away.max() * (1 + 1e-9) + 1e-9)
        self.rows.append(rows)
        self.children.append([])
        if len(rows) > leaf and away.max() > 0:
            # Centres far from each other, until their balls cover the node or are many enough.
            nearest, home = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
            for k in range(max(2, min(32, len(rows) // leaf * 2))):
                far = int(away.argmax() if k == 0 else nearest.argmax())
                if nearest[far] <= away.max() / 2:
                    break
                gap = np.linalg.norm(own - own[far], axis=1)
                home[gap < nearest] = k
                nearest = np.minimum(nearest, gap)
            for k in range(home.max() + 1):
                if (home == k).any():
                    self.children[node].append(self._add(points, rows[home == k], leaf))
        return node


class Search:
    """Best ``k`` data rows of each query, over one pair of trees."""

    def __init__(self, queries, query_ids, data, data_ids, k, floor):
        self.queries, self.query_ids, self.data, self.data_ids = queries, query_ids, data, data_ids
        self.q, self.x, self.k = CoverTree(queries), CoverTree(data), k
        self.scores = np.full((len(queries), k), NOTHING)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.floor = floor  # a score that k other rows are known to reach
        self.descend(0, np.array([0]))

    def worst(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self.floor[rows])

    def bounds(self, node: int, others: np.ndarray) -> np.ndarray:
        q, x = self.q, self.x
        return (x.centres[others] @ q.centres[node] + q.radii[node] * x.norms[others]
                + x.radii[others] * (q.norms[node] + q.radii[node])) + 1e-6

    def descend(self, node: int, others: np.ndarray) -> None:
        """Meet a query node with the data nodes that its parent couldn't rule out."""
        rows, children = self.q.rows[node], self.q.children[node]
        opened = [c for o in others for c in (self.x.children[o] or [o])]
        others = np.array(opened)
        bound = self.bounds(node, others)
        others = others[np.argsort(-bound, kind="stable")]
        others = others[np.sort(-bound, kind="stable") <= -self.worst(rows).min()]
        if children and len(others):
            for child in children:
                self.descend(child, others)
        elif not children:
            self.visit(node, rows, others)

    def visit(self, node: int, rows: np.ndarray, others: np.ndarray) -> None:
        """Meet a leaf of queries with data nodes, the most promising first."""
        for other in others:
            if self.bounds(node, np.array([other]))[0] < self.worst(rows).min():
                continue
            if below := self.x.children[other]:
                bound = self.bounds(node, np.array(below))
                self.visit(node, rows, np.array(below)[np.argsort(-bound, kind="stable")])
            else:
                self.compare(rows, self.x.rows[other])

    def compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        found = self.queries[rows] @ self.data[others].T
        found[self.query_ids[rows][:, None] == self.data_ids[others]] = NOTHING
        useful = (found >= self.worst(rows)[:, None]) & (found > NOTHING)
        rows, found = rows[useful.any(1)], found[useful.any(1)][:, useful.any(0)]
        if not len(rows):
            return
        new = np.broadcast_to(self.data_ids[others][useful.any(0)], found.shape)
        scores, ids = np.hstack([self.scores[rows], found]), np.hstack([self.ids[rows], new])
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.ids[rows] = np.take_along_axis(ids, best, 1)


def whole_numbers(vectors: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with floor(scale * component) of every usable vector, as doubles.

    Null vectors and those with null, NaN or infinite components drop out.
    """
    usable = F.col(column).isNotNull() & F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (
        F.abs(c.cast("double")) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform(column, lambda c: F.floor(
            c.cast("double") * scale).cast("double")).alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column; missing trailing components count as 0."""
    lists = column.to_pylist()
    out = np.zeros((len(lists), width))
    for k, row in enumerate(lists):
        out[k, : len(row)] = row
    return out


def within_reach(queries: np.ndarray, floors: np.ndarray, centres: np.ndarray, radii: np.ndarray
                 ) -> np.ndarray:
    """Whether each query may find a product of at least its floor in each ball of data."""
    return queries @ centres.T + np.linalg.norm(queries, axis=1)[:, None] * radii >= floors[:, None]


def top_products(queries: DataFrame, data: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS,
                 query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with other rows of ``data``.

    Both hold vec_id and vector (array of whole numbers); rows with the query's own vec_id are
    left out, ties go to the smaller vec_id. Returns query_id, rank from 1, vec_id and score; a
    query with fewer than ``k`` partners gets them all. Products must stay below 2**53.
    """
    spark = data.sparkSession
    sizes = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries = queries.count()
    schema = "query_id long, rank int, vec_id long, score long"
    if not sizes[0] or not n_queries:
        return spark.createDataFrame([], schema)
    width = max(sizes[1], 1)
    # A bounded sample: centres of the blocks, and a first floor for every query's k-th score.
    seeds = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEED_ROWS).toArrow()
    seed_ids, seed_rows = seeds["vec_id"].to_numpy(), _matrix(seeds["vector"], width)
    centres = seed_rows[: min(CELLS, -(-sizes[0] // block_rows))]

    def floors(ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """A score that ``k`` rows other than the query itself are known to reach."""
        if len(seed_ids) <= k:
            return np.full(len(points), NOTHING)
        known = points @ seed_rows.T
        known[ids[:, None] == seed_ids] = NOTHING
        return np.partition(known, -k, axis=1)[:, -k]

    def nearest(centres: np.ndarray) -> Column:
        @F.pandas_udf("cell int, away double")
        def place(vectors: pd.Series) -> pd.DataFrame:
            points = _matrix(pa.array(vectors), width)
            cells = (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            return pd.DataFrame({"cell": cells.astype("int32"),
                                 "away": np.linalg.norm(points - centres[cells], axis=1)})

        return place("vector")

    placed = data.withColumn("at", nearest(centres)).select("vec_id", "vector", "at.*")
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(
        F.count("*").alias("rows"), F.max("away").alias("radius")).collect()}
    filled = np.array(sorted(cells))
    radii = np.array([cells[c]["radius"] for c in filled]) * (1 + 1e-9) + 1e-6

    @F.pandas_udf("array<int>")
    def promising(ids: pd.Series, vectors: pd.Series) -> pd.Series:
        """The cells that may hold one of a query's best rows."""
        points = _matrix(pa.array(vectors), width)
        useful = within_reach(points, floors(ids.to_numpy(), points), centres[filled], radii)
        return pd.Series([filled[cells].tolist() for cells in useful])

    # Queries are grouped by nearness too, so that a group needs few cells; only pairs of a group and a
    # cell that some query needs are sent out. There are at most CELLS x CELLS kinds of pairs.
    homes = centres[: -(-n_queries // query_rows)]
    asked = queries.select("vec_id", "vector", nearest(homes)["cell"].alias("home"), F.explode(
        promising("vec_id", "vector")).alias("cell"))
    needed = [(r["home"], r["cell"], -(-r["count"] // query_rows), -(-cells[r["cell"]]["rows"] // block_rows))
              for r in asked.groupBy("home", "cell").count().collect()]
    pairs = F.broadcast(spark.createDataFrame(needed, "home int, cell int, parts int, blocks int"))

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    blocked = placed.join(pairs, "cell").select(
        "vec_id", "vector", F.lit(False).alias("asks"), "home", "cell", dealt("blocks").alias("block"),
        each("parts").alias("part"))
    asking = asked.join(pairs, ["home", "cell"]).select(
        "vec_id", "vector", F.lit(True).alias("asks"), "home", "cell", each("blocks").alias("block"),
        dealt("parts").alias("part"))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, points = table["vec_id"].to_numpy(), _matrix(table["vector"], width)
        if asks.all() or not asks.any():
            return pa.table({"query_id": [], "vec_id": [], "score": []}, pa.schema(
                [(n, pa.int64()) for n in ("query_id", "vec_id", "score")]))
        best = Search(points[asks], ids[asks], points[~asks], ids[~asks], k,
                      floors(ids[asks], points[asks]))
        found = best.scores > NOTHING
        return pa.table({"query_id": np.broadcast_to(ids[asks][:, None], found.shape)[found],
                         "vec_id": best.ids[found], "score": best.scores[found].astype(np.int64)})

    found = blocked.unionByName(asking).groupBy("home", "cell", "part", "block").applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
