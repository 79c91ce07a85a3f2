"""Exact top-k inner-product search with two cover trees.

The vectors are dealt into blocks around centres, which are the nodes at the top
of a cover tree over a sample. A task holds one block and reads the queries that
ask it, a batch at a time, with a cover tree over either side: a node's centre is
one of its points, its children's centres are spread as far apart as possible, and
its radius covers all points below it. Two nodes bound every inner product between
their points, so a pair whose bound is below the worst k-th score of the query
node's queries is skipped with all that lies below it.

Every query first asks the block it lies in. Its k-th score there is then the least
that counts, and the query goes on only to blocks whose bound reaches it. So each
vector is sent to one task in either pass, however many queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.wordhash import U64, mix
from folio.session import shared_dir

LEAF = 64           # points in a leaf, unless they are all equal
FANOUT = 16         # children of a node, at most
DATA_BLOCK = 20_000  # vectors of a block, about
QUERY_BLOCK = 2_000  # queries compared with a block at once, at most
CENTRES = 256       # places that blocks lie around, at most; fuller ones have several blocks
SAMPLE = 20_000     # vectors that the centres are chosen from; every vector is searched


class Tree:
    """Cover tree over the rows of a matrix, as arrays indexed by node."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        self.centre: list[int] = []
        self.radius: list[float] = []
        self.span: list[tuple[int, int]] = []
        self.children: list[np.ndarray] = []
        self._grow(0, len(points), 0)
        self.centres, self.radii = points[self.centre], np.array(self.radius)
        self.norms = np.sqrt((self.centres ** 2).sum(1))

    def _grow(self, low: int, high: int, centre: int) -> int:
        rows = self.order[low:high]
        away = self._distance(rows, centre)
        node = len(self.centre)
        self.centre.append(centre)
        self.radius.append(float(away.max(initial=0.0)) * (1 + 1e-9))
        self.span.append((low, high))
        self.children.append(np.zeros(0, np.int64))
        if high - low <= LEAF or not self.radius[node]:
            return node
        nearest, owner, centres = away, np.zeros(len(rows), np.int64), [centre]
        while len(centres) < FANOUT and nearest.max() > 0:
            centres.append(rows[nearest.argmax()])  # the point that is covered worst
            away = self._distance(rows, centres[-1])
            owner[away < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, away)
        self.order[low:high] = rows[np.argsort(owner, kind="stable")]
        edges = low + np.append(0, np.cumsum(np.bincount(owner, minlength=len(centres))))
        self.children[node] = np.array([self._grow(a, b, c) for a, b, c in zip(edges, edges[1:], centres) if b > a])
        return node

    def _distance(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(1))


class Search:
    """Best k rows of `data` for each row of `queries`; equal ids never meet. Rows
    that score less than the query's `least` needn't be found."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, data: Tree, data_ids: np.ndarray, k: int):
        self.q, self.d, self.k = Tree(queries), data, k
        self.query_ids, self.data_ids, self.least = query_ids, data_ids, least
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(0, np.array([0]))

    def _bound(self, node: int, others: np.ndarray) -> np.ndarray:
        """Largest inner product that points of the two nodes can have."""
        reach = self.q.radii[node]
        return (self.d.centres[others] @ self.q.centres[node] + reach * self.d.norms[others]
                + (self.q.norms[node] + reach) * self.d.radii[others]) * (1 + 1e-12) + 1e-6

    def _worst(self, node: int) -> float:
        low, high = self.q.span[node]
        rows = self.q.order[low:high]
        return np.maximum(self.scores[rows, -1], self.least[rows]).min()

    def _visit(self, node: int, others: np.ndarray) -> None:
        others = others[self._bound(node, others) >= self._worst(node)]
        opened = [self.d.children[x] if len(self.d.children[x]) else np.array([x]) for x in others]
        others = np.concatenate(opened) if opened else others
        if len(self.q.children[node]):
            for child in self.q.children[node]:
                self._visit(child, others)
            return
        waiting = others
        while len(waiting):
            bounds = self._bound(node, waiting)
            keep = bounds >= self._worst(node)
            waiting = waiting[keep][np.argsort(-bounds[keep])]
            now, waiting = waiting[:FANOUT], waiting[FANOUT:]
            leaves = [x for x in now if not len(self.d.children[x])]
            if leaves:
                self._compare(node, np.concatenate([self.d.order[slice(*self.d.span[x])] for x in leaves]))
            waiting = np.concatenate([waiting, *(self.d.children[x] for x in now)]).astype(np.int64)

    def _compare(self, node: int, rows: np.ndarray) -> None:
        mine = self.q.order[slice(*self.q.span[node])]
        ids = self.data_ids[rows]
        for at, scores in zip(mine, self.q.points[mine] @ self.d.points[rows].T):
            better = (scores >= max(self.scores[at, -1], self.least[at])) & (ids != self.query_ids[at])
            scores, found = np.append(self.scores[at], scores[better]), np.append(self.found[at], ids[better])
            best = np.lexsort((found, -scores))[:self.k]
            self.scores[at], self.found[at] = scores[best], found[best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    points = np.zeros((len(vectors), width))
    for at, vector in enumerate(vectors):
        points[at, :len(vector)] = vector
    return points


def _centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of about `count` nodes that cover the sample, the fullest ones opened first."""
    tree = Tree(sample)
    nodes = [0]
    while len(nodes) < count:
        size, node = max((tree.span[x][1] - tree.span[x][0] if len(tree.children[x]) else 0, x) for x in nodes)
        if not size:
            break
        nodes.remove(node)
        nodes += tree.children[node].tolist()
    return np.unique(tree.centres[nodes], axis=0)


class Blocks:
    """Where vectors lie. A centre with more than DATA_BLOCK vectors has several
    blocks, and an id decides between them."""

    def __init__(self, centres: np.ndarray):
        self.centres, self.norms = centres, (centres ** 2).sum(1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest centre of each point, and how far it is."""
        centre = (self.norms - 2 * points @ self.centres.T).argmin(1)
        return centre, np.sqrt(((points - self.centres[centre]) ** 2).sum(1))

    def measure(self, rows: list) -> None:
        """Take in the number of vectors around each centre and the farthest one."""
        self.count, self.radius = np.zeros(len(self.centres), np.int64), np.zeros(len(self.centres))
        for row in rows:
            self.count[row["centre"]], self.radius[row["centre"]] = row["n"], row["far"] * (1 + 1e-9)
        self.parts = -(-self.count // DATA_BLOCK)
        self.first = np.cumsum(self.parts) - self.parts

    def block(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        centre = self.nearest(points)[0]
        return self.first[centre] + (mix(ids.astype(U64)) % self.parts[centre].astype(U64)).astype(np.int64)

    def within_reach(self, points: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each point and block: can an inner product between them reach `least`?"""
        bound = points @ self.centres.T + np.sqrt((points ** 2).sum(1))[:, None] * self.radius
        return np.repeat(bound * (1 + np.sign(bound) * 1e-12) + 1e-6 >= least[:, None], self.parts, axis=1)


def _search(k: int, width: int):
    """Compare each block with the queries that follow it in a sorted partition."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, tree, ids = None, [], None, None
        for rows in batches:
            for key, some in rows.groupby("block"):
                if key != block:
                    block, held, tree = key, [], None
                asked = some["asked"].to_numpy(bool)
                if not asked.all():
                    held.append((_matrix(some["vector"][~asked], width), some["vec_id"].to_numpy()[~asked]))
                queries = some[asked]
                if len(queries) and held and tree is None:
                    tree, ids = Tree(np.concatenate([x for x, _ in held])), np.concatenate([x for _, x in held])
                for low in range(0, len(queries) if held else 0, QUERY_BLOCK):
                    now = queries.iloc[low:low + QUERY_BLOCK]
                    asking = now["vec_id"].to_numpy()
                    done = Search(_matrix(now["vector"], width), asking, now["least"].to_numpy(float), tree, ids, k)
                    real = np.isfinite(done.scores)
                    yield pd.DataFrame({"query_id": np.repeat(asking, real.sum(1)), "vec_id": done.found[real],
                                        "score": done.scores[real].astype(np.int64)})

    return search


def quantised(vector: Column, scale: int = 1024) -> Column:
    """Whole numbers floor(scale * x); NULL for a vector that is null or has a
    null or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(whole, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k rows with the largest inner product for every query row.

    `vectors` has vec_id (unique) and vector, an array of whole numbers; null
    vectors take no part, and a shorter vector counts as filled with zeros.
    Scores are exact while they stay below 2^53. Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id, a row never finds
    itself, and with fewer than k other rows all are returned.
    """
    shared_dir(vectors.sparkSession)
    known = vectors.select("vec_id", "vector", is_query.alias("asked")).filter(F.col("vector").isNotNull())
    size = known.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    blocks = Blocks(_centres(_matrix(sample, width), min(CENTRES, math.ceil(size["rows"] / DATA_BLOCK)))
                    if len(sample) else np.zeros((1, width)))

    @F.pandas_udf("centre int, far double")
    def nearest_centre(vector: pd.Series) -> pd.DataFrame:
        centre, far = blocks.nearest(_matrix(vector, width))
        return pd.DataFrame({"centre": centre, "far": far})

    blocks.measure(known.select(nearest_centre("vector").alias("_at")).groupBy("_at.centre")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("_at.far").alias("far")).collect())  # a row a centre

    @F.pandas_udf("long")
    def own_block(vector: pd.Series, vec_id: pd.Series) -> pd.Series:
        return pd.Series(blocks.block(_matrix(vector, width), vec_id.to_numpy()))

    @F.pandas_udf("array<long>")
    def other_blocks(vector: pd.Series, own: pd.Series, least: pd.Series) -> pd.Series:
        reached = blocks.within_reach(_matrix(vector, width), least.to_numpy(float))
        reached[np.arange(len(own)), own.to_numpy()] = False
        return pd.Series([np.flatnonzero(row) for row in reached])

    placed = known.withColumn("block", own_block("vector", "vec_id"))
    data = placed.withColumn("asked", F.lit(False)).withColumn("least", F.lit(None).cast("double"))

    def compared(queries: DataFrame) -> DataFrame:
        rows = data.unionByName(queries.select(data.columns)).repartition("block").sortWithinPartitions("block", "asked")
        return rows.mapInPandas(_search(k, width), "query_id long, vec_id long, score long")

    queries = placed.filter("asked")
    near = compared(queries.withColumn("least", F.lit(float("-inf")))).checkpoint()   # at most k rows a query
    least = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("_least"))
    going = (queries.join(least, F.col("vec_id") == F.col("query_id"), "left")
             .withColumn("least", F.coalesce("_least", F.lit(float("-inf")))))
    far = compared(going.withColumn("block", F.explode(other_blocks("vector", "block", "least"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(far).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
