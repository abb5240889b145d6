"""Nearest-vector search of a query set against all rows, shard by shard.

Vectors are dealt to shards and queries to blocks; each (shard, query block) pair
is one task that returns its best rows, and the best of all shards win.

* :func:`exact_top_k` runs the threshold algorithm over lists sorted per dimension.
* :func:`nearest` searches a vantage-point tree per shard; ``relax=1`` is exact.

Rows whose id or vector is null, or whose vector is empty or holds null or
non-finite components, take no part.  A repeated row counts once.  Vectors are
compared with vectors of their own length.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
LEAF_ROWS = 64
RELAX = 1.5
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Valid rows as ``vec_id`` and ``vec`` (array<double>), each once."""
    vec = F.col(vec_col).cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vec.alias("vec"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size(vec) > 0) & finite).dropDuplicates()


def _search(rows: DataFrame, is_query: Column, k: int, find: Callable, shard_rows: int) -> DataFrame:
    """Best ``k`` rows of each query, with ``find(ids, matrix, query_ids, query_matrix)`` per shard."""
    total, asked = rows.select(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = max(1, ceil(total / shard_rows)), max(1, ceil(asked / BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dim", "shard", "block"]
    stored = rows.select("*", F.size("vec").alias("dim"), deal(shards).alias("shard"), each(blocks).alias("block"))
    queries = rows.where(is_query).select("*", F.size("vec").alias("dim"), each(shards).alias("shard"), deal(blocks).alias("block"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.combine_chunks()
        vec = table["vec"].combine_chunks()
        return table["vec_id"].to_numpy(), vec.flatten().to_numpy().reshape(len(vec), -1)

    def task(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, find(*matrix(left), *matrix(right))))))

    found = stored.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(task, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def threshold_search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, step: int = 32):
    """Fagin's threshold algorithm.

    Each query reads every dimension's list from its favourable end, scores the
    rows it meets, and stops once the sum of the values reached, the most an
    unseen row can score, is below its kth score.
    """
    lists = np.argsort(rows, axis=0)
    values = np.take_along_axis(rows, lists, axis=0)
    dims = np.arange(rows.shape[1])
    out = []
    for query_id, query in zip(query_ids, queries):
        seen = np.zeros(len(rows), bool)
        best, scores, depth, down = np.zeros(0, np.int64), np.zeros(0), 0, query > 0
        seen[ids == query_id] = True
        while depth < len(rows):
            last = min(len(rows), max(step, 4 * depth))
            at = np.arange(depth, last)[:, None]
            met = np.zeros(len(rows), bool)
            met[lists[np.where(down, len(rows) - 1 - at, at), dims]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            best, scores = np.append(best, new), np.append(scores, rows[new] @ query)
            keep = _top(scores, ids[best], k)
            best, scores, depth = best[keep], scores[keep], last
            reached = np.where(down, values[len(rows) - depth], values[depth - 1]) @ query
            if len(best) == k and reached < scores[-1]:
                break
        out.append((np.full(len(best), query_id), ids[best], scores))
    return tuple(np.concatenate(x) for x in zip(*out))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256,
                id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of the highest integer inner product, components being ``floor(scale * x)``.

    ``is_query`` is a condition on ``vec_id``.  Scores are exact below 2**53.
    """
    rows = usable(vectors, id_col, vec_col).withColumn("vec", F.transform("vec", lambda x: F.floor(x * scale).cast("double")))
    found = _search(rows, is_query, k, lambda *x: threshold_search(*x, k), SHARD_ROWS)
    return found.withColumn("score", F.col("score").cast("long"))


class VantageTree:
    """Vantage-point tree over one shard, searched by many queries at once.

    One more component gives all rows the same norm, which turns the largest
    inner product into the smallest Euclidean distance.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        norms = (rows ** 2).sum(1)
        self.ids, self.plain, self.norm = ids, rows, norms.max()
        self.rows = np.column_stack([rows, np.sqrt(self.norm - norms)])
        self.rng = np.random.default_rng(11)
        self.root = self._build(np.arange(len(rows)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF_ROWS:
            return members
        point = self.rows[self.rng.choice(members)]
        away = np.sqrt(((self.rows[members] - point) ** 2).sum(1))
        order = np.argsort(away, kind="stable")  # equal rows may fall on both sides of the border
        half = len(members) // 2
        return point, away[order[half]], self._build(members[order[:half]]), self._build(members[order[half:]])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float):
        self.query_ids, self.queries, self.relax = query_ids, queries, relax
        self.sizes = (queries ** 2).sum(1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.best = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)))
        found = np.isfinite(self.scores)
        return np.repeat(query_ids, found.sum(1)), self.best[found], self.scores[found]

    def _visit(self, node, mine: np.ndarray) -> None:
        if not len(mine):
            return
        if isinstance(node, np.ndarray):
            scores = self.queries[mine] @ self.plain[node].T
            scores[self.query_ids[mine][:, None] == self.ids[node]] = -np.inf
            scores = np.hstack([self.scores[mine], scores])
            ids = np.hstack([self.best[mine], np.broadcast_to(self.ids[node], (len(mine), len(node)))])
            order = np.lexsort((ids, -scores), axis=-1)[:, : self.scores.shape[1]]
            self.scores[mine], self.best[mine] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
            return
        point, border, inner, outer = node
        away = np.sqrt(np.maximum(self.sizes[mine] + self.norm - 2 * self.queries[mine] @ point[:-1], 0))
        near = away < border
        self._visit(inner, mine[near])
        self._visit(outer, mine[~near])
        # The far side's rows are at least |away - border| from the query.
        radius = np.sqrt(np.maximum(self.sizes[mine] + self.norm - 2 * self.scores[mine, -1], 0))
        far = np.abs(away - border) * self.relax <= radius + 1e-9
        self._visit(outer, mine[near & far])
        self._visit(inner, mine[~near & far])


def nearest(vectors: DataFrame, is_query: Column, k: int, relax: float = RELAX, shard_rows: int = 4 * SHARD_ROWS,
            id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """About the ``k`` rows of the largest inner product with each query.

    Subtrees are skipped when ``relax`` times their least distance exceeds the
    kth distance so far.  Zero vectors take no part.
    """
    rows = usable(vectors, id_col, vec_col).where(F.exists("vec", lambda x: x != 0))
    return _search(rows, is_query, k, lambda ids, m, qi, q: VantageTree(ids, m).search(qi, q, k, relax), shard_rows)
