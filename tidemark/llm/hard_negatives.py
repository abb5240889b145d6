"""Hard negatives by a vertical scan: the rows of other labels that score just below a positive.

Rows are dealt to shards that keep their vectors by dimension, and anchors to blocks;
each (shard, block) pair is one task.  A task reads the dimensions in the order in
which they weigh most for the anchor.  After every few dimensions it bounds what the
remaining ones can add to a row, from the shard's least and greatest value of each,
and drops rows that can no longer be among the wanted ones.  The few rows left are
scored in full.

Two such scans follow each other: one finds each anchor's best rows of its own label,
its positives, the other the best rows of other labels in the score window below each positive.

Rows whose id, label or vector is null, or whose vector is empty or holds null or non-finite
components, take no part.  Of rows that share an id, the one of the smallest label and
vector counts.  Vectors are compared with vectors of their own length.  Ties go to the smaller
id.  Scores are exact while they fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import pin

SHARD_ROWS = 16_384
BLOCK_ANCHORS = 4096
STEP = 8  # dimensions read between two checks of the bounds
FEW_ROWS = 256  # as many rows are scored in full at once
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def usable(vectors: DataFrame, scale: int, id_col: str, vec_col: str, label_col: str) -> DataFrame:
    """Valid rows as ``vec_id``, ``label`` and ``vec`` (array<long>), one for each id."""
    vec = F.col(vec_col).cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), vec.alias("vec"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vec") > 0) & finite)
    whole = F.transform("vec", lambda x: F.floor(x * scale).cast("long"))
    return (rows.groupBy("vec_id").agg(F.min(F.struct("label", "vec")).alias("row"))
            .select("vec_id", "row.label", "row.vec").withColumn("vec", whole))


class Shard:
    """Vectors of a shard by dimension, with the range of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, self.labels, self.columns = ids[order], labels[order], np.ascontiguousarray(rows[order].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def best(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best of ``rows`` within each window of scores, bounds included."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in ends)  # what the dimensions from each place on can add
        scores, done = np.zeros(len(rows), np.int64), 0
        while done < len(order):
            last = len(order) if len(rows) <= FEW_ROWS else min(done + STEP, len(order))
            dims = order[done:last]
            for d in dims[anchor[dims] != 0]:
                scores += anchor[d] * self.columns[d][rows]
            done = last
            if done < len(order):
                worst, top = scores + least[done], scores + most[done]
                wanted = np.zeros(len(rows), bool)
                for low, high in windows:
                    may = (top >= low) & (worst <= high)
                    sure = worst[(worst >= low) & (top <= high)]
                    if len(sure) >= k:  # k rows of the window score this much at least
                        may &= top >= np.partition(sure, len(sure) - k)[-k]
                    wanted |= may
                rows, scores = rows[wanted], scores[wanted]
        found = []
        for low, high in windows:
            at = np.flatnonzero((scores >= low) & (scores <= high))
            at = at[np.lexsort((rows[at], -scores[at]))[:k]]  # rows are in the order of their ids
            found.append((self.ids[rows[at]], scores[at]))
        return found


def _scan(rows: DataFrame, anchors: DataFrame, search: Callable[[Shard, dict], list[tuple]], found: str, shard_rows: int) -> DataFrame:
    """Rows that ``search`` finds for each anchor in each shard.

    ``search`` gets a shard and an anchor's columns, and returns tuples as ``found`` declares them.
    """
    total, asked = rows.count(), anchors.count()
    shards, blocks = max(1, ceil(total / shard_rows)), max(1, ceil(asked / BLOCK_ANCHORS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("*", F.size("vec").alias("dim"), deal(shards).alias("shard"), each(blocks).alias("block"))
    asking = anchors.toDF(*anchors.columns).select("*", F.size("vec").alias("dim"), each(shards).alias("shard"), deal(blocks).alias("block"))
    schema = pa.schema([(name, pa.int64()) for name in found.replace(" long", "").split(", ")])

    def task(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            left = left.combine_chunks()
            vectors = left["vec"].combine_chunks().flatten().to_numpy().reshape(left.num_rows, -1)
            shard = Shard(left["vec_id"].to_numpy(), left["label"].to_numpy(), vectors)
            for anchor in right.to_pylist():
                anchor["vec"] = np.array(anchor["vec"], np.int64)
                out += search(shard, anchor)
        return pa.table([pa.array(x, pa.int64()) for x in zip(*out)] if out else [[] for _ in schema], schema=schema)

    keys = ["dim", "shard", "block"]
    return stored.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(task, found)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100,
         scale: int = 256, id_col: str = "vec_id", vec_col: str = "embedding", label_col: str = "label", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The best ``negatives`` below each of the best ``positives`` of every anchor.

    Components are ``floor(scale * x)``, and scores are inner products.  ``is_anchor`` is a condition on ``vec_id``.
    A negative has another label and a score of ``low_percent`` to ``high_percent`` of the positive's.
    """
    rows = pin(usable(vectors, scale, id_col, vec_col, label_col))

    def own_label(shard: Shard, anchor: dict) -> list[tuple]:
        same = np.flatnonzero((shard.labels == anchor["label"]) & (shard.ids != anchor["vec_id"]))
        (ids, scores), = shard.best(anchor["vec"], same, [(LOWEST, HIGHEST)], positives)
        return [(anchor["vec_id"], i, s) for i, s in zip(ids.tolist(), scores.tolist())]

    def other_labels(shard: Shard, anchor: dict) -> list[tuple]:
        # low_percent * positive <= 100 * negative <= high_percent * positive
        windows = [(-(-low_percent * s // 100), high_percent * s // 100) for s in anchor["scores"]]
        found = shard.best(anchor["vec"], np.flatnonzero(shard.labels != anchor["label"]), windows, negatives)
        return [(anchor["vec_id"], positive, i, s) for positive, (ids, scores) in zip(anchor["scores"], found) for i, s in zip(ids.tolist(), scores.tolist())]

    def first(found: DataFrame, keys: list[str], row_id: str, score: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = rows.where(is_anchor)
    near = pin(first(_scan(rows, anchors, own_label, "anchor_id long, positive_id long, positive_score long", shard_rows),
                     ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"))
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    below = first(_scan(rows, anchors.join(scores, "vec_id"), other_labels, "anchor_id long, positive_score long, negative_id long, negative_score long", shard_rows),
                  ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return near.join(below, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
