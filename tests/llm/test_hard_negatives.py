"""Mined hard negatives against a search of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, vec string, score string"


def brute_force(rows, k=5):
    whole = {i: (label, np.floor(256 * np.array(v)).astype(np.int64)) for i, v, label in rows}
    wanted = []
    for a, (label, anchor) in whole.items():
        if a % 20 == 0:
            scored = sorted((-int(anchor @ v), i, other) for i, (other, v) in whole.items() if i != a)
            for positive, p, _ in [x for x in scored if x[2] == label][:k]:
                window = [x for x in scored if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive][:k]
                wanted += [(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(window, 1)]
    return sorted(wanted)


def test_mined_rows_equal_a_search_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + 0.4 * rng.normal(size=12)).tolist(), int(rng.integers(0, 4))) for i in range(900)]
    rows[40] = (40, rows[46][1], rows[46][2])  # ties
    rows[60] = (60, [0.0] * 12, 1)  # every score is 0
    odd = [(1000, None, 1), (1020, [float("nan")] * 12, 1), (1040, [None] * 12, 1), (1060, [], 1), (1080, rows[3][1], None), (None, rows[3][1], 1), rows[5], rows[20]]
    frame = spark.createDataFrame([(*r, "v", "s") for r in [*rows, *odd]], SCHEMA)
    wanted = brute_force(rows)
    assert len(wanted) > 500
    for shard_rows in (hard_negatives.SHARD_ROWS, 300):
        got = hard_negatives.mine(frame, F.col("vec_id") % 20 == 0, shard_rows=shard_rows).collect()
        assert sorted(map(tuple, got)) == wanted
    assert hard_negatives.mine(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_bounds_drop_most_rows_before_their_last_dimension():
    rng = np.random.default_rng(2)
    rows = rng.integers(-50, 50, (5000, 64)) * np.where(np.arange(64) < 8, 20, 1)  # a few dimensions decide
    shard, read = hard_negatives.Shard(np.arange(5000), np.zeros(5000), rows), []

    class Columns(list):
        def __getitem__(self, d):
            return Column(super().__getitem__(d))

    class Column:
        def __init__(self, values):
            self.values = values

        def __getitem__(self, at):
            read.append(len(at))
            return self.values[at]

    shard.columns = Columns(shard.columns)
    (ids, scores), = shard.best(rows[7], np.arange(5000), [(hard_negatives.LOWEST, hard_negatives.HIGHEST)], 5)
    exact = rows @ rows[7]
    assert scores.tolist() == sorted(exact, reverse=True)[:5] and (exact[ids] == scores).all()
    assert sum(read) < 0.5 * rows.size
