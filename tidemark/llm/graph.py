"""Connected components of an edge table, without collecting any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import pin


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for edges ``a``, ``b`` (long).

    Alternates two rewrites that link neighbours to their smallest common one
    (large-star, small-star) until every node hangs on its root.  A node of many
    edges only ever takes part in a partial aggregate and a join.
    """
    state = None
    while True:
        edges = pin(_star(_star(edges, large=True), large=False).distinct())
        found = tuple(edges.select(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every node's larger (or not larger) neighbours to the smallest of them and itself."""
    edges = edges.where("a != b")
    both = edges.select("a", "b").union(edges.select("b", "a")) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a != b")
