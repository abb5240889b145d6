"""Jaccard join of documents on shingles of five words, with Bayesian candidate pruning.

1. Documents with the same words form a text class; one document stands for it.
2. MinHash bands bring together texts that may be similar; what hangs together
   forms a candidate group.
3. In a group, MinHash values are compared a few at a time, and a pair is dropped
   once the posterior probability that it reaches the threshold falls below a
   tolerance.  The remaining pairs are verified on their full shingle sets.

Groups are cut into blocks, and pairs of blocks are separate tasks.  A task
reports how many links each text has and which texts hang together, never the
pairs, so large groups of copies stay linear in size.

Words lie between white space; A-Z and a-z are equal.  A document of fewer than
five words is one shingle.  Null, empty and blank texts have no shingles and no
links.  A repeated row counts as a document of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.graph import components
from tidemark.session import pin

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 20, 4  # a pair at the threshold is missed with a probability of 3 in 100,000
CHECKED = 16  # MinHash values compared at a time
TOLERANCE = 1e-6
BLOCK = 256  # texts of a group in a block


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle fingerprints of all texts in a row, shingles per text, word fingerprints, words per text."""
    words, _, _, counts = tx.white_space_words(texts)
    out = np.zeros(len(words), np.uint64)
    for i in range(WORDS):  # a shingle begins at every word; those over a text's end are dropped
        out[: len(words) - i] += words[i:] * np.uint64(2 * i * i + 3)
        out = tx.mix(out)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))
    keep = left >= WORDS
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    for i in short:  # the end of the words counts as a word of its own
        first = ends[i] - counts[i]
        out[first] = np.bitwise_xor.reduce(tx.mix(words[first:ends[i]] + np.arange(counts[i], dtype=np.uint64)))
        keep[first] = True
    sizes = np.maximum(counts - WORDS + 1, np.minimum(counts, 1))
    return out[keep], sizes, words, counts


@cache
def _factors() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """MinHash values (texts x hashes) of texts that have at least one shingle."""
    starts = np.cumsum(sizes) - sizes
    return np.column_stack([np.minimum.reduceat((values * a) >> np.uint64(32), starts) for a in _factors()]).astype(np.uint32)


def _nodes(words: np.ndarray, counts: np.ndarray) -> list[int | None]:
    """A fingerprint of each text's words; None without words."""
    return [int.from_bytes(hashlib.blake2b(words[e - n:e].tobytes(), digest_size=8).digest(), "little", signed=True) if n else None
            for e, n in zip(np.cumsum(counts).tolist(), counts.tolist())]


def text_classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``node`` (fingerprint of the words; null without words) and ``signature`` per document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in tx.slices(texts):
                values, sizes, words, counts = shingles(texts[first:last])
                some, nodes = sizes > 0, _nodes(words, counts)
                found = iter(signatures(values, sizes[some]) if some.any() else [])
                signs = [None if node is None else next(found).tobytes() for node in nodes]
                yield pa.record_batch([batch.column(0)[first:last], pa.array(nodes, pa.int64()), pa.array(signs, pa.binary())], ["id", "node", "signature"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(sign, "id long, node long, signature binary")


def class_texts(docs: DataFrame, text_col: str) -> DataFrame:
    """``node`` and one ``text`` of every text class."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for first, last in tx.slices(texts):
                words, _, _, counts = tx.white_space_words(texts[first:last])
                yield pa.record_batch([pa.array(_nodes(words, counts), pa.int64()), batch.column(0)[first:last]], ["node", "text"])

    rows = docs.select(F.col(text_col).alias("text")).where("text is not null").mapInArrow(name, "node long, text string")
    return rows.where("node is not null").groupBy("node").agg(F.first("text").alias("text"))


def candidate_groups(texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of texts that share a band of MinHash values with another."""
    width = 4 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)])
    rows = texts.select("node", F.explode(bands).alias("band"))
    shared = rows.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    return components(rows.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))


@cache
def needed_matches(checked: int) -> int:
    """The fewest equal values of ``checked`` that leave a pair a chance above the tolerance.

    With a uniform prior the posterior similarity is Beta distributed, and its
    tail above the threshold is a binomial sum.
    """
    tail = 0.0
    for matches in range(checked + 1):
        tail += comb(checked + 1, matches) * THRESHOLD ** matches * (1 - THRESHOLD) ** (checked + 1 - matches)
        if tail >= TOLERANCE:
            return matches
    return checked + 1


def similar(signs: np.ndarray, owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which pairs of texts are similar; ``values`` are distinct shingles and ``owners`` their texts."""
    n = len(signs)
    alive, equal = ~np.eye(n, dtype=bool), np.zeros((n, n), np.int16)
    for first in range(0, signs.shape[1], CHECKED):
        for column in signs[:, first:first + CHECKED].T:
            equal += column[:, None] == column
        alive &= equal >= needed_matches(min(first + CHECKED, signs.shape[1]))
        if not alive.any():
            return alive
    some = np.flatnonzero(alive.any(1))
    rank = np.full(n, -1)
    rank[some] = np.arange(len(some))
    sizes = np.bincount(owners, minlength=n)[some]
    mine = rank[owners] >= 0
    rows, codes = rank[owners[mine]], pd.factorize(values[mine])[0]
    shared = np.bincount(codes) > 1
    rows, codes = rows[shared[codes]], (np.cumsum(shared) - 1)[codes[shared[codes]]]
    order, common, width = np.argsort(codes, kind="stable"), np.zeros((len(some), len(some))), 2048
    rows, codes = rows[order], codes[order]
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(codes, [first, first + width])
        held = np.zeros((len(some), width), np.float32)
        held[rows[a:b], codes[a:b] - first] = 1
        common += held @ held.T
    verified = common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-9
    alive[np.ix_(some, some)] &= verified
    return alive


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links and local groups of the texts of small groups, or of one pair of blocks."""
    _, i, j = (k.as_py() for k in key)
    table = table.combine_chunks().sort_by("root")
    roots, nodes, copies, blocks = (table[c].to_numpy() for c in ("root", "node", "copies", "block"))
    signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(table.num_rows, -1)
    texts, owners, values = table["text"].to_pylist(), [], []
    for first, last in tx.slices(texts):
        found, sizes, _, _ = shingles(texts[first:last])
        pairs = pd.DataFrame({"o": np.repeat(np.arange(first, last), sizes), "v": found}).drop_duplicates()
        owners.append(pairs["o"].to_numpy())
        values.append(pairs["v"].to_numpy())
    owners, values = np.concatenate(owners), np.concatenate(values)
    cuts = np.flatnonzero(np.diff(roots, prepend=roots[0] - 1 if roots[0] > -(1 << 63) else 0, append=0) != 0)
    cuts = np.unique([0, *cuts[cuts < len(roots)], len(roots)])
    out = []
    for first, last in zip(cuts, cuts[1:]):
        a, b = np.searchsorted(owners, [first, last])
        linked = similar(signs[first:last], owners[a:b] - first, values[a:b])
        if i != j:  # pairs within a block belong to that block's own task
            linked &= blocks[first:last, None] != blocks[first:last]
        least = nodes[first:last].copy()
        while True:
            new = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(1))
            if (new == least).all():
                break
            least = new
        out.append((nodes[first:last], linked @ copies[first:last], least))
    return pa.table(dict(zip(("node", "links", "least"), (np.concatenate(c) for c in zip(*out)))))


def grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``id``, its text class ``node``, the ``root`` of its group and ``links``.  Texts without words have neither class nor group."""
    classes = pin(text_classes(docs, id_col, text_col))
    texts = (classes.where("node is not null").groupBy("node")
             .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")))
    groups = candidate_groups(texts)
    groups = groups.union(groups.select("root", "root")).distinct()
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    bins = max(1, groups.count() // BLOCK)
    members = (groups.join(sizes, "root").join(texts, "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    # Small groups share bins; a block of a large group meets every block, itself included.
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    members = (members.withColumn("other", partner)
               .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.col("root")))
               .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    with_text = members.join(class_texts(docs, text_col), "node")
    compared = pin(with_text.groupBy("bin", "i", "j").applyInArrow(_compare, "node long, links long, least long"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(compared.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return (classes.select("id", "node").join(texts.select("node", "copies"), "node", "left")
            .join(links, "node", "left").join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
            .withColumn("links", F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))))


def join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``class_id`` (smallest id of its group) and ``links`` (similar documents)."""
    placed = grouped(docs, id_col, text_col)
    first = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("class_id"))
    return placed.join(first, "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), "links")


def text_class(texts: pa.Array) -> pa.Array:
    """The class of every text, as in :func:`text_classes`; null without words."""
    nodes, values = [], texts.fill_null("").to_pylist()
    for first, last in tx.slices(values):
        words, _, _, counts = tx.white_space_words(values[first:last])
        nodes.append(pa.array(_nodes(words, counts), pa.int64()))
    return pa.concat_arrays(nodes) if nodes else pa.array([], pa.int64())


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one of the smallest id, null being the largest.

    Documents are told apart by id and text, so null and repeated ids leave no copy
    behind.  Of rows that share both, one stays.
    """
    chosen = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "node")).alias("first")
    first = (grouped(docs, id_col, text_col).where("root is not null").groupBy("root").agg(chosen)
             .select(F.col("first.id").alias("kept_id"), F.col("first.node").alias("key"), F.lit(True).alias("kept")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.arrow_udf(text_class, "long")(text_col).alias("node"))
    # Texts without a class all stay; a key of their own spreads them.
    rows = rows.withColumn("key", F.coalesce("node", F.xxhash64("id", F.col("row")[text_col])))
    # A class has one row in ``first`` at most, so the key alone finds it.
    stay = rows.join(first, "key", "left").where("node IS NULL OR (kept AND id <=> kept_id)")
    return stay.dropDuplicates(["key", "id"]).select("row.*")
