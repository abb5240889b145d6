"""Packing documents into fixed-length sequences by a configuration linear program.

Only the histogram of piece lengths decides which lengths share a sequence, and
it has at most ``capacity`` entries however large the corpus is.  A
configuration is a multiset of lengths that fits a sequence.  Multiplicative
weights put a price on every length; a knapsack over the prices finds the best
configuration, whose lengths then become cheaper.  The fractional solution is
rounded down and the pieces left over go best-fit into the open sequences.
Pieces get their places by their rank among the pieces of their length.

A null or empty text still packs its end token.  Repeated documents are packed
once per row.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm import tokenizer as tk
from tidemark.session import work_path

CAPACITY = 2048
ROUNDS = 150  # configurations priced
RATE = 4.0  # how strongly a price reacts to a length's coverage


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut those above ``capacity`` into pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tk.load(tokenizer_path)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in tx.slices(texts):
                ids, counts = tokenizer.encode_texts(texts[first:last])
                ids, begin, rows = ids.astype("<u4"), 0, []
                for doc_id, n in zip(doc_ids[first:last], counts.tolist()):
                    mine = np.append(ids[begin:begin + n], np.uint32(end_id))
                    begin += n
                    rows += [(doc_id, k, at, len(p := mine[at:at + capacity]), zlib.crc32(p.tobytes()))
                             for k, at in enumerate(range(0, n + 1, capacity))]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (rows.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_col))


def best_configuration(prices: np.ndarray, capacity: int) -> dict[int, int]:
    """The multiset of lengths of the highest total price that fits ``capacity``.

    ``prices[length - 1]`` is the price of one piece; unpriced lengths hold 0.
    """
    lengths = np.flatnonzero(prices > 0) + 1
    values = prices[lengths - 1]
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    reach = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], 0
        if n := reach[room]:
            total = best[room - lengths[:n]] + values[:n]
            if total[at := total.argmax()] > best[room]:
                best[room], last[room] = total[at], lengths[at]
    found, room = defaultdict(int), capacity
    while room > 0:
        found[int(last[room])] += 1
        room -= int(last[room]) or 1
    found.pop(0, None)
    return dict(found)


def fractional_solution(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> list[tuple[dict[int, int], float]]:
    """Configurations with (fractional) numbers of sequences that about cover ``counts``."""
    lengths = np.arange(1, capacity + 1)
    step = float(counts @ lengths) / capacity / rounds
    weights = np.where(counts > 0, lengths / capacity, 0.0)
    found = []
    for _ in range(rounds):
        configuration = best_configuration(weights, capacity)
        found.append((configuration, step))
        weights *= np.exp(RATE / rounds)
        for length, times in configuration.items():
            weights[length - 1] *= np.exp(-RATE * min(times * step / counts[length - 1], 1.0))
    return found


def round_solution(solution: list[tuple[dict[int, int], float]], counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Whole numbers of sequences per configuration that hold every piece exactly once."""
    left, totals = counts.copy(), defaultdict(float)
    for configuration, amount in solution:
        totals[tuple(sorted(configuration.items(), reverse=True))] += amount
    room = defaultdict(list)  # free space -> [lengths in the sequence, number of such sequences]
    for configuration, amount in totals.items():
        times = min([int(amount), *(int(left[n - 1]) // k for n, k in configuration)])
        if times:
            for length, k in configuration:
                left[length - 1] -= k * times
            room[capacity - sum(n * k for n, k in configuration)].append(([n for n, k in configuration for _ in range(k)], times))
    for length in range(capacity, 0, -1):
        need = int(left[length - 1])
        free = length
        while need and free < capacity:
            if not room[free]:
                free += 1
                continue
            held, times = room[free].pop()
            used = min(need, times)
            if times > used:
                room[free].append((held, times - used))
            room[free - length].append(([*held, length], used))
            need -= used
            free = max(length, free - length)  # the fuller sequence may fit this length once more
        if need:
            per = capacity // length
            if need // per:
                room[capacity - per * length].append(([length] * per, need // per))
            if need % per:
                room[capacity - need % per * length].append(([length] * (need % per), 1))
    return [x for same in room.values() for x in same]


def assign_places(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``length``, plus any columns)."""
    histogram = np.zeros(capacity, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length
        histogram[length - 1] = n
    if not histogram.any():
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    runs, sequence, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for lengths, times in round_solution(fractional_solution(histogram, capacity), histogram, capacity):
        offset = 0
        for length in lengths:  # `times` ranks of this length lie at one offset of consecutive sequences
            runs.append(((length << 48) + int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    firsts, sequences, offsets = np.array(sorted(runs), np.int64).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (batch["length"].to_numpy() << 48) + batch["rank"].to_numpy()
            at = np.searchsorted(firsts, keys, "right") - 1
            batch = batch.drop_columns(["rank"])
            yield pa.record_batch([*batch.columns, pa.array(sequences[at] + keys - firsts[at]), pa.array(offsets[at])],
                                  [*batch.schema.names, "sequence_id", "offset"])

    # Ranks within a length: its pieces are dealt to buckets, numbered there, and moved up by the buckets before.
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*pieces.columns), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*pieces.columns)) - 1
    ranked = dealt.withColumn("rank", number.cast("long")).join(before, ["length", "bucket"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens."""
    path = work_path(docs.sparkSession, "pieces")
    cut_pieces(docs, tokenizer_path, capacity).write.parquet(path)
    return assign_places(docs.sparkSession.read.parquet(path), capacity)
