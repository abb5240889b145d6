"""Katz backoff bigram model of a corpus, and the score of every document under it.

A word seen after its predecessor gets its discounted relative frequency, with
Good-Turing discounts for small counts.  Any other word falls back to its
unigram probability times the predecessor's backoff weight, which makes the
probabilities of all words sum to one.  Unigrams are add-one estimates with one
share for unknown words.

Documents are gathered in blocks.  Each block sends its distinct bigrams, once
each, to shards that add up the counts and send them back; the bigrams of frequent
predecessors are spread over many shards.  With the backoff weights of its words, a
block then scores its own tokens.

Tokens are words between white space with A-Z lower-cased, then one end of text;
the end also precedes the first word.  Null and empty texts are one end token.
A repeated row counts again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import bpe
from tidemark.llm import text as tx
from tidemark.llm.words import SHARD_WORDS, deal, pack, positions, unpack, words_of
from tidemark.session import pin, work_path

DISCOUNTED = 5  # counts up to this one are discounted
BLOCK_CHARS = 12_000_000
SHARD_TOKENS = 2_000_000
SPREAD_TOKENS = 100_000  # a predecessor's bigrams go to one more shard for every so many uses
BLOCKS = "block long, words array<string>, train array<int>, doc_ids array<long>, counts array<int>, refs binary"
NUMBERED = "block long, doc_ids array<long>, counts array<int>, refs binary, number array<long>, times array<long>"


def tokens(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Fingerprints, symbols, starts and ends of all tokens, and tokens per text."""
    symbols, text_ends = tx.joined_symbols(texts)
    symbols = np.where((symbols >= 65) & (symbols <= 90), symbols + np.uint32(32), symbols)
    symbols[text_ends - 1] = tx.SPECIAL
    kinds = tx.white_space_classes()[symbols]
    kinds[text_ends - 1] = tx.SINGLE
    starts = np.flatnonzero((np.diff(kinds, prepend=np.uint8(tx.SPACE)) != 0) | (kinds == tx.SINGLE))
    ends = np.append(starts[1:], len(symbols))
    keep = kinds[starts] != tx.SPACE
    starts, ends = starts[keep], ends[keep]
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return tx.fingerprints(symbols, starts, ends, tx.symbol_values()), symbols, starts, ends, counts


def is_held_out(doc_id: int | None, folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def token_blocks(docs: DataFrame, folds: int, fold: int, id_col: str, text_col: str) -> DataFrame:
    """Blocks of documents as token numbers, with each word's count in the block's training documents."""

    def row(block: bpe.WordBlock, number: int) -> pa.RecordBatch:
        words, refs = block.finish([""])  # the end of text is the empty word
        learn = np.repeat([not is_held_out(i, folds, fold) for i in block.ids], block.counts)
        train = np.bincount(refs[learn], minlength=len(words))
        values = [[number], [words], [train], [block.ids], [block.counts], [bpe.pack_numbers(refs)]]
        types = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], ["block", "words", "train", "doc_ids", "counts", "refs"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = bpe.WordBlock(tokens), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in tx.slices(texts):
                block.add(ids[first:last], texts[first:last])
                if block.chars >= BLOCK_CHARS:
                    yield row(block, number)
                    block, number = bpe.WordBlock(tokens), number + 1
        if block.ids:
            yield row(block, number)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(split, BLOCKS)


def number_words(dealt: DataFrame, shards: int) -> DataFrame:
    """Every block's words in each shard as numbers, small for frequent words, with their training counts.

    A word's number leaves its shard as the remainder by ``shards``.  One row of each
    shard also holds the counts of all its training words by their numbers (``totals``).
    """

    def count(rows: pa.Table) -> pa.Table:
        refs, distinct = words_of(rows)
        sizes = rows["size"].to_pylist()
        counts = np.concatenate([unpack(x.as_py(), n) for x, n in zip(rows["counts"], sizes)])
        times = np.bincount(refs, counts, len(distinct)).astype(np.int64)
        order = np.lexsort((np.array(distinct), -times))
        number = np.empty_like(order)
        number[order] = np.arange(len(order)) * shards + rows["shard"][0].as_py()
        blank, cuts = [None] * (len(sizes) - 1), np.cumsum(sizes)[:-1]
        packed = lambda x: pa.array([pack(part) for part in np.split(x[refs], cuts)], pa.binary())
        return pa.table({"shard": rows["shard"], "block": rows["block"], "size": rows["size"], "positions": rows["positions"], "number": packed(number),
                         "times": packed(times), "totals": pa.array([times[order][times[order] > 0], *blank], pa.list_(pa.int64()))})

    return dealt.groupBy("shard").applyInArrow(
        count, "shard long, block long, size long, positions binary, number binary, times binary, totals array<long>")


def gather(parts: list[dict], **kinds: str) -> list[np.ndarray]:
    """Arrays over the words of a block from what the shards sent, one for each name and type."""
    out = [np.zeros(sum(part["size"] for part in parts), kind) for kind in kinds.values()]
    for part in parts:
        at = positions(part["positions"], part["size"])
        for values, name in zip(out, kinds):
            values[at] = unpack(part[name], part["size"]).view(values.dtype)
    return out


def numbered_blocks(blocks: DataFrame, numbered: DataFrame) -> DataFrame:
    """Blocks with the numbers and training counts of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                arrays = [pa.array([x], pa.list_(pa.int64())) for x in gather(row["parts"][0].as_py(), number="i8", times="i8")]
                yield pa.record_batch([*row.columns[:4], *arrays], [*row.schema.names[:4], "number", "times"])

    parts = numbered.groupBy("block").agg(F.collect_list(F.struct("size", "positions", "number", "times")).alias("parts"))
    return blocks.join(parts, "block").select("block", "doc_ids", "counts", "refs", "parts").mapInArrow(run, NUMBERED)


class BlockPairs:
    """The distinct bigrams of a block, and which of them go to which shard.

    ``refs`` are the block's tokens as positions in ``number`` and ``times``, the
    numbers and training counts of its words.  ``of_token`` gives each token's bigram.
    ``order`` lists the bigrams that training text may hold, by shard, and ``cuts``
    where each of the shards ``found`` begins.  A history's bigrams share a shard,
    but for frequent ones, which are spread over several.
    """

    def __init__(self, refs: np.ndarray, number: np.ndarray, times: np.ndarray, shards: int) -> None:
        self.last = np.roll(refs, 1)  # every text ends in the end token, which precedes the next first word
        pairs, self.of_token = np.unique(self.last.astype(np.int64) * len(number) + refs, return_inverse=True)
        self.before, self.word = np.divmod(pairs, max(len(number), 1))
        usable = np.flatnonzero((times[self.before] > 0) & (times[self.word] > 0))
        before, word = number[self.before[usable]], number[self.word[usable]]
        spread = (1 + times[self.before[usable]] // SPREAD_TOKENS).astype(np.uint64)
        salt = tx.mix(word.astype(np.uint64)) % spread
        shard = (tx.mix(before.astype(np.uint64) + (salt << np.uint64(40))) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((before, word, shard))
        self.order = usable[order]
        self.found, at = np.unique(shard[order], return_index=True)
        self.cuts = at[1:]


def bigrams(blocks: DataFrame, shards: int, folds: int, fold: int) -> DataFrame:
    """Training counts of each block's distinct bigrams; one row per block and shard."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, doc_ids, counts, refs, number, times = (batch.column(c)[i] for c in range(6))
                counts, number, times = (x.values.to_numpy() for x in (counts, number, times))
                pairs = BlockPairs(bpe.unpack_numbers(refs.as_py(), int(counts.sum())), number, times, shards)
                learn = np.repeat([not is_held_out(d, folds, fold) for d in doc_ids.as_py()], counts)
                n = np.bincount(pairs.of_token, learn, len(pairs.word)).astype(np.int64)
                for s, mine in zip(pairs.found.tolist(), np.split(pairs.order, pairs.cuts)):
                    word = pairs.word[mine]
                    yield pa.RecordBatch.from_pylist([{
                        "shard": s, "block": block.as_py(), "size": len(mine), "word": pack(np.diff(number[word], prepend=0)),
                        "before": pack(number[pairs.before[mine]]), "times": pack(times[word]), "n": pack(n[mine])}])

    return blocks.select("block", "doc_ids", "counts", "refs", "number", "times").mapInArrow(
        emit, "shard long, block long, size long, word binary, before binary, times binary, n binary")


def count_shards(pairs: DataFrame, total: int) -> DataFrame:
    """Corpus-wide counts of each shard's bigrams, in the order in which the blocks sent them.

    One row per shard also holds, per history, how many bigrams have each small
    count (``few``) and the unigram share of its seen words (``lower``), and how
    many bigrams of the shard have each count.  ``total`` is the denominator of
    unigram probabilities.
    """

    def count(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_numpy()
        column = lambda name: [unpack(x.as_py(), n) for x, n in zip(table[name], sizes)]
        word = np.concatenate([np.cumsum(x) for x in column("word")])
        before, times, n = (np.concatenate(column(c)) for c in ("before", "times", "n"))
        order = np.lexsort((word, before))
        word, before = word[order], before[order]
        new = (np.diff(word, prepend=-1) != 0) | (np.diff(before, prepend=-1) != 0)
        pair, first = np.cumsum(new) - 1, np.flatnonzero(new)
        r = np.bincount(pair, n[order]).astype(np.int64)
        back = np.empty_like(order)
        back[order] = r[pair]
        seen = r > 0
        histories, owner = np.unique(before[first][seen], return_inverse=True)
        lower = np.bincount(owner, (times[order][first][seen] + 1) / total, len(histories))
        r = r[seen]
        few = np.column_stack([np.bincount(owner, r == k, len(histories)) for k in range(1, DISCOUNTED + 1)])
        of_counts = np.bincount(np.minimum(r, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
        blank = [None] * (len(sizes) - 1)
        return pa.table({
            "block": table["block"], "shard": table["shard"], "size": table["size"],
            "counts": pa.array([pack(x) for x in np.split(back, np.cumsum(sizes)[:-1])], pa.binary()),
            "histories": pa.array([histories, *blank], pa.list_(pa.int64())), "few": pa.array([few.ravel(), *blank], pa.list_(pa.float64())),
            "lower": pa.array([lower, *blank], pa.list_(pa.float64())), "of_counts": pa.array([of_counts, *blank], pa.list_(pa.int64()))})

    return pairs.groupBy("shard").applyInArrow(count, (
        "block long, shard long, size long, counts binary, histories array<long>, few array<double>, lower array<double>, of_counts array<long>"))


def good_turing(of_counts: list[int]) -> np.ndarray:
    """Discount factors of the counts 1, 2, ...; a fixed half count where the corpus is too small to tell."""
    n, k = np.array(of_counts, float), len(of_counts) - 1
    r = np.arange(1, k + 1)
    if (n > 0).all() and (limit := (k + 1) * n[k] / n[0]) < 1:
        factors = ((r + 1) * n[1:] / n[:-1] / r - limit) / (1 - limit)
        if ((factors > 0) & (factors < 1)).all():
            return factors
    return (r - 0.5) / r


def backoff_weights(counted: DataFrame, words: DataFrame, factors: np.ndarray) -> DataFrame:
    """``number`` and ``weight`` (log10) of every history, and what to add to its uses (``more``).

    The discounts free a share of a history's uses for the words not seen after
    it.  Where no count is small enough to be discounted, one more use is assumed
    and left to these words.
    """
    freed = (1 - factors) * np.arange(1, DISCOUNTED + 1)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for histories, few, lower in zip(*batch.columns):
                free = few.values.to_numpy().reshape(-1, DISCOUNTED) @ freed
                yield pa.record_batch([histories.values, pa.array(free), lower.values], ["number", "free", "lower"])

    parts = counted.where("histories is not null").select("histories", "few", "lower").mapInArrow(shares, "number long, free double, lower double")
    whole = parts.groupBy("number").agg(F.sum("free").alias("free"), F.sum("lower").alias("lower"))
    one_more = F.when(F.col("free") > 0, 0).otherwise(1)
    weighed = (whole.join(words, "number")
               .select("number", one_more.cast("long").alias("more"), (F.col("times") + one_more).alias("uses"), (F.col("free") + one_more).alias("free"), "lower"))
    return weighed.select("number", "more", F.log10(F.col("free") / F.col("uses") / F.greatest(1 - F.col("lower"), F.lit(1e-300))).alias("weight"))


def weights_of_blocks(numbered: DataFrame, weights: DataFrame, shards: int) -> DataFrame:
    """``block`` and ``weights``: what its words add to their uses, and their backoff weights, from every shard."""

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("number")
        numbers, *values = (known[c].to_numpy() for c in ("number", "more", "weight"))
        values = [np.append(x, 0) for x in values]
        more, weight = [], []
        for packed, size in zip(asked["number"], asked["size"].to_pylist()):
            wanted = unpack(packed.as_py(), size)
            at = np.searchsorted(numbers, wanted)
            at[np.append(numbers, -1)[at] != wanted] = len(numbers)  # no history of the training text
            more.append(pack(values[0][at]))
            weight.append(pack(values[1][at].view("i8")))
        return pa.table({"block": asked["block"], "size": asked["size"], "positions": asked["positions"], "more": pa.array(more, pa.binary()), "weight": pa.array(weight, pa.binary())})

    asked = numbered.select("shard", "block", "size", "positions", "number").groupBy("shard")
    known = weights.withColumn("shard", F.col("number") % shards).groupBy("shard")
    answers = asked.cogroup(known).applyInArrow(answer, "block long, size long, positions binary, more binary, weight binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("size", "positions", "more", "weight")).alias("weights"))


def evaluate(blocks: DataFrame, shards: int, total: int, factors: np.ndarray) -> DataFrame:
    """Score the tokens of every block that has its bigram counts and backoff weights; sum them per document."""
    discount = np.concatenate([[1.0], factors, [1.0]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, counts, refs, number, times, parts, weights = (batch.column(c)[i] for c in range(7))
                counts, number, times = (x.values.to_numpy() for x in (counts, number, times))
                refs = bpe.unpack_numbers(refs.as_py(), int(counts.sum()))
                pairs = BlockPairs(refs, number, times, shards)
                r = np.zeros(len(pairs.word), np.int64)
                if parts := parts.as_py():
                    r[pairs.order] = np.concatenate([unpack(p["counts"], p["size"]) for p in sorted(parts, key=lambda p: p["shard"])])
                more, weight = gather(weights.as_py(), more="i8", weight="f8")
                uses = np.maximum(times + more, 1)
                unigram = np.log10((times + 1) / total)
                seen = np.log10(np.maximum(r, 1) * discount[np.minimum(r, DISCOUNTED + 1)] / uses[pairs.before])
                of_pair = np.where(r > 0, seen, weight[pairs.before] + unigram[pairs.word])
                starts = np.cumsum(counts) - counts  # every text has at least its end token
                per_doc = lambda x: np.add.reduceat(x, starts)
                yield pa.record_batch(
                    [doc_ids.values, pa.array(counts.astype(np.int64)), pa.array(per_doc((times > 0)[refs].astype(np.int64))),
                     pa.array(per_doc(unigram[refs])), pa.array(per_doc(of_pair[pairs.of_token]))],
                    ["id", "n_tokens", "n_known", "base_score", "score"])

    return blocks.select("doc_ids", "counts", "refs", "number", "times", "parts", "weights").mapInArrow(
        run, "id long, n_tokens long, n_known long, base_score double, score double")


def score(docs: DataFrame, folds: int = 7, fold: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by a model of the documents outside the held-out fold."""
    spark = docs.sparkSession
    path, numbered_path = work_path(spark, "token-blocks"), work_path(spark, "numbered-blocks")
    token_blocks(docs, folds, fold, id_col, text_col).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    words, size = blocks.select(F.sum(F.size("words")), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    word_shards, shards = (words or 0) // SHARD_WORDS + 1, (size or 0) // SHARD_TOKENS + 11
    named = pin(number_words(deal(blocks.select("block", "words", F.col("train").alias("counts")), word_shards), word_shards))
    totals = named.where("totals IS NOT NULL").select("shard", F.posexplode("totals").alias("rank", "times"))
    learned, distinct = totals.select(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    total = learned + distinct + 1
    numbered_blocks(blocks, named).write.option("compression", "zstd").parquet(numbered_path)
    numbered = spark.read.schema(NUMBERED).parquet(numbered_path)

    counted = pin(count_shards(bigrams(numbered, shards, folds, fold), total))
    factors = good_turing([n or 0 for n in counted.select(*[F.sum(F.col("of_counts")[i]) for i in range(DISCOUNTED + 1)]).first()])
    parts = counted.groupBy("block").agg(F.collect_list(F.struct("shard", "size", "counts")).alias("parts"))
    numbers = totals.select((F.col("shard") + F.col("rank").cast("long") * word_shards).alias("number"), "times")
    weights = weights_of_blocks(named, backoff_weights(counted, numbers, factors), word_shards)
    held = F.coalesce(F.crc32(F.col("id").cast("string")) % folds == fold, F.lit(False))
    return evaluate(numbered.join(parts, "block", "left").join(weights, "block"), shards, total, factors).select(
        F.col("id").alias(id_col), held.alias("held_out"), "n_tokens", "n_known",
        F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")
