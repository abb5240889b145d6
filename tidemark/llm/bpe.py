"""BPE encoding through a table of distinct words, and decoding through the vocabulary.

Word splitting turns documents into blocks: the block's distinct words, and every
document as numbers of those words.  The blocks' words are dealt to shards by
word, so each distinct word of the corpus is encoded once; its ids go back to the
blocks, where each document's word numbers are replaced by ids.

``encode`` treats a null text as empty and gives one row per input row, repeated
ids included; a document without words has an empty id list.  Columns besides
the two named ones are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm import tokenizer as tk
from tidemark.llm.words import SHARD_WORDS, deal, positions, words_of
from tidemark.session import work_path

BLOCK_CHARS = 24_000_000  # characters of a block: its documents are assembled in one go
OUT_IDS = 1_000_000  # ids per batch returned to Spark

BLOCKS = "block long, words array<string>, doc_ids array<long>, counts array<int>, refs binary"


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress unsigned 32-bit numbers, most of which are small, by byte planes."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(packed: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(packed, decompressed_size=4 * count, codec="zstd", asbytes=True) if count else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel()


class WordBlock:
    """Words of documents gathered until they make a block.

    ``split`` turns texts into fingerprints, symbols, starts, ends and words per text.
    """

    def __init__(self, split: Callable) -> None:
        self.split, self.ids, self.counts, self.parts, self.chars = split, [], [], [], 0

    def add(self, ids: list, texts: list[str]) -> None:
        hashes, symbols, starts, ends, counts = self.split(texts)
        codes, found = pd.factorize(hashes)
        at = np.zeros(len(found), np.int64)
        at[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        self.ids += ids
        self.counts += counts.tolist()
        self.parts.append((codes, found, tx.cut(symbols, starts[at], ends[at])))
        self.chars += len(symbols)

    def finish(self, special: list[str]) -> tuple[list[str], np.ndarray]:
        """The distinct words, frequent ones first, and all words as numbers of these."""
        codes, found = pd.factorize(np.concatenate([p[1] for p in self.parts]))
        words, last = np.empty(len(found), object), 0
        refs = []
        for mine, hashes, texts in self.parts:
            here = codes[last:last + len(hashes)]
            words[here] = tx.cut_words(texts, special)
            refs.append(here[mine])
            last += len(hashes)
        refs = np.concatenate(refs)
        order = np.argsort(-np.bincount(refs, minlength=len(found)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        return words[order].tolist(), rank[refs]

    def row(self, number: int, special: list[str]) -> pa.RecordBatch:
        words, refs = self.finish(special)
        row = [[number], [words], [self.ids], [self.counts], [pack_numbers(refs)]]
        types = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.record_batch([pa.array(v, t) for v, t in zip(row, types)], ["block", "words", "doc_ids", "counts", "refs"])


def word_blocks(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str) -> DataFrame:
    """Split documents into blocks of word numbers with the distinct words of each block."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number = tk.load(tokenizer_path), TaskContext.get().partitionId() << 32
        block, special = WordBlock(tokenizer.words), list(tokenizer.special)
        for batch in batches:
            texts, ids = batch.column(1), batch.column(0).to_pylist()
            for first, last in tx.slices(texts.to_pylist()):
                block.add(ids[first:last], texts[first:last].to_pylist())
                if block.chars >= BLOCK_CHARS:
                    yield block.row(number, special)
                    block, number = WordBlock(tokenizer.words), number + 1
        if block.ids:
            yield block.row(number, special)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(split, BLOCKS)


def encode_words(dealt: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each distinct word of every shard once; return its ids to all blocks that have it."""

    def encode(rows: pa.Table) -> pa.Table:
        tokenizer = tk.load(tokenizer_path)
        refs, distinct = words_of(rows)
        special = tokenizer.special
        ids = [[special[word]] if word in special else tokenizer.encode_word(word) for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat, begin = np.fromiter((i for x in ids for i in x), np.int64, int(sizes.sum())), np.cumsum(sizes) - sizes
        out = []
        for block, packed, mine in zip(rows["block"].to_pylist(), rows["positions"], np.split(refs, np.cumsum(rows["size"].to_numpy())[:-1])):
            mine_ids = flat[tx.ragged(begin[mine], sizes[mine])]
            out.append((block, len(mine), len(mine_ids), pack_numbers(positions(packed.as_py(), len(mine))), pack_numbers(sizes[mine]), pack_numbers(mine_ids)))
        types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out), types)], ["block", "n_words", "n_ids", "positions", "sizes", "ids"])

    return dealt.groupBy("shard").applyInArrow(encode, "block long, n_words int, n_ids int, positions binary, sizes binary, ids binary")


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            doc_ids, counts, refs, parts = (batch.column(c)[i] for c in range(4))
            counts = counts.values.to_numpy()
            refs = unpack_numbers(refs.as_py(), int(counts.sum())).astype(np.int64)
            sizes = begin = flat = np.zeros(0, np.int64)
            if parts := parts.as_py():
                positions, sizes_of, flat = (np.concatenate([unpack_numbers(p[c], p[n]) for p in parts]).astype(np.int64)
                                             for c, n in (("positions", "n_words"), ("sizes", "n_words"), ("ids", "n_ids")))
                sizes, begin = np.zeros((2, len(positions)), np.int64)
                sizes[positions] = sizes_of
                begin[positions] = np.cumsum(sizes_of) - sizes_of
            word_ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            first = 0
            while first < len(counts):
                last = max(first + 1, int(np.searchsorted(word_ends, word_ends[first] + OUT_IDS, "right")) - 1)
                mine = refs[word_ends[first]:word_ends[last]]
                ends = np.concatenate([[0], np.cumsum(sizes[mine])])[word_ends[first:last + 1] - word_ends[first]]
                ids = flat[tx.ragged(begin[mine], sizes[mine])].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.record_batch([doc_ids.values[first:last], lists], ["id", "ids"])
                first = last


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document: ``id_col`` and ``ids`` (array<int>)."""
    spark = docs.sparkSession
    path = work_path(spark, "word-blocks")
    word_blocks(docs, tokenizer_path, id_col, text_col).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    total = blocks.select(F.sum(F.size("words"))).first()[0] or 0
    dealt = deal(blocks.select("block", "words", F.array().cast("array<int>").alias("counts")), total // SHARD_WORDS + 1)
    parts = (encode_words(dealt, tokenizer_path)
             .groupBy("block").agg(F.collect_list(F.struct("n_words", "n_ids", "positions", "sizes", "ids")).alias("parts")))
    return (blocks.drop("words").join(parts, "block", "left")
            .select("doc_ids", "counts", "refs", F.coalesce("parts", F.array()).alias("parts"))
            .mapInArrow(_assemble, "id long, ids array<int>").withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the decoded text of an id list: each id's vocabulary piece, joined by spaces.

    The vocabulary has a fixed size, so the id-to-piece join is a lookup in a
    constant array.  Null and empty lists give an empty text.
    """
    tokenizer = tk.load(tokenizer_path).tokenizer
    vocabulary = json.dumps([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
    pieces = F.from_json(F.lit(vocabulary), "array<string>")
    return encoded.withColumn(out_col, F.concat_ws(" ", F.transform(ids_col, lambda i: pieces[i])))
