"""Deals the distinct words of blocks to shards, packed, and brings what the shards find back to the blocks.

Every word of the corpus belongs to one shard, which sees it once for each block that
has it.  A block sends each shard one row with all its words there, so no shuffle
carries a row for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SHARD_WORDS = 400_000  # words, counted once for each block, that a shard gets on average
DEALT = "shard long, block long, size long, positions binary, words binary, counts binary"


def pack(numbers: np.ndarray, width: int = 8) -> bytes:
    """Compress whole numbers of ``width`` bytes by byte planes; the empty high planes cost next to nothing."""
    planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, count: int, width: int = 8) -> np.ndarray:
    raw = pa.decompress(packed, decompressed_size=width * count, codec="zstd", asbytes=True) if count else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(f"<i{width}").ravel()


def deal(blocks: DataFrame, shards: int) -> DataFrame:
    """Rows of ``DEALT`` from ``block``, ``words`` (array<string>) and ``counts`` (array<int>, a number for each word, or none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*batch.columns):
                words, counts = np.array(words.as_py(), object), counts.values.to_numpy()
                shard = pd.util.hash_array(words, categorize=False) % np.uint64(shards)
                order = np.argsort(shard, kind="stable")
                found, first = np.unique(shard[order], return_index=True)
                rows = []
                for s, mine in zip(found.tolist(), np.split(order, first[1:])):
                    text = "\n".join(words[mine]).encode()  # no word holds a line feed
                    rows.append((s, block.as_py(), len(mine), pack(np.diff(mine, prepend=0)), len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True), pack(counts[mine]) if len(counts) else b""))
                types = [pa.int64()] * 3 + [pa.binary()] * 3
                if rows:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["shard", "block", "size", "positions", "words", "counts"])

    return blocks.select("block", "words", "counts").mapInArrow(run, DEALT)


def words_of(rows: pa.Table) -> tuple[np.ndarray, list[str]]:
    """All words of a shard in a row, as numbers of its distinct words, and these."""
    parts = []
    for packed in rows["words"]:
        data = packed.as_py()
        text = pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True) if data[:8] != bytes(8) else b""
        parts.append(pa.array(text.decode().split("\n"), pa.string()))
    coded = pa.concat_arrays(parts).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def positions(packed: bytes, size: int) -> np.ndarray:
    """Where a shard's words lie in their block."""
    return np.cumsum(unpack(packed, size))
