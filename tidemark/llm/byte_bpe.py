"""Byte-level BPE of texts of any length by a tree of joined halves.

A text is cut in half until its parts are short, the parts are encoded on their
own, and neighbours are joined going up.  A join encodes a small window around
the seam anew.  The tokens on either side of the window stay if its edge is one of

* a cut: a place where every match of the split pattern ends, whatever surrounds it;
* a place within one match whose two adjacent tokens encode to themselves when
  taken together.  A token sequence of which this holds for all neighbours is the
  encoding of its text: merges happen in the order of their ranks, so the first
  one across an edge would also happen in the text of the two tokens alone.

Otherwise the window grows to the left or moves on to the right.  Ids alone carry
all that a join needs, so the halves of a very long text can be encoded by
different tasks.  Decoding joins the bytes of the halves.

A null text is empty and has no ids.  Every input row gives one row, repeated ids
and rows included; columns besides the two named ones are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
SEGMENT_CHARS = 1 << 20  # texts beyond this length are encoded by several tasks
OUT_IDS = 1_000_000  # ids per batch returned to Spark
OUT_ROWS = 1000  # documents decoded at a time
NEAR_TOKENS = 24  # tokens searched for a cut before an edge within a match will do
KINDS = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}


class ByteTokenizer:
    """Encodes texts by a file of ranks, and joins encodings of neighbouring texts."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        build = lambda name, pattern, known: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=known, special_tokens={})
        single = {bytes([b]): b for b in range(256)}
        self.ranks, self.encode_short = ranks, build("ranks", PATTERN, ranks).encode_ordinary
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.pieces[rank] = token
        self.matchers = {kind: build(kind, pattern, single).encode_ordinary for kind, pattern in KINDS.items()}
        self.kinds: dict[str, str] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self.encode_short(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two texts in a row, from the encodings of each."""
        begin, reach = 0, NEAR_TOKENS  # right[begin:] is still to be joined
        while left and begin < len(right):
            first, cut = self._edge(left, len(left), -1, reach, 0)
            last, end_cut = self._edge(right, begin, 1, NEAR_TOKENS, begin)
            window = self.encode_short(self.decode(left[first:] + right[begin:last]).decode())
            if not cut and not self._stay_apart(left[first - 1], window[0]):
                reach *= 2
                continue
            left[first:] = window
            begin, reach = last, NEAR_TOKENS
            if end_cut or self._stay_apart(window[-1], right[last]):
                break
        return left + right[begin:]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.pieces[i] for i in ids])

    def _edge(self, ids: list[int], seam: int, step: int, reach: int, start: int) -> tuple[int, bool]:
        """The nearest usable edge from ``seam`` on, and whether it is a cut; the ends of ``ids`` are cuts."""
        at = seam + step
        while start < at < len(ids):
            before = self.decode(ids[max(start, at - 12):at])
            after = self.decode(ids[at:at + 4])
            if after[0] & 0xC0 != 0x80:  # the edge does not divide a character
                before, after = before.decode(errors="ignore")[-3:], after.decode(errors="ignore")[:1]
                kind, next_kind = self._kind(before[-1]), self._kind(after)
                if kind != next_kind and kind != "space" and (before[-1] != "'" or next_kind == "space"):
                    return at, True
                if abs(at - seam) >= reach and len(before) == 3 and "'" not in before + after and {next_kind} == set(map(self._kind, before)):
                    return at, False
            at += step
        return at, True

    def _kind(self, character: str) -> str:
        """Class of a character by the library's own Unicode tables."""
        if character not in self.kinds:
            self.kinds[character] = next((kind for kind, match in self.matchers.items() if match(character)), "other")
        return self.kinds[character]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row, within one match, encode to themselves."""
        if (left, right) not in self.fits:
            parts = [bytes([b]) for b in self.pieces[left] + self.pieces[right]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, len(self.pieces)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == len(self.pieces):
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.fits[left, right] = parts == [self.pieces[left], self.pieces[right]]
        return self.fits[left, right]


@cache
def load(path: str) -> ByteTokenizer:
    """One tokenizer per Python worker."""
    return ByteTokenizer(path)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """Token ids of every document: ``id_col`` and ``ids`` (array<int>)."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(ranks_path)
        for batch in batches:
            first, ids, size = 0, [], 0
            for last, text in enumerate(batch["text"], 1):
                ids.append(np.array(tokenizer.encode(text.as_py()), np.int32))  # lists of Python numbers take nine times the memory
                size += len(ids[-1])
                if size >= OUT_IDS or last == len(batch):
                    yield pa.record_batch([*batch.slice(first, last - first).columns[:-1], pa.array(ids, pa.list_(pa.int32()))], [*batch.schema.names[:-1], "ids"])
                    first, ids, size = last, [], 0

    def reduce(table: pa.Table) -> pa.Table:
        tokenizer, parts = load(ranks_path), table.sort_by("segment")["ids"].to_pylist()
        while len(parts) > 1:
            parts = [tokenizer.join(*pair) if len(pair) == 2 else pair[0] for pair in (parts[i:i + 2] for i in range(0, len(parts), 2))]
        return pa.table({"id": table["id"][:1], "copies": table["copies"][:1], "ids": pa.array(parts, pa.list_(pa.int32()))})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > segment_chars
    segment = lambda i: F.substring("text", i * segment_chars + 1, F.lit(segment_chars))
    segments = (rows.where(is_long).groupBy("id", "text").agg(F.count("*").alias("copies"))
                .select("id", F.sha2("text", 256).alias("of_text"), "copies",
                        F.posexplode(F.transform(F.sequence(F.lit(0), F.ceil(F.length("text") / segment_chars).cast("int") - 1), segment)).alias("segment", "text"))
                .repartition("id", "of_text", "segment"))
    joined = (segments.mapInArrow(leaves, "id long, of_text string, copies long, segment int, ids array<int>")
              .groupBy("id", "of_text").applyInArrow(reduce, "id long, copies long, ids array<int>")
              .select("id", "ids", F.explode(F.sequence(F.lit(1), "copies"))).select("id", "ids"))
    short = rows.where(~is_long).mapInArrow(leaves, "id long, ids array<int>")
    return short.unionAll(joined).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the bytes that an id list stands for; null and empty lists give no bytes."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(load(ranks_path).pieces, pa.large_binary())
        for batch in (whole.slice(i, OUT_ROWS) for whole in batches for i in range(0, len(whole), OUT_ROWS)):
            lists = batch[ids_col]
            sizes = np.array(lists.value_lengths().fill_null(0))
            found = known.take(lists.flatten())
            ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) if len(found) else np.zeros(1, np.int64)
            data = found.buffers()[2] if len(found) else pa.py_buffer(b"")
            bounds = pa.array(ends[np.concatenate([[0], np.cumsum(sizes)])])
            text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, bounds.buffers()[1], data])
            yield batch.append_column(out_col, text.cast(pa.binary()))

    return encoded.mapInArrow(pieces, encoded.withColumn(out_col, F.lit(b"")).schema)
