"""Removal of byte strings that an earlier document already holds.

Every window of ``LENGTH`` bytes is assigned to an anchor, the run of ``GRAM``
bytes in it with the smallest fingerprint.  Equal windows have equal anchors, so
a repeat can only lie where an anchor occurs in several documents:

1. anchors are grouped by fingerprint to find those that documents share;
2. the stretches of text around shared anchors are dealt to shards by anchor;
3. each shard sorts the stretches' suffixes, computes their common prefixes, and
   scans the resulting interval tree with a stack.  An interval whose members
   differ in the byte before them is a maximal repeat; all its occurrences in
   later documents are reported.

Text that very many documents hold does not pile up in a shard.  Each slice of
documents settles what it can by itself: an anchor or a stretch is sent to its
shard for one or two documents of the slice, whatever the number that hold it.
A stretch that repeats itself in a run, such as a row of dashes, is sent once.

A repeat longer than a stretch is reported as overlapping pieces, which add up
when spans are merged.  Texts are whole UTF-8; null is empty.  A null id counts as
larger than any other.  Rows of equal id do not remove each other's text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as tx

LENGTH = 50
GRAM = 20
SHARD_BYTES = 16_000_000  # bytes of text per shard of anchors
CHUNK = 1 << 20
WIDTH = 2 * LENGTH - GRAM + 4  # a stretch is at most 2 * LENGTH - GRAM bytes long
LAST = (1 << 63) - 1


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: its fingerprint and position, first window, last window and reach.

    ``data`` holds the bytes of all texts and ``ends`` their ends; no window crosses one.
    Where equal stretches follow each other, as in periodic text, the first stands for
    all, and ``reach`` is the distance to the last.
    """
    out, mask = [], np.uint64((1 << 22) - 1)
    span = LENGTH - GRAM + 1
    for begin in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        part = data[begin:begin + CHUNK + LENGTH - 1]
        at = np.arange(len(part) - GRAM + 1)
        grams = tx.fingerprints(part, at, at + GRAM, tx.symbol_values())
        changes = np.cumsum(np.diff(part, prepend=part[:1]) != 0)
        flat = changes[GRAM - 1:] == changes[:len(at)]  # one byte over and over: common, so the last choice
        grams = (grams >> np.uint64(1)) | (flat.astype(np.uint64) << np.uint64(63))
        least, reach = (grams & ~mask) | at.astype(np.uint64), 1  # of equal fingerprints the first counts
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < span:
            least = np.minimum(least[:reach - span], least[span - reach:])
        windows = np.arange(len(least))
        owner = np.searchsorted(ends, begin + windows, "right")
        whole = ends[owner] - begin - windows >= LENGTH
        new = (np.diff(least, prepend=~least[:1]) != 0) | (np.diff(owner, prepend=-1) != 0)
        first = np.flatnonzero(new & whole)
        change = np.append(np.flatnonzero(new | ~whole), len(least))
        last = change[np.searchsorted(change, first, "right")] - 1
        anchor = (least[first] & mask).astype(np.int64)
        found, head = grams[anchor], np.ones(len(first), bool)
        again = 1 + np.flatnonzero((found[1:] == found[:-1]) & (first[1:] == last[:-1] + 1) & (owner[first[1:]] == owner[first[:-1]]))
        if len(again):
            both = np.concatenate([again, again - 1])
            prints = tx.fingerprints(part, first[both], last[both] + LENGTH, tx.symbol_values())
            head[again] = prints[:len(again)] != prints[len(again):]
        heads = np.flatnonzero(head)
        reach = first[np.append(heads[1:], len(first)) - 1] - first[heads] if len(heads) else heads
        out.append((found[heads], begin + anchor[heads], begin + first[heads], begin + last[heads], reach))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), *np.zeros((4, 0), np.int64))


def _bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [t.encode("utf-8") for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts], dtype=np.int64)


def _squeeze(values: np.ndarray) -> bytes:
    """The values, compressed for the way between tasks, after their size in bytes.

    Numbers travel as steps from one to the next, the first bytes of all steps first.
    """
    size = values.nbytes
    if values.itemsize > 1:
        steps = np.diff(values, prepend=values.dtype.type(0))
        values = steps.view(np.uint8).reshape(-1, values.itemsize).T
    return size.to_bytes(8, "little") + pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _release(packed: bytes, kind: type = np.uint8) -> np.ndarray:
    """What :func:`_squeeze` compressed."""
    size, kind = int.from_bytes(packed[:8], "little"), np.dtype(kind)
    data = np.frombuffer(pa.decompress(packed[8:], decompressed_size=size, codec="zstd", asbytes=True) if size else b"", np.uint8)
    if kind.itemsize == 1:
        return data
    return np.cumsum(np.ascontiguousarray(data.reshape(kind.itemsize, -1).T).view(kind).ravel(), dtype=kind)


def _marks(anchors: np.ndarray) -> np.ndarray:
    """Half of each fingerprint, enough to tell the anchors of one shard apart.

    Two that fall together only cause a needless comparison of their texts.
    """
    return (tx.mix(anchors) >> np.uint64(32)).astype(np.uint32)


def _deal(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys of each shard."""
    shard = (tx.mix(keys) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    found, at = np.unique(shard[order], return_index=True)
    return zip(found.tolist(), np.split(order, at[1:]))


def _equal_texts(text: bytes, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each of the joined texts, the distinct texts, and the smallest document of each."""
    ends = np.cumsum(sizes).tolist()
    codes, distinct = pd.factorize(np.array([text[a:b] for a, b in zip([0, *ends], ends)], object))
    first_docs = np.full(len(distinct), LAST)
    np.minimum.at(first_docs, codes, docs)
    return codes, distinct, first_docs


def shared_anchors(rows: DataFrame, shards: int) -> DataFrame:
    """``doc``, ``text_key`` and first position of each anchor that another document has.

    Of the documents of a slice that hold an anchor, only the smallest and the largest
    are compared with other slices.  Those in between share it in any case; they take
    the shards from ``shards`` on, which compare nothing.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            for a, b in tx.slices(texts, 8 * tx.SLICE_CHARS):
                data, ends = _bytes(texts[a:b])
                anchors, places, *_ = stretches(data, ends)
                owner = np.searchsorted(ends, places, "right")
                once = ~pd.DataFrame({"owner": owner, "anchor": anchors}).duplicated().to_numpy()
                anchors, places, owner = anchors[once], places[once], owner[once]
                places, doc, key = places - np.concatenate([[0], ends])[owner], docs[a:b][owner], keys[a:b][owner]
                same = pd.Series(doc).groupby(anchors)
                between = (doc != same.transform("min").to_numpy()) & (doc != same.transform("max").to_numpy())
                ask, known = np.flatnonzero(~between), np.flatnonzero(between)
                parts = [(s, _marks(anchors[ask[i]]).tobytes(), ask[i]) for s, i in _deal(anchors[ask], shards)]
                if len(known):
                    parts.append((shards + int(keys[a]) % shards, b"", known))
                out = [(s, sent, *map(_squeeze, (doc[i], key[i], places[i].astype(np.int32)))) for s, sent, i in parts]
                if out:
                    yield pa.record_batch([pa.array(c) for c in zip(*out)], ["shard", "anchors", "docs", "keys", "places"])

    def find(table: pa.Table) -> pa.Table:
        parts = []
        for row in table.to_batches(max_chunksize=64):
            for _, anchors, docs, keys, places in zip(*(c.to_pylist() for c in row.columns)):
                parts.append((np.frombuffer(anchors, np.uint32), _release(docs, np.int64), _release(keys, np.int64), _release(places, np.int32)))
        anchors, docs, keys, places = (np.concatenate(c) for c in zip(*parts))
        keep = np.ones(len(docs), bool)
        if table["shard"][0].as_py() < shards:
            codes = pd.factorize(anchors)[0]
            one = np.zeros(codes.max() + 1 if len(codes) else 0, np.int64)
            one[codes] = docs
            several = np.zeros(len(one), bool)
            several[codes[docs != one[codes]]] = True
            keep = several[codes]
        found = pd.DataFrame({"doc": docs[keep], "text_key": keys[keep], "place": places[keep]}).sort_values(["doc", "text_key"])
        new = np.flatnonzero((found[["doc", "text_key"]].diff() != 0).any(axis=1))
        cuts = np.append(new, len(found)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(found["place"].to_numpy()))
        return pa.table({"doc": found["doc"].to_numpy()[new], "text_key": found["text_key"].to_numpy()[new], "places": lists})

    packed = rows.mapInArrow(emit, "shard long, anchors binary, docs binary, keys binary, places binary")
    return packed.groupBy("shard").applyInArrow(find, "doc long, text_key long, places array<int>")


def maximal_repeats(texts: list[bytes], first_docs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Maximal repeats of ``LENGTH`` bytes or more among distinct stretches.

    Yields the occurrences (stretches and offsets), the common length and the
    smallest first document of each group.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(WIDTH), np.uint8)
    data = np.where(data == 0, np.uint8(254), data)  # 0 fills up short suffixes; 254 is in no UTF-8 text
    begin, starts = np.cumsum(sizes) - sizes, np.maximum(sizes - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(texts)), starts)
    offset = tx.ragged(np.zeros(len(texts), np.int64), starts)
    rest, place = sizes[owner] - offset, begin[owner] + offset
    suffixes = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[place].copy()
    suffixes[np.arange(WIDTH) >= rest[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{WIDTH}").ravel(), kind="stable")
    suffixes = suffixes[order]
    owner, offset, rest, place = owner[order], offset[order], rest[order], place[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(1), differ.argmax(1), WIDTH)
    common = np.minimum(common, np.minimum(rest[1:], rest[:-1]))
    before = np.where(offset > 0, data[place - 1].astype(np.int64), -1)  # -1: the members differ, or may differ
    docs = first_docs[owner]
    stack: list[list[int]] = []  # common length, first member, smallest document, byte before all members
    where = np.flatnonzero(common >= LENGTH)
    for i in np.unique(np.concatenate([where, where + 1])).tolist():
        length = int(common[i]) if i < len(common) and common[i] >= LENGTH else 0
        left, doc, byte = i, int(docs[i]), int(before[i])
        while stack and stack[-1][0] > length:
            top = stack.pop()
            doc, byte = min(doc, top[2]), byte if byte == top[3] else -1
            left = top[1]
            if byte == -1:
                yield owner[left:i + 1], offset[left:i + 1], top[0], doc
        if not length:
            continue
        if stack and stack[-1][0] == length:
            stack[-1][2], stack[-1][3] = min(stack[-1][2], doc), byte if byte == stack[-1][3] else -1
        else:
            stack.append([length, left, doc, byte])


def repeat_groups(keyed: DataFrame, text_col: str, anchors: DataFrame, shards: int) -> DataFrame:
    """Document, start and length of all text that an earlier document has.

    A stretch that an earlier document of the same slice has as well is settled there;
    its span takes the shards from ``shards`` on, which compare nothing.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            for a, b in tx.slices(texts, 8 * tx.SLICE_CHARS):
                data, ends = _bytes(texts[a:b])
                found, places, first, last, reach = stretches(data, ends)
                owner, begins = np.searchsorted(ends, first, "right"), np.concatenate([[0], ends])
                wanted = [np.concatenate([np.asarray(p.as_py(), np.int64) for p in batch.column(3)[i].values]) + begins[i - a] for i in range(a, b)]
                keep = np.isin(found, found[np.isin(places, np.concatenate(wanted))])
                found, first, last, reach, owner = found[keep], first[keep], last[keep], reach[keep], owner[keep]
                sizes, doc, key, starts = last - first + LENGTH, docs[a:b][owner], keys[a:b][owner], first - begins[owner]
                out, settled = [], np.zeros(len(found), bool)
                for s, i in _deal(found, shards):
                    codes, _, first_docs = _equal_texts(data[tx.ragged(first[i], sizes[i])].tobytes(), sizes[i], doc[i])
                    settled[i] = doc[i] > first_docs[codes]
                    i = i[~settled[i]]
                    out.append((s, *map(_squeeze, (_marks(found[i]), doc[i], key[i], starts[i], sizes[i], reach[i], data[tx.ragged(first[i], sizes[i])]))))
                if settled.any():
                    i = np.flatnonzero(settled)
                    stop = starts[i] + sizes[i] + reach[i]
                    new = np.append(True, (owner[i[1:]] != owner[i[:-1]]) | (starts[i[1:]] > stop[:-1]))
                    stop, i = stop[np.append(np.flatnonzero(new)[1:], len(i)) - 1], i[new]
                    none = np.zeros(0, np.int64)
                    out.append((shards + int(keys[a]) % shards, *map(_squeeze, (none.astype(np.uint32), doc[i], key[i], starts[i], stop - starts[i], none, none))))
                if out:
                    yield pa.record_batch([pa.array(c) for c in zip(*out)], ["shard", "anchors", "docs", "keys", "starts", "sizes", "reach", "texts"])

    def scan(table: pa.Table) -> pa.Table:
        parts, texts = [], []
        for row in table.to_batches(max_chunksize=64):
            for _, marks, *numbers, text in zip(*(c.to_pylist() for c in row.columns)):
                parts.append([_release(marks, np.uint32), *(_release(n, np.int64) for n in numbers)])
                texts.append(_release(text).tobytes())
        anchors, docs, keys, starts, sizes, reach = (np.concatenate(c) for c in zip(*parts))
        if table["shard"][0].as_py() >= shards:
            return pa.table({"doc": docs, "text_key": keys, "start": starts, "length": sizes})
        codes, distinct, first_docs = _equal_texts(b"".join(texts), sizes, docs)
        anchor_of = np.zeros(len(distinct), np.uint32)
        anchor_of[codes] = anchors
        later = docs > first_docs[codes]  # a whole stretch that an earlier document has as well
        out = [(docs[later], keys[later], starts[later], (sizes + reach)[later])]
        own = np.flatnonzero(~later)  # where else could a stretch's first document have its text from?
        own = own[np.argsort(codes[own], kind="stable")]
        at = np.searchsorted(codes[own], np.arange(len(distinct) + 1))
        several = pd.Series(anchor_of).duplicated(keep=False).to_numpy()
        mixed = np.flatnonzero(several)
        for members, offsets, length, doc in maximal_repeats(distinct[mixed].tolist(), first_docs[mixed]) if len(mixed) else ():
            members = mixed[members]
            new = first_docs[members] > doc
            members, offsets = members[new], offsets[new]
            times = at[members + 1] - at[members]
            rows_of = own[tx.ragged(at[members], times)]
            out.append((docs[rows_of], keys[rows_of], starts[rows_of] + np.repeat(offsets, times), length + reach[rows_of]))
        return pa.table(dict(zip(("doc", "text_key", "start", "length"), (np.concatenate(c) for c in zip(*out)))))

    chosen = keyed.join(anchors.groupBy("doc", "text_key").agg(F.collect_list("places").alias("places")), ["doc", "text_key"])
    # Every column is looked at, so that this join and the last one of all share one shuffle of the documents.
    columns = F.array(*[F.col(c).isNull() for c in keyed.columns])
    packed = chosen.select("doc", "text_key", F.coalesce(text_col, F.lit("")), "places", columns).mapInArrow(emit, "shard long, anchors binary, docs binary, keys binary, starts binary, sizes binary, reach binary, texts binary")
    return packed.groupBy("shard").applyInArrow(scan, "doc long, text_key long, start long, length long")


def _merge(spans: list) -> Iterator[tuple[int, int]]:
    """Sorted, disjoint and not touching spans that cover the same bytes."""
    begin = end = None
    for start, length in sorted(map(tuple, spans)):
        if end is None or start > end:
            if end is not None:
                yield begin, end
            begin, end = start, start + length
        else:
            end = max(end, start + length)
    if end is not None:
        yield begin, end


def _whole(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans without the characters they cover in part."""
    out = []
    for a, b in spans:
        while a < len(data) and data[a] & 0xC0 == 0x80:
            a += 1
        while b < len(data) and data[b] & 0xC0 == 0x80:
            b -= 1
        if a < b:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """All columns of ``docs`` plus ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``whole_characters``, characters covered in part stay, so ``kept`` is valid UTF-8.
    """
    total = docs.select(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    shards = ceil(total / SHARD_BYTES) + 11
    names = [f"column{i}" for i in range(len(docs.columns))]
    id_name, text_name = (names[docs.columns.index(c)] for c in (id_col, text_col))
    text = F.coalesce(text_name, F.lit(""))
    keyed = docs.toDF(*names).select("*", F.coalesce(F.col(id_name).cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text).alias("text_key"))
    found = repeat_groups(keyed, text_name, shared_anchors(keyed.select("doc", "text_key", text.alias("text")), shards), shards)
    spans = found.groupBy("doc", "text_key").agg(F.collect_list(F.array("start", "length")).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data, last, parts, merged = text.encode("utf-8"), 0, [], list(_merge(found) if found is not None else ())
            for a, b in _whole(data, merged) if whole_characters else merged:
                parts.append(data[last:a])
                last = b
            kept = b"".join([*parts, data[last:]])
            out.append((kept, len(data), len(data) - len(kept), len(merged)))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = keyed.join(spans, ["doc", "text_key"], "left").select(*names, cut(text, "spans").alias("cut"))
    return joined.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)], "cut.*")


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each text cut down to what no earlier document holds."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = remove_repeats(rows, "id", "text", whole_characters=True)
    return cut.select(*[F.col("kept").cast("string").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
