"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import bpe, katz, near_duplicates, packing, pii, repeats, toxicity, vectors, warc

BASE = " ".join(f"word{i} and" for i in range(60))
TEXTS = [  # made up: copies, a near copy, a shared passage, personal data that belongs to nobody
    (1, BASE), (2, BASE), (3, BASE + " tail"), (4, "Other text. " + BASE[100:300] + " é end"), (5, None), (6, ""), (7, " \n"),
    (8, "It's 'retro <|endoftext|> ΣΑΣ a@b.co 4111 1111 1111 1111 +1 (372) 555-7739 or 1.2.3.4 999.1.1.1"),
    (9, "x" * 5000), (10, "ab " * 3000), (None, "no id here at all"), (2, BASE),
]
SCHEMA = "doc_id long, text string, row string, id string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", "i", "s") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def same(got, wanted):
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_encode_and_decode_equal_the_tokenizer(docs, empty, tokenizer_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS]
    got = bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).collect()
    same([(r.doc_id, list(r.ids), r.decoded) for r in got], [(i, x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in ids])
    assert bpe.encode(empty, tokenizer_path).count() == 0


def test_packing_holds_every_piece_once_and_is_tight(docs, empty, tokenizer_path):
    from tokenizers import Tokenizer
    tokenizer, wanted = Tokenizer.from_file(tokenizer_path), []
    for i, t in TEXTS:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        wanted += [(i, k, at, len(p := ids[at:at + 512]), zlib.crc32(struct.pack(f"<{len(p)}I", *p))) for k, at in enumerate(range(0, len(ids), 512))]
    rows = packing.pack(docs, tokenizer_path, 512).collect()
    same([tuple(r)[:5] for r in rows], wanted)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and len(ends) <= sum(ends.values()) // 512 + 2
    assert packing.pack(empty, tokenizer_path).count() == 0


def without_earlier_windows(texts):
    """What is left of each text without the windows of 50 bytes that an earlier document has."""
    rows, first = [(i, (t or "").encode()) for i, t in texts], {}
    for i, b in rows:
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(first.get(b[p:p + 50], repeats.LAST), repeats.LAST if i is None else i)
    wanted = []
    for i, b in rows:
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < (repeats.LAST if i is None else i):
                gone[p:p + 50] = b"\1" * 50
        wanted.append((i, len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone) if not g)))
    return wanted


def test_repeats_equal_a_search_of_all_windows(docs, empty):
    got = repeats.remove_repeats(docs)
    assert got.columns[:5] == docs.columns
    same([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()], without_earlier_windows(TEXTS))
    assert repeats.clean(docs).columns == docs.columns and repeats.remove_repeats(empty).count() == 0


def test_runs_and_common_passages_stay_small_and_are_cut_exactly(spark):
    for period in ("-", "ab ", "=-" * 7 + "|"):  # a run is a few stretches, however long it is
        data = np.frombuffer((period * 100_000).encode()[:100_000], np.uint8)
        assert len(repeats.stretches(data, np.array([len(data)]))[0]) < 10
    rng = np.random.default_rng(4)
    parts = [" " * 30, " " * 90, "-" * 400, "ab " * 70, "=-" * 40, BASE[:45], BASE[:130], BASE[200:260]]
    texts = []
    for i in range(120):  # made up: runs and shared passages between words that no other text has
        pieces = [p for k in rng.integers(0, len(parts), 5) for p in (parts[k], f"<{rng.integers(1 << 40)}>")]
        texts.append((int(rng.integers(0, 100)) if i % 9 else None, "".join(pieces[i % 2:])))
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    for parts in (1, 7):
        got = repeats.remove_repeats(rows.repartition(parts)).collect()
        same([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], without_earlier_windows(texts))


def test_near_duplicates_find_copies_and_near_copies(docs, empty):
    rows = near_duplicates.join(docs).collect()
    groups = {r.doc_id: (r.class_id, r.links) for r in rows}
    assert len(rows) == len(TEXTS) and groups[1] == groups[2] == groups[3] == (1, 3)
    assert groups[4] == (4, 0) and groups[5] == (5, 0) and groups[6] == (6, 0) and groups[None] == (None, 0)
    assert near_duplicates.clean(docs).count() == len(TEXTS) - 3
    assert near_duplicates.join(empty).count() == 0


def test_links_do_not_depend_on_ids(spark):
    texts = [BASE, BASE + " tail", BASE.replace("word30", "other"), "one two three four five six", " ".join(BASE.split()[:100]), BASE.upper()]
    links = lambda ids: sorted((r.links for r in near_duplicates.join(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()))
    wanted = links(range(6))
    assert wanted[0] == 0 and wanted[-1] > 2
    assert links([None] * 6) == wanted and links([7, 7, 7, 7, 8, 8]) == wanted


def test_copies_with_null_or_repeated_ids_do_not_stay(spark):
    other = "a text of its own with more than five words"
    texts = [(7, BASE), (None, BASE), (7, BASE + " tail"), (7, other), (None, other + " twice over"), (None, None), (None, "..."), (7, None)]
    rows = near_duplicates.clean(spark.createDataFrame([(i, t, "k", "n", "r") for i, t in texts], "doc_id long, text string, key string, node string, row string"))
    assert rows.columns == ["doc_id", "text", "key", "node", "row"]
    kept = sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)
    assert len(kept) == 6 and sum((t or "").startswith(BASE) for _, t in kept) == 1
    assert {other, other + " twice over", "...", None} <= {t for _, t in kept}
    no_ids = near_duplicates.clean(spark.createDataFrame([(None, BASE), (None, BASE + " tail"), (None, BASE)], "doc_id long, text string"))
    assert no_ids.count() == 1


def test_personal_data_in_a_text_with_many_matches(spark):
    text = "\n".join(f"host{i}: 10.0.{i % 250}.7 key={hashlib.sha1(b'%d' % i).hexdigest()[:20]} a{i}@b.co" for i in range(2500))  # made up
    found = pii.find(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("base_spans", "spans").first()
    plain = [m.span() for p in (r"10\.0\.[0-9]+\.7", r"a[0-9]+@b\.co") for m in re.finditer(p, text)]
    kinds = {"ip", "email"}
    assert sorted((s.start, s.end) for s in found.base_spans if s.kind in kinds) == sorted(plain) and len(found.spans) >= 7500


def test_fixed_patterns_equal_plain_searches_on_random_texts(spark):
    rng = np.random.default_rng(6)
    parts = ["a@b.co", "x.y+z@d-e.f.gh", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (372) 555-7739", "+", "12", " ", "-", "é", "k"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(1500)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
             ("card", r"[0-9]([ -]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    wanted = {i: ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(
        (m.start(), k, m.end(), kind) for k, (kind, pattern, ok) in enumerate(kinds) for m in re.finditer(pattern, t) if ok(m[0]))) for i, t in enumerate(texts)}
    rows = pii.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", pii.listed(F.col("base_spans")))
    assert dict(map(tuple, rows.collect())) == wanted


def test_fixed_patterns_equal_plain_searches_and_masking(docs, empty):
    row = pii.find(docs).where("doc_id = 8").select(pii.listed(F.col("base_spans")).alias("s"), pii.masked(F.col("text"), F.col("base_spans")).alias("m")).first()
    text = TEXTS[7][1]
    spans = [(m.start(), f"{k}:{m.start()}:{m.end()}") for k, v in (("email", "a@b.co"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (372) 555-7739"), ("ip", "1.2.3.4"))
             for m in re.finditer(re.escape(v), text)]
    assert row.s == ",".join(s for _, s in sorted(spans)) and row.m.endswith("<email> <card> <phone> or <ip> 999.1.1.1")
    assert pii.clean(docs).columns == docs.columns and pii.find(empty).count() == 0


def test_values_after_a_term_are_found_whatever_their_shape(spark):
    values = {  # made up: none of these belongs to anybody
        "My PIN {} works.": "4821", "password: {}, ok": "hunter2", "password: {}": "sunshine", "IBAN {} please": "GB29 NWBK 6016 1331 9268 19",
        "é iban: {} and more": "DE89 3704 0044 0532 0130 00", "my ssn {}.": "123-45-6789", "Password is {}.": "tr0ub4dor&3"}
    texts = [(i, k.format(v)) for i, (k, v) in enumerate(values.items())]
    texts += [(100 + i, f'token = "{hashlib.sha1(b"%d" % i).hexdigest()}" and file-{i:05d} is here') for i in range(60)]
    texts += [(200 + i, "the key to success, on account of rain") for i in range(300)]
    rows = pii.clean(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = {r.doc_id: r.text for r in rows}
    assert [got[i] for i in range(len(values))] == [k.format("<secret>") for k in values]
    assert all(got[100 + i] == f'token = "<secret>" and file-{i:05d} is here' for i in range(60))
    assert all(got[i] == t for i, t in texts if i >= 200)


def test_backoff_probabilities_sum_to_one(spark, empty):
    train = ["a b a c", "a b b", "c a b", "b"]
    words = ["a", "b", "c"]
    probes = [(100 + k, w) for k, w in enumerate(words)]  # one-word texts: P(word | end) * P(end | word)
    rows = [(i, t) for i, t in enumerate(train, 10)] + probes
    held = {i for i, _ in rows if katz.is_held_out(i, 7, 2)}
    got = katz.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.held_out} == held
    assert all(r.score < 0 and r.n_tokens == len(dict(rows)[r.doc_id].split()) + 1 for r in got)
    factors = katz.good_turing([9, 4, 2, 1, 1, 1])
    assert ((factors > 0) & (factors < 1)).all() and katz.score(empty).count() == 0


def test_toxicity_chain_on_held_out_documents(spark, empty):
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(600):  # "grumpf" stands in for abuse, "zz" for junk
        words = rng.choice([f"w{k}" for k in "abcdefghijklmnop"], 30).tolist()
        words += ["grumpf"] * (i % 5 == 0) + ["zzq"] * (i % 7 == 0)
        rows.append((i, " ".join(words)))
        if i < 400:
            labels.append((i, int(i % 7 != 0), int(i % 5 == 0)))
    labels = spark.createDataFrame([*labels, (None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    kept = {r.doc_id for r in toxicity.clean(docs, labels).collect()}
    assert kept == {None, *(i for i in range(600) if i % 5)}
    assert toxicity.classify(docs, labels.limit(0)).count() == 601 and toxicity.classify(empty, labels).count() == 0


def test_vector_searches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 8)))]
    rows[9] = (9, rows[8][1])
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, []), (904, [0.0] * 8), (None, rows[1][1]), rows[3]]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    exact = [(i, np.floor(256 * np.array(v))) for i, v in [*rows, odd[4]]]
    wanted = [(q, k + 1, i, int(-s)) for q, a in exact if q % 50 == 0 for k, (s, i) in enumerate(sorted((-(a @ b), i) for i, b in exact if i != q)[:5])]
    same(vectors.exact_top_k(frame, F.col("vec_id") % 50 == 0, 5).where("query_id < 900").collect(), [w for w in wanted if w[0] < 900])
    plain = [(i, np.array(v)) for i, v in rows]
    nearest = {q: [i for _, i in sorted((-(a @ b), i) for i, b in plain if i != q)[:20]] for q, a in plain if q % 20 == 0}
    for relax, least in ((1.0, 1.0), (vectors.RELAX, 0.9)):
        found = vectors.nearest(frame, F.col("vec_id") % 20 == 0, 20, relax, shard_rows=300).collect()
        assert np.mean([r.vec_id in nearest[r.query_id] for r in found]) >= least and len(found) == 20 * len(nearest)


def test_archives_round_trip_and_salvage(spark, tmp_path):
    big = "<p>" + "é" * 200
    pages = [(3, "http://a.example/", big), (1, "u\r\nX: y", big), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", big)]
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    rows = warc.read(spark, f"{tmp_path}/w").collect()
    same([(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows],
         [(i, "revisit" if h == big and i != 1 else "response", 1 if h == big and i != 1 else None, len((h or "").encode())) for i, _, h in pages])
    make = lambda i: warc.record(i, "u", b"p%d" % i * 60, hashlib.sha256(b"p%d" % i * 60).hexdigest(), None)
    members = [warc.gzip_members(make(1)), bytearray(warc.gzip_members(make(2))), make(3), warc.gzip_members(make(4))]
    members[1][40] ^= 255  # deliberately damaged
    found = list(warc.salvage(b"".join(members) + b"junk"))
    assert [f.get("page_id") for f in found] == [1, None, 3, 4, None]
    assert found[1]["end"] - found[1]["start"] == len(members[1]) and found[-1]["end"] - found[-1]["start"] == 4


def test_records_with_digests_of_other_writers_are_read():
    page = b"<p>made up for the test" * 9
    chunked = b"10\r\n" + page[:16] + b"\r\n%x;x=y\r\n" % len(page[16:]) + page[16:] + b"\r\n0\r\n\r\n"
    sha1 = hashlib.sha1(page)
    base32 = "sha1:" + base64.b32encode(sha1.digest()).decode()

    def read(digest, payload=page, head=b"HTTP/1.1 200 OK\r\n"):
        data = warc.record(1, "u", payload, "", None).replace(b"sha256:", digest.encode()).replace(b"HTTP/1.1 200 OK\r\n", head)
        length = len(data.partition(b"\r\n\r\n")[2]) - 4
        data = re.sub(rb"\r\nContent-Length: [0-9]+", b"\r\nContent-Length: %d" % length, data)
        return [(r.get("payload"), r.get("payload_digest")) for r in warc.salvage(data)]

    for digest in (base32, f"sha1:{sha1.hexdigest()}", f"SHA-256:{hashlib.sha256(page).hexdigest()}", "blake3:unknown"):
        assert read(digest) == [(page, digest)]
    assert read(base32, chunked, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n") == [(chunked, base32)]
    assert set(read(base32, page[:-1] + b"?")) == {(None, None)}  # deliberately damaged


def test_plain_records_may_have_long_headers():
    page, url = b"<p>made up for the test" * 9, "http://a.example/" + "x" * 200_000
    data = warc.record(1, url, page, hashlib.sha256(page).hexdigest(), None)
    cut_off = data[:100_000]  # deliberately damaged: the header has no end
    assert [(r.get("url"), r.get("payload")) for r in warc.salvage(data + cut_off + data)] == [(url, page), (None, None), (url, page)]
