"""Source divergence against a plain calculation over all terms and pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tidemark.llm import divergence

WORDS = ["Alpha", "beta", "BETA", "γάμμα", "Ωmega", "naïve", "x1y", "z", "don't", "Éa", "中文", "rare"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain(rows, top_terms):
    times, of_docs, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in [tuple(x or "" for x in r) for r in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        times[lang, source].update(terms)
        of_docs[lang].update(set(terms))
    for lang in of_docs:
        kept = [t for t, n in of_docs[lang].items() if n >= 3]
        groups = {s: c for (other, s), c in times.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        ranked = lambda part, source, found: [(lang, source, part, item, -v, k) for k, (v, _, item) in enumerate(sorted((-v, i.encode(), i) for i, v in found), 1)]
        for s in groups:
            out += ranked("pair", s, [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o != s])
            out += ranked("term", s, [(t, (p[s][t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[s][t] and p[s][t] > whole[t]])[:top_terms]
    return sorted(out)


def test_divergences_equal_a_plain_calculation(spark):
    rng = random.Random(3)
    rows = [("en" if rng.random() < 0.7 else "de", f"s{min(int(rng.expovariate(0.4)), 11)}", " ".join(rng.choices(WORDS, k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [(None, None, None), (None, "a", "x"), ("fr", "only", "un deux"), ("xx", "a", ""), ("xx", "b", None), ("en", "silent", "12 34"), rows[0], rows[0]]
    frame = spark.createDataFrame([(*r, "e", 1) for r in rows], "lang string, source string, text string, term string, n int")
    wanted = plain(rows, 20)
    for blocks in ({}, {"group_block": 3, "term_block": 10}):
        assert sorted(map(tuple, divergence.compare(frame, top_terms=20, **blocks).collect())) == wanted
    assert divergence.compare(frame.limit(0)).count() == 0


def test_probabilities_are_exact_for_counts_beyond_64_bit_products(spark):
    count, total, terms = 9_007_199_254_740_993, 18_014_398_509_481_987, 12_345
    row = spark.range(1).selectExpr(f"{count}L as n", f"{total}L as total", f"{terms}L as terms").select(divergence.probability("n", "total", "terms")).first()
    assert row[0] == 1 + divergence.SCALE * (count + 1) // (total + terms)
