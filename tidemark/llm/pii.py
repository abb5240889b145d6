"""Personal data in documents: fixed patterns plus spans found by weak supervision.

Emails, IP addresses, card numbers and phone numbers follow fixed patterns.
Other identifiers (account keys, tokens, document numbers) have no pattern of
their own.  For these, three labelers vote on every long word that holds a digit,
and on whatever follows a term such as "password" or "IBAN", be it a short word, a
word without digits or a number in groups: its shape (regex), known words around it
(gazetteer) and how it is introduced (context).  Expectation-maximisation estimates how reliable each labeler is from
their agreement over all documents, and its beliefs train the span classifier.
A span is personal if the classifier says so or, after a term, if the belief in its
votes does: shapes that are rare in a corpus teach the classifier little.  Only counts per combination of votes and features reach the driver.

Everything runs as built-in column expressions.  Positions are code points, ends
exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import once

KINDS = ("email", "ip", "card", "phone", "secret")
# A match begins where its first run of characters begins or the last match ended: the same
# matches as without the look-behind, but long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}  # a text without this character has no match
TERMS = "token|key|secret|password|passwd|pin|account|iban|ssn|passport|licence number|user id"
NAMED = rf"(?i)\b({TERMS})\b"
LINK = r"(?:\s(?:is|was|no\.?|number|code)(?=[\s:=#]))?"
LED = rf"(?i)\b(?:{TERMS})\b{LINK}[\s\"'(]+$"
SIGN = r"[=:#]\s*[\"']?$"
# A term, what links it to its value, and the value: short groups that end in one with a digit, or one word.
PATTERNS["named"] = (rf"(?i:\b(?:{TERMS})\b{LINK})[\s:=#\"'(]{{1,6}}+(?!(?i:{TERMS})\b)"
                     r"((?:[A-Z0-9]{1,4}\x20){1,12}[A-Z]*[0-9][A-Z0-9]*\b|[^\s\"'<>]*[^\s\"'<>.,;:!?)\]])")
HARMLESS = r"(?i)\b(version|isbn|page|chapter|copyright|figure|table|rfc)\b"
CONTEXT = 24  # characters before a candidate that the labelers see
ROUNDS = 50


def running(items: Column, begin: int, step: Callable[[Column, Column], Column]) -> Column:
    """The whole number after each item, starting with ``begin``; ``step`` takes the number so far and an item.

    The numbers are gathered in a text: a list would be copied value by value at each step.
    """
    state = F.struct(F.lit(begin).alias("number"), F.lit("").alias("all"))

    def add(so_far: Column, item: Column) -> Column:
        number = step(so_far["number"], item)
        return F.struct(number.alias("number"), F.concat(so_far["all"], F.lit(" "), number.cast("string")).alias("all"))

    return F.aggregate(items, state, add, lambda s: F.slice(F.split(s["all"], " "), 2, 2**30).cast("array<int>"))


def matches(kind: str, gaps: Column, values: Column) -> Column:
    """Spans of all matches, from the texts between them and the matches themselves."""
    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    ends = running(pairs, 0, lambda at, pair: at + F.length(pair["gap"]) + F.length(pair["value"]))
    return F.zip_with(pairs, ends, lambda pair, end: F.struct(
        (end - F.length(pair["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
        pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before")))


def valid(kind: str, span: Column) -> Column:
    """The check that a match of a fixed pattern must pass."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    if kind == "ip":
        part = lambda x: F.regexp_replace(x, "^0+", "")
        return F.forall(F.split(span["value"], r"\."), lambda x: (F.length(part(x)) < 3) | ((F.length(part(x)) == 3) & (part(x) <= "255")))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def named_value(span: Column) -> Column:
    """The span of the value alone, for a match of a term and its value."""
    value = F.regexp_extract(span["value"], PATTERNS["named"], 1)
    lead = F.left(span["value"], F.length(span["value"]) - F.length(value))
    return F.struct((span["end"] - F.length(value)).alias("start"), span["rank"].alias("rank"), span["end"].alias("end"), span["kind"].alias("kind"),
                    value.alias("value"), F.right(F.concat(span["before"], lead), F.lit(CONTEXT)).alias("before"))


def apart(rows: DataFrame, spans: str, others: str, name: str) -> DataFrame:
    """Add the spans that overlap none of the others as ``name``, in passes over both by their start."""
    tagged = lambda of, own: F.transform(of, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span")))
    other = lambda x, value, otherwise: F.when(x["own"] == 0, x["span"][value]).otherwise(otherwise)
    last = 2**31 - 1
    rows = once(rows, {"_both": F.array_sort(F.concat(tagged(others, 0), tagged(spans, 1)))})
    rows = once(rows, {
        "_reached": running(F.col("_both"), 0, lambda at, x: F.greatest(at, other(x, "end", 0))),
        "_next": F.reverse(running(F.reverse("_both"), last, lambda at, x: F.least(at, other(x, "start", last))))})
    clear = lambda x, i: (x["own"] == 1) & (F.col("_reached")[i] <= x["start"]) & (F.col("_next")[i] >= x["span"]["end"])
    return once(rows, {name: F.transform(F.filter("_both", clear), lambda x: x["span"])}).drop("_both", "_reached", "_next")


def with_candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """All columns as ``column_0``, ``column_1``, ..., the fixed-pattern spans ``base`` and the unsure ones ``candidates``."""
    own = [f"column_{i}" for i in range(len(docs.columns))]  # no name of theirs can clash with one used here
    rows = docs.toDF(*own).withColumn("text", F.coalesce(F.col(own[docs.columns.index(text_col)]), F.lit("")))
    text, none = F.col("text"), F.array().cast("array<string>")
    signs = {"card": "[0-9]{2}|[0-9][ -][0-9]", "secret": "[0-9]", "named": NAMED}
    has = {k: F.contains(text, F.lit(NEEDED[k])) if k in NEEDED else text.rlike(signs[k]) for k in PATTERNS}
    # Every step reads the lists of the step before many times, so each is computed once.
    rows = once(rows, {f"{k}_values": F.when(has[k], F.regexp_extract_all(text, F.lit(PATTERNS[k]), F.lit(0))).otherwise(none) for k in PATTERNS})
    rows = once(rows, {f"{k}_gaps": F.when(F.size(f"{k}_values") > 0, F.split(text, PATTERNS[k], -1)).otherwise(none) for k in PATTERNS})
    found = once(rows, {k: matches("secret" if k == "named" else k, F.col(f"{k}_gaps"), F.col(f"{k}_values")) for k in PATTERNS})
    base = F.array_sort(F.concat(*[F.filter(k, partial(valid, k)) for k in KINDS[:4]]))
    found = once(found.select(*own, *PATTERNS), {"base": base, "named_values": F.transform("named", named_value)})
    found = apart(apart(found, "secret", "base", "apart_secret"), "named_values", "base", "apart_named")
    found = apart(found, "apart_secret", "apart_named", "others")
    found = once(found, {"candidates": F.concat("apart_named", "others")})
    return found.select(*own, "base", "candidates")


def plain(span: Column) -> Column:
    """Whether the span reads on from the words before it, as in "the key to"."""
    return ~span["value"].rlike("[0-9]") & ~span["before"].rlike(SIGN)


def named(span: Column) -> Column:
    """Whether a term comes before the span and may name it."""
    return span["before"].rlike(NAMED) & ~plain(span)


def votes(span: Column) -> list[Column]:
    """1 (personal), -1 (harmless) or 0 (no opinion) of the shape, gazetteer and context labelers."""
    value, before = span["value"], span["before"]
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return [vote(value.rlike("^(?=.*[A-Za-z])[A-Za-z0-9_-]{16,}$") | value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), F.length(value) < 10),
            vote(named(span), before.rlike(HARMLESS)),
            vote(before.rlike(SIGN) | (before.rlike(LED) & value.rlike("[0-9]") & (F.length(value) >= 4)), before.rlike(r"[A-Za-z,.]\s+$"))]


def features(span: Column) -> list[Column]:
    """Small whole numbers that describe a span to the classifier."""
    value = span["value"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return [F.least(F.floor(F.length(value) / 8), F.lit(6)).cast("int"), F.floor(4 * digits / F.length(value)).cast("int"),
            value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("int"), span["before"].rlike("[\"'=:]\\s?$").cast("int"),
            named(span).cast("int")]


def estimate_reliabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over vote patterns: the belief that each pattern marks personal data."""
    belief = {v: min(max(0.5 + sum(v) / (2 * len(v) + 1), 0.01), 0.99) for v in counts}
    for _ in range(ROUNDS):
        total = [1.0, 1.0]
        said = [defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)]
        for pattern, n in counts.items():
            for truth, weight in enumerate((1 - belief[pattern], belief[pattern])):
                total[truth] += n * weight
                for labeler, vote in enumerate(pattern):
                    said[truth][labeler, vote] += n * weight
        for pattern in counts:
            odds = log(total[1] / total[0]) + sum(
                log(said[1][x] / (total[1] + 0.5)) - log(said[0][x] / (total[0] + 0.5)) for x in enumerate(pattern))
            belief[pattern] = 1 / (1 + 2.718281828459045 ** -min(max(odds, -30), 30))
    return belief


def train(found: DataFrame) -> tuple[float, dict[tuple[int, int], float], list[tuple[int, ...]]]:
    """The span classifier, a bias and a weight for every value of every feature, and the votes that suffice after a term."""
    spans = found.select(F.explode("candidates").alias("s")).where(~plain(F.col("s")))  # ordinary prose would outnumber the rest
    described = spans.select(F.array(*votes(F.col("s"))).alias("votes"), F.array(*features(F.col("s"))).alias("features"))
    rows = described.groupBy("votes", "features").count().collect()  # at most a few thousand combinations
    counts = defaultdict(int)
    for r in rows:
        counts[tuple(r["votes"])] += r["count"]
    belief = estimate_reliabilities(counts)
    total, seen = [1.0, 1.0], [defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)]
    for r in rows:
        for truth, weight in enumerate((1 - belief[tuple(r["votes"])], belief[tuple(r["votes"])])):
            total[truth] += r["count"] * weight
            for x in enumerate(r["features"]):
                seen[truth][x] += r["count"] * weight
    weights = {x: log(seen[1][x] / total[1]) - log(seen[0][x] / total[0]) for x in {*seen[0], *seen[1]}}
    return log(total[1] / total[0]), weights, sorted(v for v, b in belief.items() if v[1] == 1 and b > 0.5)


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``base_spans`` and ``spans`` (fixed patterns and classified ones)."""
    found = with_candidates(docs, text_col)
    bias, weights, trusted = train(found)

    def personal(span: Column) -> Column:
        parts = []
        for i, feature in enumerate(features(span)):
            known = {v: w for (k, v), w in weights.items() if k == i}
            if known:
                table = F.create_map(*[F.lit(x) for v, w in sorted(known.items()) for x in (v, w)])
                parts.append(F.coalesce(table[feature], F.lit(0.0)))
        believed = [reduce(lambda a, b: a & b, [x == v for x, v in zip(votes(span), pattern)]) for pattern in trusted]
        return reduce(lambda a, b: a | b, believed, reduce(lambda a, b: a + b, parts, F.lit(bias)) > 0)

    found = once(found, {"spans": F.array_sort(F.concat("base", F.filter("candidates", personal)))})
    names = [F.col(f"column_{i}").alias(name) for i, name in enumerate(docs.columns)]
    return found.select(*names, F.col("base").alias("base_spans"), "spans")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans, the first counts."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, s: Column) -> Column:
        upto = F.concat(state["done"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], upto).otherwise(state["done"]).alias("done"))

    rest = lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)


def clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked."""
    own = [f"kept_{i}" for i in range(len(docs.columns))]
    text = own[docs.columns.index(text_col)]
    found = find(docs.toDF(*own), text)
    return found.select(*[(masked(F.col(c), F.col("spans")) if c == text else F.col(c)).alias(name) for c, name in zip(own, docs.columns)])
