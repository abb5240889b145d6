"""How much the sources of a language differ in their words, and by which words.

Every (language, source) group gives each kept term of its language a whole-number
probability.  Groups are compared term by term with an integer chi-square
``(p - q)**2 / q``, rounded down for each term, so results are exact and do not
depend on the order of summation.

The comparison is laid out as a cube: groups are dealt to blocks, and so are terms.
A task owns one (group block, group block, term block) cell; it gets the term counts
of its groups from slices that are sent to every cell that needs them, and adds up the
divergences over its terms.  The partial sums of a pair are then added along the term axis.
A term that neither group of a cell has takes both groups' least probability, so
cells hold no row for it.

Null languages, sources and texts are read as ''.  Every row counts as a document,
repeated rows included.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import pin

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # over UTF-8: letters A-Z, a-z and all of other scripts
SCALE = 1_000_000_000
GROUP_BLOCK = 64  # groups of a block
TERM_BLOCK = 16_384  # about so many terms share a block
HELD_TERMS = 400_000  # distinct terms a task counts before it passes them on


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and documents ``docs``; every group also has a null term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, of_docs) in found.items():
                terms = [None, *(term.decode() for term in times)]
                numbers = ([0, *counter.values()] for counter in (times, {term: of_docs[term] for term in times}))
                yield pa.record_batch([pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                                       pa.array(terms, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)],
                                      ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = TERM.findall(text.lower())  # of bytes, lower() changes A-Z alone
                times, of_docs = found[lang, source]
                times.update(terms)
                of_docs.update(set(terms))
            if sum(len(times) for times, _ in found.values()) > HELD_TERMS:
                yield from rows()
        yield from rows()

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = docs.select(text("lang"), text("source"), text("text").cast("binary").alias("text"))
    return (rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def probability(count: str, total: str, terms: str) -> Column:
    """``1 + floor(SCALE * (count + 1) / (total + terms))``, exact for counts of any size."""
    return F.expr(f"1 + cast({SCALE} as decimal(12, 0)) * ({count} + 1) div ({total} + {terms})")


def _cell(table: pa.Table) -> pa.Table:
    """Partial divergences of all ordered pairs of groups of one cell.

    A row without a term gives a group's name and its probability of absent terms.
    """
    number, p = table["number"].to_numpy(), table["p"].to_numpy()
    named = np.asarray(table["term"].is_null())
    order = np.flatnonzero(named)[np.argsort(number[named])]
    ids, least = number[order], p[order]
    terms = table["term"].combine_chunks().filter(pa.array(~named)).dictionary_encode()
    matrix = np.repeat(least[:, None], len(terms.dictionary), axis=1)
    matrix[np.searchsorted(ids, number[~named]), terms.indices.to_numpy()] = p[~named]
    sides = [table["side"].combine_chunks().to_numpy(zero_copy_only=False)[order] == side for side in (0, 1)]
    first = np.flatnonzero(sides[0])
    second = np.flatnonzero(sides[1]) if sides[1].any() else first
    out = []
    for i in first:
        for a, b in ((i, second), (second, i)) if second is not first else ((i, first),):
            difference = matrix[a] - matrix[b]
            sums = (difference * difference // matrix[b]).sum(axis=-1)
            rest = (least[a] - least[b]) ** 2 // least[b]
            a, b = np.broadcast_arrays(a, b)
            keep = a != b
            out.append((a[keep], b[keep], sums[keep], rest[keep]))
    a, b, sums, rest = (np.concatenate(x) for x in zip(*out))
    lang, sources = table["lang"][:1].to_pylist() * len(a), table["source"].take(pa.array(order))
    return pa.table({"lang": pa.array(lang, pa.string()), "source": sources.take(pa.array(a)), "item": sources.take(pa.array(b)), "part": pa.array(sums),
                     "rest": pa.array(rest), "seen": pa.array(np.full(len(a), matrix.shape[1]))})


def compare(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, group_block: int = GROUP_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """Divergence of each source from the other sources of its language, and the terms that it overuses.

    Terms in fewer than ``min_docs`` documents of a language are left out.  ``part`` is
    ``pair``, where ``item`` is another source, or ``term``, where it is one of the
    ``top_terms`` terms that stand out most against the language as a whole.
    """
    counts = pin(term_counts(docs))
    kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).select("lang", "term", "in_lang"))
    used = pin(counts.drop("docs").join(kept, ["lang", "term"]))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    names = counts.where("term is null").select("lang", "source")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = pin(names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
                 .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
                 .withColumn("blocks", F.floor((F.count("*").over(Window.partitionBy("lang")) - 1) / group_block).cast("int") + 1)
                 .withColumn("term_blocks", F.floor(F.col("terms") / term_block).cast("int") + 1))
    known = used.join(groups, ["lang", "source"])

    # A term block's slice of a group block goes to every cell that holds the block on either side.
    block = F.floor(F.col("number") / group_block).cast("int")
    present = known.select("lang", "source", "term", "number", "blocks", probability("n", "total", "terms").alias("p"),
                           F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int").alias("term_block"))
    absent = (groups.withColumn("p", F.when(F.col("terms") > 0, probability("0", "total", "terms")).otherwise(1))
              .select("lang", "source", F.lit(None).cast("string").alias("term"), "number", "blocks", "p",
                      F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block")))
    cells = (present.unionByName(absent).withColumn("mine", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"), "term_block",
                     (F.col("mine") > F.col("other")).cast("int").alias("side"), "number", "source", "term", "p"))
    partial = (cells.groupBy("lang", "a", "b", "term_block")
               .applyInArrow(_cell, "lang string, source string, item string, part long, rest long, seen long"))
    pairs = (partial.groupBy("lang", "source", "item").agg(F.sum("part").alias("part"), F.max("rest").alias("rest"), F.sum("seen").alias("seen"))
             .join(langs, "lang", "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("part") + F.col("rest") * (F.coalesce("terms", F.lit(0)) - F.col("seen"))).alias("value")))

    terms = (known.select("lang", "source", F.col("term").alias("item"), probability("n", "total", "terms").alias("p"),
                          probability("in_lang", "lang_total", "terms").alias("q"))
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionAll(terms.select("*", rank).where(F.col("rank") <= top_terms))
