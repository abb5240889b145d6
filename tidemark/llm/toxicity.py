"""Toxicity classifier chain.

Categories are predicted one after another.  Each has a logistic model over the
words of a document, and every model but the first also sees the probabilities
of the categories before it.  While training, those probabilities come from
models that did not see the document (out-of-fold), as they will when scoring.

The models are trained on at most ``max_rows`` labelled documents, a bounded
sample by hash; every document is scored on its whole text.  Texts without words,
null and empty ones included, score 0.  Rows with a null label are not trained
on.  If no labelled document is positive in a category, its probability is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as tx

MAX_ROWS = 10_000
WORDS = 200  # words kept per category
MIN_DOCS = 5  # labelled documents a kept word occurs in
FOLDS = 4
PENALTY = 1.0
MEASURES = 3
THRESHOLD = 0.3  # of the last category; on held-out labelled documents no clean one reaches it


@cache
def letters() -> np.ndarray:
    """Classes under which words are runs of letters."""
    classes = np.full(tx.CODE_POINTS + 16, tx.WORD, np.uint8)
    classes[:0x3000] = [tx.WORD if chr(c).isalpha() else tx.SPACE for c in range(0x3000)]
    return classes


def document_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, word) pairs of lower-cased words, and measures of each document."""
    symbols, text_ends = tx.joined_symbols([t.lower() for t in texts])
    word = letters()[symbols] != tx.SPACE
    edges = np.flatnonzero(np.diff(word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    docs, hashes = np.repeat(np.arange(len(texts)), counts), tx.fingerprints(symbols, starts, ends, tx.symbol_values())
    once = ~pd.Series(tx.mix(hashes + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))).duplicated().to_numpy()
    docs, hashes = docs[once], hashes[once]
    distinct, sizes = np.bincount(docs, minlength=len(texts)), np.diff(text_ends, prepend=0)
    inside = np.bincount(np.searchsorted(text_ends, starts, "right"), ends - starts, minlength=len(texts))
    measures = np.column_stack([np.log1p(counts) / 10, distinct / np.maximum(counts, 1), inside / sizes])
    return docs, hashes, measures


def features(docs: np.ndarray, hashes: np.ndarray, measures: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One column per word of the sorted ``words``, then the measures and a constant."""
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1) if len(words) else np.zeros(len(hashes), int)
    known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
    x = np.zeros((len(measures), len(words) + MEASURES + 1))
    x[docs[known], at[known]] = 1
    x[:, len(words):-1], x[:, -1] = measures, 1
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, steps: int = 7) -> np.ndarray:
    """Weights of a logistic model with a squared penalty, by Newton's method."""
    w = np.zeros(x.shape[1]) if start is None else start.copy()
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + PENALTY * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + PENALTY * w)
    return w


def telling_words(docs: np.ndarray, hashes: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The words whose presence says most about a label."""
    codes, found = pd.factorize(hashes)
    seen, hit = np.bincount(codes), np.bincount(codes, y[docs])
    share = y.mean()
    weight = np.abs(hit - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    weight[seen < MIN_DOCS] = 0
    best = np.argsort(-weight)[:WORDS]
    return found[best[weight[best] > 0]]


def fit_chain(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted word fingerprints and one weight vector per category (empty: never seen)."""
    parts, first = [], 0
    for begin, end in tx.slices(texts):
        docs, hashes, measures = document_words(texts[begin:end])
        parts.append((docs + first, hashes, measures))
        first += end - begin
    if not parts:
        return np.zeros(0, np.uint64), [np.zeros(0) for _ in labels.T]
    docs, hashes, measures = (np.concatenate(c) for c in zip(*parts))
    words = reduce(np.union1d, [telling_words(docs, hashes, y) for y in labels.T])
    x, models, folds = features(docs, hashes, measures, words), [], np.arange(len(texts)) % FOLDS
    for y in labels.T:
        if not y.any():
            models.append(np.zeros(0))
            x = np.column_stack([x, np.zeros(len(x))])
            continue
        models.append(fit_logistic(x, y))
        if len(models) == labels.shape[1]:
            break
        earlier = np.zeros(len(x))
        for fold in range(FOLDS):
            earlier[folds == fold] = sigmoid(x[folds == fold] @ fit_logistic(x[folds != fold], y[folds != fold], models[-1], 3))
        x = np.column_stack([x, earlier])
    return words, models


def train(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = MAX_ROWS,
          id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, list[np.ndarray]]:
    """Fit the chain on a bounded sample of the documents that ``labels`` covers, in one task."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        words, models = fit_chain(table["text"].to_pylist(), np.column_stack([table[c].to_numpy() for c in categories]))
        yield pa.record_batch([pa.array([words.view(np.int64).tolist()]), pa.array([[m.tolist() for m in models]], pa.list_(pa.list_(pa.float64())))], ["words", "models"])

    known = labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("double") for c in categories)).dropna()
    # At most ``max_rows`` rows, so they can go to every task and the texts stay where they are.
    known = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(known), "id").orderBy(F.xxhash64("id", "text")).limit(max_rows)
    fitted = sample.coalesce(1).mapInArrow(fit, "words array<long>, models array<array<double>>").first()
    if fitted is None:  # no labelled document
        return np.zeros(0, np.uint64), [np.zeros(0) for _ in categories]
    return np.array(fitted.words, np.int64).view(np.uint64), [np.array(m) for m in fitted.models]


def score(docs: DataFrame, model: tuple[np.ndarray, list[np.ndarray]], categories: list[str], text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus the array ``toxicity``: a probability per category."""
    words, models = model

    @F.pandas_udf("array<double>")
    def chain(column: pd.Series) -> pd.Series:
        texts, out = column.fillna("").tolist(), []
        for first, last in tx.slices(texts):
            x = features(*document_words(texts[first:last]), words)
            for w in models:
                x = np.column_stack([x, sigmoid(x @ w) if len(w) else np.zeros(len(x))])
            wordless = x[:, len(words)] == 0
            out += np.where(wordless[:, None], 0.0, x[:, -len(models):]).tolist()
        return pd.Series(out)

    return docs.withColumn("toxicity", chain(F.col(text_col)))


def label_categories(labels: DataFrame) -> DataFrame:
    """The chain's categories from the label table: low quality first, then toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


CATEGORIES = ["low_quality", "toxic"]


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a chain trained on their labelled part."""
    return score(docs, train(docs, label_categories(labels), CATEGORIES), CATEGORIES)


def clean(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the toxic ones."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return classify(rows, labels).where(F.col("toxicity")[len(CATEGORIES) - 1] < threshold).select("row.*")
