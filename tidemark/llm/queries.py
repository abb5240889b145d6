"""Corpus jobs over whole tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (bpe, byte_bpe, divergence, hard_negatives, katz, near_duplicates, packing, pii, repeats, toxicity,
                          vectors, warc)
from tidemark.session import work_path


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer file with word ends, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ranks_file(folder: str | None = None) -> str:
    """The file of byte-level ranks for many languages, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and text."""
    path = tokenizer_file()
    encoded = bpe.decode(bpe.encode(read(spark, data_dir, "documents"), path), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as possible."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file())


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows of the highest integer inner product with every fiftieth vector."""
    return vectors.exact_top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest rows of every twentieth vector."""
    return vectors.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each page's record."""
    path = work_path(spark, "archives")
    warc.write(read(spark, data_dir, "pages"), path)
    records = warc.read(spark, path, payloads=False).where("record_type is not null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: the chain's probabilities and the verdict."""
    scored = toxicity.classify(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc_id", F.col("toxicity")[0].alias("low_quality"), F.col("toxicity")[1].alias("toxic_score"),
                         (F.col("toxicity")[1] >= toxicity.THRESHOLD).alias("toxic"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and number of similar documents of every document."""
    return near_duplicates.join(read(spark, data_dir, "documents"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings of earlier documents."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts per kind."""
    found = pii.find(read(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS[:4]), F.sha2(pii.listed(F.col("base_spans")), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model of the training documents."""
    return katz.score(read(spark, data_dir, "documents"))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Rows of other labels that score 80 to 100 % of each positive of every hundredth vector."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def encode_document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document at byte level; report token counts and digests of ids and bytes."""
    path = ranks_file()
    encoded = byte_bpe.decode(byte_bpe.encode(read(spark, data_dir, "documents"), path), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that each source overuses."""
    return divergence.compare(read(spark, data_dir, "documents"))
