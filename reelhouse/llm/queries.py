"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelhouse.llm import hard_negatives, id_store, lexical, line_dedup, mixing_lm, packing, quality_rules, simhash, substring_dedup, topk, url_templates, warc_index
from reelhouse.llm.bpe import decode, encode, token_bytes
from reelhouse.llm.tokens import encoder_of_json, largest_id, read_ranks


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def line_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line up to two edits, and its lines' classes."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedupe_lines(docs).select("doc_id", "n_lines", "n_removed", "class_ids", "n_links", "text")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    out = simhash.near_duplicates(_read(spark, folder, "documents"), shingle=4, max_bits=4)
    return out.selectExpr("doc_id", "lpad(lower(hex(fingerprint)), 16, '0') fingerprint", "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and learned verdict of every document."""
    judged = quality_rules.judge(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


@F.pandas_udf(StringType())
def words_digest(text: pd.Series) -> pd.Series:
    """SHA-256 of a text's words joined by one space."""
    return text.map(lambda t: hashlib.sha256(b" ".join((t or "").encode("utf-8", "replace").split())).hexdigest())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages of 20 words are cut."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    left = substring_dedup.remove_repeats(docs, window=20)
    return left.select("doc_id", "n_words", "n_removed", words_digest("text").alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_read(spark, folder, "documents"), lambda: encoder_of_json(vocabulary), length=1024)


#: Verdicts on domains and their paths.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page's URL."""
    return url_templates.judge_urls(_read(spark, folder, "pages"), URL_RULES)


def whole_vectors(rows: DataFrame, *more: Column) -> DataFrame:
    """``vec_id``, more columns, and ``vector`` in steps of 1/256, without rows that lack a finite value."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(value, lambda x: F.floor(256 * x))
    return rows.where(finite).select("vec_id", *more, whole.alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, in steps of 1/256."""
    vectors = whole_vectors(_read(spark, folder, "embeddings"))
    return topk.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(read_ranks(ranks))
        decimal = [str(i).encode() for i in range(len(table))]
        for batch in batches:
            ids = [np.frombuffer(x, "<u4") for x in batch.column(1).to_pylist()]
            texts = [hashlib.sha256(b",".join([decimal[i] for i in x.tolist()])).hexdigest() for x in ids]
            back = [hashlib.sha256(decode(x, table)).hexdigest() for x in ids]
            columns = [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array(texts), pa.array(back)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = encode(_read(spark, folder, "documents"), ranks)
    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a seventh of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return mixing_lm.score_documents(_read(spark, folder, "documents"), held_out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look each of them up in the index and read its record back."""
    pages = _read(spark, folder, "pages")
    return warc_index.read_captures(warc_index.archive_pages(pages), warc_index.page_keys(pages)).drop("payload")


def stored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's token ids, then read each document back through the index."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _read(spark, folder, "documents")
    store = id_store.write_store(docs, lambda: encoder_of_json(vocabulary), end_id=2, largest_id=largest_id(vocabulary))

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column(3)], pa.int64())
            yield pa.record_batch([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return id_store.read_documents(store, docs).mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    found = lexical.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=20)
    return found.withColumnRenamed("query_id", "item_id")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels are moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = whole_vectors(_read(spark, folder, "embeddings"), label.alias("label"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
