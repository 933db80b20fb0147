"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. ``documents`` has the columns ``doc_id, text,
lang, source, n_chars``; all stages but the last return the columns they were given, with
``n_chars`` brought up to date where they change the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import line_dedup, packing, quality_rules, simhash, substring_dedup
from reelhouse.llm.storage import land
from reelhouse.llm.tokens import encoder_of_json


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    counted = F.char_length("text").cast("long").alias("n_chars")
    return changed.select(*[counted if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the base rules or the learned rules reject.

    A row is judged by its own text, also among rows with the same id or none.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("content"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labels = labels.join(docs.select("doc_id", own.alias("own")), "doc_id").drop("doc_id").distinct().withColumnRenamed("own", "doc_id")
    judged = quality_rules.judge(docs.select(own.alias("doc_id"), "text"), labels)
    rejected = judged.where("NOT kept").select("doc_id.*").distinct().alias("rejected")
    same = docs["doc_id"].eqNullSafe(F.col("rejected.doc_id")) & (F.xxhash64(docs["text"]) == F.col("rejected.content"))
    return docs.join(rejected, same, "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one up to two edits."""
    return _with_length(line_dedup.dedupe_lines(docs), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id.

    Rows are told apart by a stored number, so one is left even if ids repeat or are missing.
    """
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given")
    rows = land(docs.select(given, F.monotonically_increasing_id().alias("row")), "numbered")
    groups = simhash.near_duplicates(rows.select("row", "given.text"), id_col="row", shingle=4, max_bits=4)
    ids = rows.select("row", F.col("given.doc_id").alias("own_id")).join(groups.withColumnRenamed("doc_id", "row"), "row")
    kept = ids.groupBy("component_id").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "row"))["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("given.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that an earlier document, or the same one, has."""
    return _with_length(substring_dedup.remove_repeats(docs, window=20), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, lambda: encoder_of_json(vocabulary), length=1024)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = land(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
