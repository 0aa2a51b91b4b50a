"""Prepare a text corpus for training: clean, deduplicate, decontaminate, redact, tokenize.

``run(spark, folder)`` takes the table ``documents`` of a folder through all
stages. Each stage is a function of the session, the documents so far and the
folder; all but the last return the columns that they were given. Null texts
count as empty ones, and columns besides ``doc_id``, ``text``, ``lang``, ``source``
and ``n_chars`` pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontaminate, jaccard, jobs, pieces, quality, secret_scan
from encore.llm.texts import saved


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with ``n_chars`` brought up to date."""
    return changed.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`")
                            for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules of their language and source keep."""
    measured = saved(quality.measure(docs.select(F.struct("*").alias("doc"), "text", "lang", "source")).drop("text"),
                     "measures")
    return quality.judge(measured).where("kept").select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word n-grams.

    The one with the smallest ``doc_id`` stays. Documents without an id stay too.
    """
    groups = jaccard.similar_groups(docs, length=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of benchmark items; those that are mostly passages go."""
    named = docs.select(F.struct("*").alias("doc"), "text")
    found = decontaminate.find_leaks(named, jobs.table(spark, folder, "benchmark"))
    clean = decontaminate.without_leaks(found).select("doc.*", F.col("text").alias("__text"))
    return _same_columns(clean.withColumn("text", F.col("__text")), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with each secret replaced by its kind in brackets."""
    found = secret_scan.scan_secrets(docs.select(F.struct("*").alias("doc"), "text"), redacted=True)
    clean = found.select("doc.*", F.col("text").alias("__text"))
    return _same_columns(clean.withColumn("text", F.col("__text")), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with their number and digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    return pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), model).drop("text")


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again for the next stage."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
