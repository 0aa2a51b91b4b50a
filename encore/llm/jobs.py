"""One ``(spark, input_folder) -> DataFrame`` function per operator.

Each reads whole tables of the folder (``documents``, ``benchmark``, ``labels``,
``pages``) and returns a compact result: ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (chunks, decontaminate, jaccard, licenses, personal_data, pieces, quality, ranking, repeats, secret_scan,
               toxicity, urls)
from .texts import PLAIN_READS, saved

#: The SentencePiece model, in the folder that the environment variable TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.options(**PLAIN_READS).parquet(f"{base.rstrip('/')}/{name}.parquet")


def quality_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Measures of each document, and whether the quality rules keep it."""
    docs = table(spark, base, "documents").select("doc_id", "text", "lang", "source")
    measured = saved(quality.measure(docs).drop("text"), "measures")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def piece_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_texts(docs, model, with_ids=False).drop("text")


def benchmark_leaks_job(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, table(spark, base, "benchmark"))
    n_hit = decontaminate.hit_words(F.col("hits"))
    items = F.filter("items", F.isnotnull)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def secrets_job(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts of the three basic kinds, and the spans of all kinds."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs).drop("text")
    basic = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts,
                        F.sha2(listed(of(*basic)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def url_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = table(spark, base, "pages").select("page_id", "url")
    return urls.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 90 per cent of their three-word shingles."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return jaccard.similar_groups(docs).select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")


def repeated_chunks_job(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats chunks of documents with a smaller id."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return chunks.without_repeated_chunks(docs).drop("text")


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of each document, from a model of two thirds of the labelled ones."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, base, "labels").select("doc_id", "toxic")
    model = toxicity.train(toxicity.labelled_texts(docs, labels.where(~held_out)))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices_job(spark: SparkSession, base: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.find_licenses(table(spark, base, "documents").select("doc_id", "text"))


def repeated_strings_job(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of each document lie in 50-byte strings of documents with a smaller id."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return repeats.without_repeated_strings(docs).drop("text", "kept")


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts of what is written openly, and all spans, disguised ones too."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    is_open = F.filter("personal", lambda s: ~s.disguised)
    counts = [F.size(F.filter(is_open, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(is_open), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))


def ranked_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    items = table(spark, base, "benchmark").select("item_id", "text")
    return ranking.rank_documents(docs, items, best=20)
