"""The corpus operators applied to stored tables; each job takes ``(spark, location)``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelab.llm import (decontaminate, exact_dedup, filter_audit, html_text, language_model, mixing, near_dedup, sharding,
                          token_counts, token_files, toxicity, url_filter, whitening)
from issuelab.session import checkpoint_dir, materialize


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def fold_of(doc_id, folds: int) -> Column:
    """The part of a split that a document belongs to, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    sizes = materialize(_table(spark, location, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")))
    mixed = mixing.mix_sources(sizes, materialize(mixing.repetition_rates(sizes)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def language_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log probability of every document under a language model that never saw a seventh of them."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 7) == 2
    scored = language_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Which documents repeat a text, and which one of each group stays."""
    return exact_dedup.mark_duplicates(_table(spark, location, "documents"))


def piece_counts(spark: SparkSession, location: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return token_counts.count_tokens(_table(spark, location, "documents"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from four fifths of the labels."""
    docs, labels = _table(spark, location, "documents").select("doc_id", "text"), _table(spark, location, "labels")
    held_out = fold_of("doc_id", 5) == 0
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which site rule."""
    judged = url_filter.judge_urls(_table(spark, location, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, location, "documents"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, location, "pages"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passages found; clean documents have no row."""
    return decontaminate.find_leaks(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """The shard and slot of every document, with row counts at most one apart."""
    docs = _table(spark, location, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    dealt = sharding.assign_shards(rows, sharding.plan_shards(docs), [F.col("size"), F.col("text_crc32")])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_checksums(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token files and report, from those files, where each starts, its length and checksum."""
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, location, "documents"), folder)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_effects(spark: SparkSession, location: str) -> DataFrame:
    """What five text filters remove in each order that they can run in, by language and label."""
    return filter_audit.audit_filters(_table(spark, location, "documents"), _table(spark, location, "labels"))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding on the eight strongest principal components, each with a variance of one."""
    return whitening.whiten(_table(spark, location, "embeddings"))
