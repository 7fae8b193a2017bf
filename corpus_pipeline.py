"""A training corpus from raw documents: toxic, copied and leaked texts go, sources are mixed, shards are dealt.

Every stage takes ``(spark, docs, location)`` and returns a DataFrame that is
written as Parquet and read again as the next one's ``docs``.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelab.llm import decontaminate, mixing, near_dedup, sharding, toxicity
from issuelab.llm.common import without
from issuelab.session import checkpoint_dir, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the toxicity lexicon scores 0.5 or more; empty texts stay unless they score so too."""
    docs = docs.select(*COLUMNS)
    model = toxicity.train(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return toxicity.score_texts(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates; rows without an id stay."""
    docs = docs.select(*COLUMNS)
    return without(docs, near_dedup.near_duplicates(docs).where("not kept").select("doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; rows without an id stay."""
    docs = docs.select(*COLUMNS)
    return without(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{location}/benchmark.parquet")).select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat and thin documents until each source has its target share of words."""
    docs = docs.select(*COLUMNS)
    sizes = materialize(docs.select("doc_id", "source", mixing.word_count("text").alias("size")))
    return mixing.repeat_rows(mixing.mix_sources(docs, materialize(mixing.repetition_rates(sizes))), COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Add the ``shard`` of each row and its ``slot`` there; repeated rows have slots of their own."""
    docs = docs.select(*COLUMNS)
    return sharding.assign_shards(docs, sharding.plan_shards(docs), [F.xxhash64("text", "source", "lang", "n_chars")])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written once to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
