"""Results do not depend on how the input is partitioned, and balanced ranks equal plain windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from issuelab.operators import archive
from issuelab.operators.ranking import rank_within
from issuelab.plans.common import Tables
from tests.conftest import assert_same_rows


def test_rank_within_equals_window_on_a_hot_group(spark):
    # One group holds a third of the rows; NULL keys form a group of their own.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 50).cast("string"))).alias("g"),
        F.xxhash64("id").alias("o"), "id")
    got = rank_within(df, ["g"], ["o", "id"], "pos").toPandas()
    w = Window.partitionBy("g").orderBy("o", "id")
    expected = df.withColumn("pos", F.row_number().over(w).cast("long")).toPandas()
    assert_same_rows(got, expected)


def test_keep_first_equals_first_row_by_window(spark):
    from issuelab.operators.corpus import keep_first
    # A third of the rows share one key; NULL keys form one group.
    df = spark.range(2000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        (F.xxhash64("id") % 1000).alias("ord"), "id", F.concat(F.lit("v"), F.col("id").cast("string")).alias("val"))
    got = keep_first(df, ["key"], ["ord", "id"]).toPandas()
    w = Window.partitionBy("key").orderBy("ord", "id")
    expected = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn").toPandas()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_rank_within_on_wide_rows_of_many_files(spark, tmp_path, reuse):
    """Enough rows that range bounds are sampled, a column outside the order, and a group with a third of the rows."""
    rows = spark.range(300_000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("g"), F.xxhash64("id").alias("o"), "id",
        F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    path = str(tmp_path / "rows")
    rows.write.parquet(path)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = rank_within(spark.read.parquet(path), ["g"], ["o", "id"], "pos").toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert len(got) == 300_000 and got.id.is_unique
    got = got.sort_values(["g", "o", "id"])
    assert (got.pos == got.groupby("g").cumcount() + 1).all()


def test_cleaning_report_counts_every_label(spark, sf001):
    from issuelab.plans import corpus
    got = {r["label"]: r for r in corpus.cleaned_label_report(spark, sf001).collect()}
    assert sum(r["rows_before"] for r in got.values()) == Tables(spark, sf001).tagged_corpus.count()
    assert sum(r["rows_after"] for r in got.values()) == corpus.clean_corpus(spark, sf001).count()
    assert {k for k, r in got.items() if r["rows_after"]} <= {"beginner", "intermediate", "advanced"} <= set(got)
    assert all(r["rows_after"] <= r["rows_before"] for r in got.values())


def test_payloads_are_parsed_once(spark, sf0001):
    for job in (archive.closed_issues, archive.merged_prs, archive.days_open):
        plan = job(Tables(spark, sf0001).archive_events)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1


def test_one_scan_finds_the_same_closures_and_merges(spark, sf001):
    events = Tables(spark, sf001).archive_events
    closed, prs = archive.closures_and_merges(events)
    assert_same_rows(closed.toPandas(), archive.closed_issues(events).toPandas())
    assert_same_rows(prs.toPandas(), archive.merged_prs(events).drop("repo_full_name").toPandas())
