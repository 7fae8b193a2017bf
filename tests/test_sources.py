"""Sources and sinks: corpus CSV round trip, landed API pages, snapshots, archive shard pruning."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from issuelab import schemas
from issuelab.operators.corpus import collect_corpus
from issuelab.sources import pages
from issuelab.sources import tables as io
from tests.conftest import assert_same_rows


def test_corpus_csv_round_trip(spark, sf001):
    corpus = io.read_table(spark, sf001, "tagged_corpus").where(F.col("body").isNotNull() & (F.col("body") != ""))
    corpus = corpus.where(F.col("title").isNotNull() & (F.col("title") != "")).fillna("", ["labels", "url"])
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "corpus")
    io.write_corpus_csv(corpus, out)
    back = io.read_corpus_csv(spark, out)
    assert back.where(F.col("body").contains("\n")).count() > 0
    got = back.toPandas().fillna("")
    assert_same_rows(got, corpus.toPandas().fillna(""))


def test_issue_pages(spark):
    folder = tempfile.mkdtemp(prefix="pages-test-")
    # Made-up API pages for the test.
    item = {"number": 7, "title": "t", "body": "b", "html_url": "https://x/a/b/issues/7",
            "repository_url": "https://api/repos/a/b", "labels": [{"name": "easy"}], "pull_request": None,
            "created_at": "2023-02-01T00:00:00Z"}
    with open(os.path.join(folder, "search-1.json"), "w") as fh:
        json.dump({"total_count": 2, "items": [item, dict(item, number=8)]}, fh)
    os.makedirs(os.path.join(folder, "repo"))
    with open(os.path.join(folder, "repo", "page-1.json"), "w") as fh:
        json.dump([dict(item, number=9)], fh)
    search = io.read_issue_pages(spark, os.path.join(folder, "search-1.json"), "search").collect()
    repo = io.read_issue_pages(spark, os.path.join(folder, "repo"), "repo").collect()
    assert [(r["position"], r["number"]) for r in sorted(search, key=lambda r: r["position"])] == [(0, 7), (1, 8)]
    assert [r["number"] for r in repo] == [9] and repo[0]["labels"][0]["name"] == "easy"


def test_snapshot_publish_once(spark):
    base = tempfile.mkdtemp(prefix="snap-test-")
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    first = io.write_snapshot(df, base, "t", 3)
    again = io.write_snapshot(spark.createDataFrame([(2, "b")], "id long, v string"), base, "t", 3)
    assert first == again
    assert [r["id"] for r in io.latest_snapshot(spark, base, "t", df.schema).collect()] == [1]
    io.write_snapshot(spark.createDataFrame([(2, "b")], "id long, v string"), base, "t", 4)
    assert [r["id"] for r in io.latest_snapshot(spark, base, "t", df.schema).collect()] == [2]


def test_archive_day_range_reaches_scan(spark, sf001):
    df = io.read_event_archive(spark, sf001, "2019-01-01", "2019-12-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(day" in plan and "LessThanOrEqual(day" in plan
    days = df.agg(F.min("day"), F.max("day")).first()
    assert str(days[0]) >= "2019-01-01" and str(days[1]) <= "2019-12-31"


def test_seed_if_empty(spark):
    empty = spark.createDataFrame([], schemas.BADGES)
    rows = spark.createDataFrame([(1, "n", "d", "t", None, None)], schemas.BADGES)
    assert io.seed_if_empty(empty, rows).count() == 1
    assert io.seed_if_empty(rows, empty).count() == 1


def test_landed_pages_keep_their_origin_and_bad_ones_are_set_aside(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)
    # Made-up pages: two readable ones, a cut-off one and an error message.
    usable = json.dumps({"number": 2, "title": "Add a test", "body": "x" * 100, "html_url": "https://forge.example.test/o/r/2",
                         "created_at": "2023-02-03T04:05:06Z", "labels": [{"name": "easy"}]})
    rows = [("search", "easy", "2024-01-01..2024-06-30", 1, at, '{"items": [{"number": 1, "title": "a\\u0000b"}, ' + usable + "]}"),
            ("repo", "o/r", None, 3, at, '[{"number": 7, "pull_request": {}, "labels": [{"name": null}]}]'),
            ("repo", "o/r", None, 4, at, '[{"number": 8'), ("search", "easy", None, 2, at, '{"message": "limit"}')]
    pages.write_pages(spark.createDataFrame(rows, pages.LANDED_PAGE), str(tmp_path / "pages"))
    landed = pages.read_pages(spark, str(tmp_path / "pages"))
    assert {(r["page"], r["reject_reason"]) for r in landed.collect()} == {
        (1, None), (3, None), (4, "invalid_json"), (2, "no_issues")}
    got = {r["number"]: r for r in pages.issue_rows(landed).collect()}
    assert set(got) == {1, 2, 7} and len({r["fetch_id"] for r in got.values()}) == 3
    assert (got[1]["title"], got[2]["position"], got[2]["query"], got[1]["fetched_at"]) == ("a\0b", 1, "easy", at)
    assert got[7]["pull_request"] is not None and got[7]["labels"][0]["name"] is None
    grown = collect_corpus(pages.issue_rows(landed), spark.createDataFrame([], schemas.TAGGED_CORPUS)).collect()
    assert [(r["issue_number"], r["difficulty_label"], r["source"]) for r in grown] == [(2, "beginner", "tags")]
