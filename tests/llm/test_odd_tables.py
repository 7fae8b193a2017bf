"""Every corpus job over tables with nulls, repeated rows, odd texts and extra columns, and over empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from issuelab.llm import jobs

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"
PAGES = "page_id bigint, url string, html string"
# Names that the operators use for columns of their own.
CLASHING = ["size", "shard", "slot", "rate", "target", "copies", "score", "kept", "class_id", "host", "rule", "verdict", "toxic",
            "item_id", "id", "cell", "one", "bands", "n"]

PROSE = " ".join(f"word{i % 97} and{i % 89}" for i in range(300))
# Made-up rows: null, empty, blank and very long texts, signs only, a repeated row, a repeated id and a missing id.
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, "\0   ?! \U0001f600", "en", None, 9),
       (5, PROSE, "en", "a", 1), (5, PROSE, "en", "a", 1), (6, PROSE + " end", None, "b", 1), (7, "x" * 300_000, "en", "b", 1),
       (8, "many words " * 40_000, "en", "b", 1), (None, "no id here", "en", "a", 1), (None, None, None, None, None), (9, PROSE, "de", "c", 1),
       (5, "another text under a used id", "en", "a", 1)]
WEB = [(1, None, None), (2, "", ""), (3, "no address", "plain text"), (4, "http://", "<p>open <b>tags"), (5, "https://a.net/x?y#z", "</p></div>&#0;&bogus;"),
       (5, "https://a.net/x?y#z", "</p></div>&#0;&bogus;"), (None, "https://example.org/fr/", "<article><p>" + "long text. " * 20_000 + "</p></article>")]
VECTORS = [(1, None), (2, [1.0, None]), (3, [0.5, 2.0]), (3, [0.5, 2.0]), (None, [1.0, 1.0]), (4, [-3.0, 0.0])]
#: Jobs whose rows are not those of their table.
ROWS = {"benchmark_leaks": 0, "filter_effects": 3 * 600, "whitened_embeddings": 4 * 2}
BY_PAGE = {"url_verdicts", "page_texts"}
JOBS = ["mixed_sources", "language_scores", "exact_duplicates", "piece_counts", "toxicity_scores", "url_verdicts",
        "near_duplicate_classes", "page_texts", "benchmark_leaks", "document_shards", "token_checksums", "filter_effects",
        "whitened_embeddings"]


def _write(spark, folder, documents, pages):
    tables = {"documents": spark.createDataFrame(documents, DOCUMENTS), "pages": spark.createDataFrame(pages, PAGES),
              "benchmark": spark.createDataFrame([(1, None), (None, PROSE), (2, "")] if documents else [], "item_id bigint, text string"),
              "embeddings": spark.createDataFrame(VECTORS if documents else [], "vec_id bigint, embedding array<float>"),
              "labels": spark.createDataFrame([(5, 1, None), (None, 0, 1)] if documents else [], "doc_id bigint, quality int, toxic int")}
    for name, df in tables.items():
        extra = [F.lit("extra").alias(c) for c in CLASHING if c not in df.columns]
        df.select("*", *extra).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("odd"), ODD, WEB)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize("name", JOBS)
def test_odd_rows_keep_their_place(spark, odd_tables, name):
    rows = getattr(jobs, name)(spark, odd_tables).collect()
    assert len(rows) == ROWS.get(name, len(WEB if name in BY_PAGE else ODD))


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_no_rows(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).collect() == []
