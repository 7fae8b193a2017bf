"""The filter audit against its reference SQL, and its bit counts against plain ones."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from issuelab.llm import filter_audit
from tests.conftest import assert_same_rows, duck

SQL = Path(filter_audit.__file__).with_suffix(".sql").read_text(encoding="utf-8")


def _check(spark, folder):
    got = filter_audit.audit_filters(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))).toPandas()
    assert_same_rows(got, duck(str(folder), SQL))
    return got


def test_stored_tables(spark, sf001):
    assert len(_check(spark, sf001)) % 600 == 0


def test_odd_rows(spark, tmp_path):
    """Texts made up for this test: at and around each limit, copies over several languages, null and empty ones."""
    words = [f"w{i}" for i in range(100)]
    texts = [None, "", " \x0b\n", " ".join(words * 2), " ".join(words[:99] + words[:1] + words), "A" * 3 + "b" * 97, "A" * 4 + "b" * 97, "a|b", "É" * 50,
             *[" ".join(words * 2)] * 40, "x " * 100_000]
    rows = [(i, t, [None, "", "de", "en"][i % 4], "clash") for i, t in enumerate(texts)] + [(3, texts[3], "de", "clash")]
    pd.DataFrame(rows, columns=["doc_id", "text", "lang", "part"]).to_parquet(tmp_path / "documents.parquet")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)]
    pd.DataFrame(labels, columns=["doc_id", "quality", "toxic"]).to_parquet(tmp_path / "labels.parquet")
    got = _check(spark, tmp_path)
    assert set(got.part) == {"", "de", "en"}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([(1, 1, 1)], "doc_id bigint, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 1000, 12_345])
def test_bit_counts(n):
    words = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint32)
    assert filter_audit.positional_popcount(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]
