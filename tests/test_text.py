"""Text functions on worked cases, and what must hold for any string."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from issuelab.functions import text as tx

CASES = [
    (tx.clean_text, None, ""),
    (tx.clean_text, "\u00a0 one\r\ntwo \t", "one\ntwo"),
    (tx.clean_text, "one\r\n\r\n\r\n\r\ntwo", "one\n\ntwo"),
    (tx.clean_text, "a\x00b", "ab"),
    (tx.normalize_for_model, None, ""),
    (tx.normalize_for_model, "Fails at https://x.test/a?b=1, v2.0!", "fails at v2 0"),
    (tx.normalize_for_model, "before ```x = 1``` after", "before code after"),
    (tx.normalize_for_model, "na\u00efve snake_case kebab-case", "na ve snake_case kebab-case"),
    (tx.linked_issue_count, "#1, again #1 and x#22, not #y", 3),
    (tx.linked_issue_count, None, 0),
    (tx.repo_from_url, "https://api.test/repos/acme/tool/", "acme/tool"),
    (tx.repo_from_url, None, ""),
    (tx.fence_count, "```a``` and ```b", 3),
    (tx.closed_code_blocks, "```a``` and ```b", 1),
    (tx.split_code_blocks, "```a``` and ```b", 2),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


@pytest.mark.parametrize(("fn", "value", "expected"), CASES)
def test_worked_cases(spark, fn, value, expected):
    assert _apply(spark, [value], fn) == [expected]


def test_model_text_repeats_the_title_and_cuts_the_body(spark):
    row = spark.createDataFrame([("Fix It", "b" * 600)], "t string, b string").select(tx.model_text("t", "b")).first()
    assert row[0] == "fix it fix it fix it " + "b" * 500


def test_non_ascii_share(spark):
    third, more = _apply(spark, ["\u00e9" * 3 + "a" * 7, "\u00e9" * 4 + "a" * 6], tx.non_ascii_ratio)
    assert third <= 0.3 < more


def test_white_space_set_is_pythons():
    assert set(tx.WS_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


# Made-up strings mixing the characters the functions treat specially.
ALPHABET = st.sampled_from(list("ab Z09_-#`\r\n\t\x00\x0b\x1c\x85\xa0\u2028\u3000\u00e9h:/tp.") + ["http://q", "```"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=40)


@settings(max_examples=6, deadline=None)
@given(TEXTS)
def test_any_text(spark, values):
    clean = _apply(spark, values, tx.clean_text)
    assert clean == _apply(spark, clean, tx.clean_text)
    assert all(c == c.strip() and "\r" not in c and "\n\n\n" not in c for c in clean)
    assert all(re.fullmatch(r"(?:[a-z0-9_-]+(?: [a-z0-9_-]+)*)?", n) for n in _apply(spark, values, tx.normalize_for_model))
