"""Samples and permutations: whole, repeatable and independent of partitioning."""

from __future__ import annotations

from issuelab.operators.archive import sample_rows
from issuelab.operators.corpus import shuffle_rows


def test_sample_has_exactly_n_rows_and_ignores_partitioning(spark):
    rows = spark.range(5000).withColumnRenamed("id", "key")
    one = [r.key for r in sample_rows(rows.repartition(7), 300, "key").collect()]
    two = [r.key for r in sample_rows(rows.coalesce(1), 300, "key").collect()]
    assert len(one) == len(set(one)) == 300 and set(one) == set(two)
    assert set(one) != {r.key for r in sample_rows(rows, 300, "key", seed=7).collect()}
    assert 2000 < sum(one) / 300 < 3000
    assert sample_rows(rows.limit(20), 300, "key").count() == 20
    assert sample_rows(rows.limit(0), 300, "key").count() == 0


def test_shuffle_is_a_repeatable_permutation(spark):
    rows = spark.range(1000).withColumnRenamed("id", "line_no")
    one = {r.line_no: r.position for r in shuffle_rows(rows.repartition(7)).collect()}
    assert one == {r.line_no: r.position for r in shuffle_rows(rows.coalesce(1)).collect()}
    assert sorted(one.values()) == list(range(1000)) and sorted(one) == list(range(1000))
    assert sum(one[i] < one[i + 1] for i in range(999)) in range(400, 600)
    assert one != {r.line_no: r.position for r in shuffle_rows(rows, seed=7).collect()}
