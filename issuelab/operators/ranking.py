"""Exact positions within groups that stay balanced when one group is huge.

A plain ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to
one task, so a group holding a third of the rows becomes one task holding a
third of the data.  ``rank_within`` range-partitions on ``(g, o)`` instead:
every task gets an equal slice, numbers its rows locally and adds the number
of rows of the same group in earlier slices.  The slices are written once and
read twice: cut anew for each use, they could differ.  The offset table has at most
one row per (slice, group) and is aggregated, never collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelab.session import materialize


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order_cols`` order.

    ``order_cols`` should make the order total (end with a unique key) so the
    positions are reproducible.  NULL group values form one group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_cols] + [F.col(o) if isinstance(o, str) else o for o in order_cols]
    sliced = materialize(df.repartitionByRange(n, *keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_slice", F.spark_partition_id())
                         .withColumn("_seqno", F.monotonically_increasing_id()))
    counts = (sliced.groupBy("_slice", *group_cols)
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_seqno").alias("_first")))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    o = offsets.select(F.col("_slice").alias("_o_slice"), *[F.col(g).alias(f"_o_{g}") for g in group_cols],
                       "_before", "_first")
    cond = reduce(lambda a, b: a & b,
                  [F.col("_slice") == F.col("_o_slice")]
                  + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols])
    out = sliced.join(o, cond, "inner")
    pos = (F.col("_before") + (F.col("_seqno") - F.col("_first")) + 1).cast("long")
    return out.withColumn(name, pos).drop("_slice", "_seqno", "_o_slice", "_before", "_first",
                                           *[f"_o_{g}" for g in group_cols])


def first_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], n: int,
                      name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group with their position.

    Planned as a partial per-task limit before the shuffle and a final one
    after it, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
