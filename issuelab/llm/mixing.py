"""Mix sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelab.llm.common import broadcast_if_small

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
DRAWS = 16


def word_count(text) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(doc_id, number) -> Column:
    """A number in [0, 1) fixed by the document and the draw's number."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, number), 11).cast("double") / float(2 ** 53)


def _copies(rate, draw) -> Column:
    whole = F.floor(rate)
    return (whole + (draw < rate - whole).cast("int")).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``source, source_size, target`` of rows ``source, size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes.  No target exceeds ``most`` times its source's
    size; what is cut there goes to the others by weight.  With the sources
    sorted by cap over weight, that common level is the largest of the levels
    that hold once the first k sources are full.  There is one row per source,
    so these windows see a short table.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    per = (per.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
           .withColumn("_cap", F.col("source_size") * F.lit(most)))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    full = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(all_rows) * F.lit(share)
    per = per.withColumn("_level", (budget - full) / open_weight)
    level = F.max("_level").over(all_rows)
    return per.select("source", "source_size", F.least("_cap", level * F.col("_weight")).alias("target"))


def repetition_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                     most: float = MOST, draws: int = DRAWS) -> DataFrame:
    """``source, source_size, target, rate, draw`` of rows ``doc_id, source, size``.

    A document is taken ``floor(rate)`` times and once more with a probability
    of the rest.  That draw is hashed from the document's id and a number; of
    ``draws`` numbers each source uses the one whose sum comes nearest to its
    target, which keeps sources with a few long documents close to it.
    """
    targets = source_targets(sizes, weights, share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    tried = _with_rates(sizes, targets).groupBy("_rate_source").agg(
        *[F.sum(F.col("size") * _copies(F.col("rate"), _draw(F.col("doc_id"), F.lit(i)))).alias(f"_taken{i}")
          for i in range(draws)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_taken{i}") - F.col("target")).alias("gap"), F.lit(i).alias("draw"))
                                 for i in range(draws)]))
    return (targets.join(tried, F.col("source").eqNullSafe(F.col("_rate_source")))
            .select("source", "source_size", "target", "rate", best["draw"].alias("draw")))


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    named = rates.withColumnRenamed("source", "_rate_source")
    return rows.join(broadcast_if_small(named), rows["source"].eqNullSafe(F.col("_rate_source")))


def mix_sources(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``source_size, target, copies`` to rows with ``doc_id`` and ``source``.

    ``copies`` says how often the mix takes the document, 0 included.  Equal
    ids draw alike, so repeated rows and reruns agree; rows without an id share
    one draw.  An empty table stays empty.
    """
    return (_with_rates(rows, rates)
            .withColumn("copies", _copies(F.col("rate"), _draw(F.col("doc_id"), F.col("draw"))))
            .drop("_rate_source", "rate", "draw"))


def repeat_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """Emit each row ``copies`` times with ``columns`` only."""
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies"))).alias("_time")
    return mixed.where(F.col("copies") > 0).select(*columns, times).drop("_time")
