"""Deal documents into shards on a consistent-hash ring with bounded loads.

The ring is cut into equal cells.  Every shard stands at many places on it
(virtual nodes), and a document belongs to the next place clockwise from its
cell.  A shard takes no more than its share of the rows; what overflows goes
on clockwise to the next shard that has room.  The shares add up to the
number of rows, so shard counts differ by one at most, and only overflowing
rows leave the shard that hashing gave them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
NODES = 32
CELLS = 16384


def _cell(doc_id, cells: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("cell")), F.lit(cells))


def _ring(spark, shards: int, nodes: int, cells: int) -> DataFrame:
    """One row ``places``: the virtual nodes in clockwise order as structs ``(at, shard)``."""
    shard = F.col("id") % shards
    at = F.pmod(F.xxhash64(shard, F.expr(f"id div {shards}"), F.lit("node")), F.lit(cells))
    node = F.struct(at.alias("at"), shard.alias("shard"))
    return spark.range(shards * nodes).agg(F.sort_array(F.collect_list(node)).alias("places"))


def _offers(ring: DataFrame) -> DataFrame:
    """``arc, turn, shard``: which shard the rows before place ``arc`` try in which turn."""
    onward = F.expr("""array_distinct(transform(
        concat(slice(places, arc + 1, size(places)), slice(places, 1, arc)), p -> p.shard))""")
    arcs = ring.select("places", F.posexplode("places").alias("arc", "_place"))
    return arcs.select("arc", F.posexplode(onward).alias("turn", "shard"))


def _placements(offers: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """``arc, shard, first, n, slot``: rows ``first .. first + n - 1`` of an arc fill the shard from ``slot`` on.

    The offers are gone through turn by turn.  Their number depends on the
    ring alone, whatever the number of documents.
    """
    both = (offers.select(F.struct("turn", "arc", "shard").alias("offer"), F.lit(None).cast("struct<arc:int,rows:bigint>").alias("arc"))
            .unionByName(counts.select(F.lit(None).cast("struct<turn:int,arc:int,shard:bigint>").alias("offer"),
                                       F.struct("arc", "rows").alias("arc"))))
    short = both.agg(F.sort_array(F.collect_list("offer")).alias("offers"), F.sort_array(F.collect_list("arc")).alias("arcs"),
                     F.sum("arc.rows").alias("total"))
    filled = F.expr(f"""
        aggregate(offers,
          named_struct('rest', transform(arcs, a -> a.rows), 'size', transform(arcs, a -> a.rows),
            'room', transform(sequence(0, {shards} - 1), s -> total div {shards} + if(s < total % {shards}, 1L, 0L)),
            'slot', transform(sequence(0, {shards} - 1), s -> 0L),
            'out', cast(array() as array<struct<arc:int,shard:bigint,first:bigint,n:bigint,slot:bigint>>)),
          (a, o) -> if(least(a.rest[o.arc], a.room[int(o.shard)]) = 0, a, named_struct(
            'rest', transform(a.rest, (x, i) -> if(i = o.arc, x - least(x, a.room[int(o.shard)]), x)),
            'size', a.size,
            'room', transform(a.room, (x, i) -> if(i = o.shard, x - least(x, a.rest[o.arc]), x)),
            'slot', transform(a.slot, (x, i) -> if(i = o.shard, x + least(a.room[i], a.rest[o.arc]), x)),
            'out', concat(a.out, array(named_struct('arc', o.arc, 'shard', o.shard,
              'first', a.size[o.arc] - a.rest[o.arc], 'n', least(a.rest[o.arc], a.room[int(o.shard)]),
              'slot', a.slot[int(o.shard)]))))),
          a -> a.out)""")
    return short.select(F.inline(filled))


def plan_shards(docs: DataFrame, shards: int = SHARDS, nodes: int = NODES, cells: int = CELLS) -> DataFrame:
    """``cell, first, last, shard, slot``: where the rows of each cell go, by their position in it.

    It needs the count of rows per cell, nothing else.  The result has at most
    ``cells`` plus the number of ring placements rows.
    """
    spark = docs.sparkSession
    ring = _ring(spark, shards, nodes, cells)
    counts = docs.groupBy(_cell(F.col("doc_id"), cells).alias("cell")).agg(F.count(F.lit(1)).alias("rows"))
    spans = ring.selectExpr("element_at(places, -1).at as end", """posexplode(transform(places, (p, i) ->
        named_struct('low', if(i = 0, 0L, places[i - 1].at + 1), 'high', p.at))) as (arc, span)""")
    by_cell = spans.select("arc", F.explode(F.expr(f"""concat(
        if(span.high >= span.low, sequence(span.low, span.high), cast(array() as array<bigint>)),
        if(arc = 0 and end < {cells} - 1, sequence(end + 1, {cells} - 1L), cast(array() as array<bigint>)))""")).alias("cell"))
    by_cell = by_cell.join(counts, "cell", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    before = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    by_cell = by_cell.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    every_arc = ring.select(F.posexplode("places").alias("arc", "_place")).select("arc")
    arc_rows = every_arc.join(by_cell.groupBy("arc").agg(F.sum("rows").alias("rows")), "arc", "left").select(
        "arc", F.coalesce("rows", F.lit(0)).alias("rows"))
    placed = _placements(_offers(ring), arc_rows, shards)
    first = F.greatest(F.col("first"), F.col("before"))
    last = F.least(F.col("first") + F.col("n"), F.col("before") + F.col("rows"))
    return (by_cell.where("rows > 0").join(placed, "arc").where(first < last)
            .select("cell", (first - F.col("before")).alias("first"), (last - F.col("before") - 1).alias("last"),
                    F.col("shard").cast("int").alias("shard"), (F.col("slot") + first - F.col("first")).alias("slot")))


def assign_shards(docs: DataFrame, plan: DataFrame, tie: list[Column], cells: int = CELLS) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``docs``.

    ``tie`` orders rows with equal ids, null ids included, so that reruns
    agree.  Rows are numbered within their cell; cells are equal stretches of
    the hash range, so no task gets more than its part of them.
    """
    cell = docs.withColumn("_cell", _cell(F.col("doc_id"), cells))
    order = Window.partitionBy("_cell").orderBy(F.xxhash64(F.col("doc_id"), F.lit("order")), "doc_id", *tie)
    seat = F.row_number().over(order) - 1
    where = F.broadcast(plan.select(F.col("cell").alias("_of"), F.col("first").alias("_first"), F.col("last").alias("_last"),
                                    F.col("shard").alias("_shard"), F.col("slot").alias("_slot")))
    out = cell.withColumn("_seat", seat).join(
        where, (F.col("_cell") == F.col("_of")) & F.col("_seat").between(F.col("_first"), F.col("_last")))
    return out.select(*[docs[c] for c in docs.columns], F.col("_shard").alias("shard"),
                      (F.col("_slot") + F.col("_seat") - F.col("_first")).alias("slot"))
