"""Audit how filters interact: what each removes in every order that they can run in.

Applying filters in all orders would read the documents once for each order.
Here each document becomes one word instead, a bit for every subset of the
filters, set where the document survives that subset.  Adding up the bits of
all words, position by position, gives the survivors of every subset, and any
order is a path through the subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelab.llm.mixing import WORD
from issuelab.session import materialize

#: A word has 32 bits, one for each subset of so many filters.
MOST_FILTERS = 5
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SIGNS = "[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """What makes a text fail: too short, repetitive, shouting, or holding signs of markup and code."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {"A": F.size(words) < LEAST_WORDS,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
            "C": capitals * 100 > F.length(text) * MOST_CAPITALS_PERCENT,
            "D": text.rlike(SIGNS)}


def survival_words(failed: np.ndarray) -> np.ndarray:
    """The word of each set of failed filters: bit ``s`` is set where none of them is in subset ``s``."""
    sets = np.arange(1 << MOST_FILTERS, dtype=np.uint32)
    table = np.bitwise_or.reduce(((sets[:, None] & sets) == 0).astype(np.uint32) << sets, axis=1)
    return table[failed]


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into a sum of that weight
    and a carry of twice the weight, for all 32 positions at once.  At most two
    words of each weight are left, whose bits are then added up.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while (third := len(words) // 3):
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coded = batch.column("part").dictionary_encode()
        code = coded.indices.to_numpy()
        words = survival_words(batch.column("failed").to_numpy())
        labels = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic")]
        order = np.argsort(code, kind="stable")
        counts = [np.stack([positional_popcount(words[rows]), *(positional_popcount(words[rows[label[rows]]]) for label in labels)])
                  for rows in np.split(order, np.flatnonzero(np.diff(code[order])) + 1) if len(rows)]
        if counts:
            n, good, toxic = np.stack(counts, axis=1).reshape(3, -1)
            yield pa.RecordBatch.from_arrays(
                [pc.take(coded.dictionary, pa.array(np.repeat(np.unique(code), 32))), pa.array(np.tile(np.arange(32, dtype=np.int32), len(counts))),
                 pa.array(n), pa.array(good), pa.array(toxic)], ["part", "subset", "n", "good", "toxic"])


def subset_survivors(rows: DataFrame) -> DataFrame:
    """``part, subset, n, good, toxic``: documents that pass every filter of a subset, all and by label.

    ``rows`` have ``part``, ``failed`` (an integer with a bit for each filter
    that the document fails) and the flags ``good`` and ``toxic``.  Subsets are numbered
    by the same bits.
    """
    found = rows.select("part", F.col("failed").cast("int"), "good", "toxic").mapInArrow(
        _survivors, "part string, subset int, n bigint, good bigint, toxic bigint")
    return found.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def order_effects(survivors: DataFrame, filters: str) -> DataFrame:
    """What each step of each order of ``filters`` (one letter each) does, from the survivors of every subset."""
    def subset(letters: Column) -> Column:
        return reduce(lambda a, b: a + b, [F.when(F.contains(letters, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(filters)])

    def at(mask, count: str) -> Column:
        return F.element_at(F.col("_counts"), mask + 1)[count]

    everything = F.lit((1 << len(filters)) - 1)
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    counted = F.array_sort(F.collect_list(F.struct("subset", "n", "good", "toxic")))
    steps = (survivors.groupBy("part").agg(counted.alias("_counts")).select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("_before", subset(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
             .withColumn("_own", subset(F.col("filter"))).withColumn("_after", F.col("_before") + F.col("_own")))
    removed, own = at(F.col("_before"), "n") - at(F.col("_after"), "n"), F.col("_own")
    return steps.select(
        "part", "filter_order", "step", "filter", at(F.col("_after"), "n").alias("kept"), removed.alias("removed"),
        (at(F.lit(0), "n") - at(own, "n") - removed).alias("redundant"),
        (at(everything - own, "n") - at(everything, "n")).alias("unique_fails"),
        *[(at(F.col("_before"), x) - at(F.col("_after"), x)).alias(f"{x}_lost") for x in ("good", "toxic")],
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, with what that step removes.

    ``docs`` have ``doc_id, text, lang``, ``labels`` ``doc_id, quality, toxic``.  To the
    filters of ``text_failures`` comes E: the text is also that of a document with a smaller id.
    A part is a language; null counts as an empty one, and a null text as an empty text.
    Rows without an id are never copies and have no labels.  Rows that repeat an
    id count each; so do their labels, of which the highest holds.  An empty table has no parts.

    A document is no copy if it is the first one of its text, so documents
    look themselves up among the first ones: however many copies a text has,
    the join's keys stay unique.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    bits = reduce(lambda a, b: a + b, [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())])
    rows = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                                   bits.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")))
    first = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("_first"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("_labelled")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    copied = F.when(F.col("_first").isNull() & F.col("doc_id").isNotNull(), 1 << len(failures)).otherwise(0)
    words = (rows.join(first, (F.col("doc_id") == F.col("_first")) & (F.col("digest") == F.col("_digest")), "left")
             .join(marks, F.col("doc_id") == F.col("_labelled"), "left")
             .select("part", (F.col("failed") + copied).alias("failed"),
                     *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))
    return order_effects(subset_survivors(words), "".join(failures) + "E")
