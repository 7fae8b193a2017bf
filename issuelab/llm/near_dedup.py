"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text is its five-word shingles, weighted by how often they occur.  Each
shingle arrives at random times whose rate is its weight; every register of
the signature keeps the shingle that arrives first.  Two signatures then agree
in a register with the probability Jaccard similarity of the texts.  Arrivals
later than all registers of a text cannot change it, so most shingles stop
after their first.

Texts that agree in all registers of a band are candidates.  A pair counts as
near-duplicate if the shared share of all shingles, repeats counted, is at
least ``SIMILARITY``; classes are what such links connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelab.llm.common import broadcast_if_small
from issuelab.llm.components import connected_components
from issuelab.llm.words import hash_words, mix, slices, split
from issuelab.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 6
#: In buckets of up to so many texts all open pairs are compared singly, in larger ones block by block.
SMALL = 32
BLOCK = 1024

_PAD = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct shingle, and two hashes of each text's words.

    Words are compared in lower case without punctuation.  A text of one to
    four words is one shingle; a text without words has none.
    """
    row, code, words = split(texts)
    bare = ["".join(filter(str.isalnum, w)).lower() if not w.isalnum() else w.lower() for w in words]
    there = np.array([bool(b) for b in bare], bool)[code] if len(code) else np.zeros(0, bool)
    row, value = row[there], (hash_words(bare)[code] if len(code) else np.zeros(0, np.uint64))[there]
    count = np.bincount(row, minlength=len(texts))
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    spot = mix(value + place.astype(np.uint64) * _STEP)
    ends = np.cumsum(count)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (spot, (spot ^ _PAD) * (spot | np.uint64(1)))]
    one, two = (total[ends] - total[ends - count] for total in sums)

    padded = np.where(count, np.maximum(count, SHINGLE), 0)
    start = np.cumsum(padded) - padded
    line = np.full(padded.sum(), _PAD)
    line[start[row] + place] = value
    n = np.where(count, padded - SHINGLE + 1, 0)
    text = np.repeat(np.arange(len(texts)), n)
    begin = start[text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    key = np.zeros(max(len(line) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        key += line[i:i + len(key)] * _PLACES[i]
    key = mix(key[begin])
    # The row stands in the upper 16 bits, so one sort groups the shingles of each text.
    key, times = np.unique(text.astype(np.uint64) << np.uint64(48) | key >> np.uint64(16), return_counts=True)
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), times, np.stack([one, two])


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures: for each text and register the shingle that arrived first."""
    time, first = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    now, salt, turn = np.zeros(len(row)), np.zeros(1, np.uint64), 0
    while len(row):
        salt, turn = salt + _STEP, turn + 1
        draw = mix(shingle + salt)
        now = now - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weight
        register = ((mix(draw) >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        spot = row * registers + register
        np.minimum.at(time, spot, now)
        won = time[spot] == now
        first[spot[won]] = shingle[won]
        if turn < 8 or turn % 8 == 0:
            latest = time.reshape(texts, registers).max(axis=1)
        on = now < latest[row]
        row, shingle, weight, now = row[on], shingle[on], weight[on], now[on]
    return first.reshape(texts, registers)


def _sign(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                row, shingle, times, words = shingles(part.column("text"))
                signed = signatures(row, shingle, times.astype(float), n, bands * rows).reshape(n, bands, rows)
                key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (n, bands))
                for i in range(rows):
                    key = mix(key + signed[:, :, i])
                has = np.bincount(row, minlength=n) > 0
                keys = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(has * bands)]), pa.int32()),
                                                pa.array(key[has].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(w.view(np.int64)) for w in words), keys],
                                                 ["doc_id", "one", "two", "bands"])
    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, elements``: a text's shingles as 32-bit numbers, each repeat as one of its own."""
    for batch in batches:
        for part in slices(batch, "text"):
            row, shingle, times, _ = shingles(part.column("text"))
            repeat = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            element = mix(np.repeat(shingle, times) + repeat.astype(np.uint64) * _STEP).astype(np.uint32).view(np.int32)
            ends = np.cumsum(np.bincount(np.repeat(row, times), minlength=part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                                 pa.array(element))], ["doc_id", "elements"])


def _similar(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough."""
    one = elements.select(F.col("doc_id").alias("a"), F.col("elements").alias("_of_a"))
    two = elements.select(F.col("doc_id").alias("b"), F.col("elements").alias("_of_b"))
    shared = F.size(F.array_intersect("_of_a", "_of_b"))
    every = F.size("_of_a") + F.size("_of_b")
    return pairs.join(one, "a").join(two, "b").where(shared >= SIMILARITY * (every - shared)).select("a", "b")


def _block_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar texts of one pair of blocks; never more than there are texts."""
    ids, sets = group["doc_id"].to_numpy(), [np.asarray(e) for e in group["elements"]]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[code] > 1
    owner, code = owner[common], np.unique(code[common], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(code.max(initial=-1)) + 1, 4096):
        here = (code >= low) & (code < low + 4096)
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[here], code[here] - low] = 1
        shared += holds @ holds.T
    linked = shared >= SIMILARITY * (size[:, None] + size[None, :] - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        low = np.array([label[near].min() for near in linked])
        if (low == label).all():
            break
        label = low
    moved = label != np.arange(len(sets))
    return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})


def near_duplicates(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for every row of ``docs`` (``doc_id, text``).

    ``class_id`` is the smallest id of the class, and that document is kept.
    Documents without words, and rows without an id, stay alone and are kept.
    Rows that repeat an id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(texts.mapInArrow(_sign(bands, rows), "doc_id bigint, one bigint, two bigint, bands array<bigint>"))
    usable = signed.where("doc_id is not null and size(bands) > 0")
    distinct = usable.groupBy("one", "two").agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count(F.lit(1)).alias("n"))
    distinct = distinct.select("one", "two", "n", F.col("first.doc_id").alias("text_id"), F.col("first.bands").alias("bands"))

    member = distinct.select(F.explode("bands").alias("bucket"), F.col("text_id").alias("doc_id"))
    buckets = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low")).where("n > 1")
    member = materialize(member.join(buckets, "bucket"))
    wanted = member.select("doc_id").distinct()
    elements = materialize(texts.join(broadcast_if_small(wanted), "doc_id", "left_semi").mapInArrow(
        _elements, "doc_id bigint, elements array<int>").dropDuplicates(["doc_id"]))

    first = member.where("doc_id <> low").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct()
    links = materialize(_similar(first, elements))
    links = materialize(links.union(_open_links(member, connected_components(links), elements)))
    classes = connected_components(links)

    named = (distinct.join(classes, F.col("text_id") == F.col("node"), "left")
             .select("one", "two", "n", F.coalesce("component", "text_id").alias("class_id")))
    sizes = named.groupBy("class_id").agg(F.sum("n").alias("class_size")).where("class_size > 1")
    named = named.join(sizes, "class_id").select("one", "two", "class_id", "class_size")
    grouped = F.col("doc_id").isNotNull() & (F.size("bands") > 0)
    found = signed.join(named, ["one", "two"], "left").select(
        "doc_id", F.when(grouped, F.col("class_id")).alias("class_id"), F.when(grouped, F.col("class_size")).alias("class_size"))
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
                        F.coalesce("class_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def _open_links(member: DataFrame, classes: DataFrame, elements: DataFrame) -> DataFrame:
    """Links inside buckets whose texts are not yet of one class.

    Small buckets give their pairs of different classes.  In large ones texts
    are dealt to blocks of bounded size, and each pair of blocks is compared
    in one task, which returns connecting links only.
    """
    known = member.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "n", "doc_id", F.coalesce("component", "doc_id").alias("of"))
    several = known.groupBy("bucket").agg(F.min("of").alias("_low"), F.max("of").alias("_high")).where("_low < _high")
    known = materialize(known.join(several.select("bucket"), "bucket", "left_semi"))

    small = known.where(F.col("n") <= SMALL)
    one = small.select("bucket", F.col("doc_id").alias("a"), F.col("of").alias("_a"))
    two = small.select("bucket", F.col("doc_id").alias("b"), F.col("of").alias("_b"))
    pairs = one.join(two, "bucket").where("a > b and _a <> _b").select("a", "b").distinct()

    blocks = F.ceil(F.col("n") / (BLOCK / 2)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    large = (known.where(F.col("n") > SMALL).withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("doc_id", "bucket", F.least("_own", "_other").alias("_x"), F.greatest("_own", "_other").alias("_y")))
    found = large.join(elements, "doc_id").groupBy("bucket", "_x", "_y").applyInPandas(
        _block_links, "a bigint, b bigint")
    return _similar(pairs, elements).union(found)
