"""Exact duplicates by a cuckoo-filter index of live text digests.

Texts are equal when their SHA-256 digests are, after lower-casing A to Z.
Every task keeps an index of the digests that it has met.  An index of bounded
size first folds the copies within each input part; the folded rows are then
shuffled by digest and folded again, so that a text with very many copies
reaches its last task as one row for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelab.llm.common import fold_case

SLOTS = 4
KICKS = 64
#: Live digests that a task of the first pass keeps before it passes the oldest on.
LIVE = 200_000


class DigestIndex:
    """A set of digests with a value each, behind a cuckoo filter.

    The filter keeps a 16-bit fingerprint in one of two buckets.  A digest
    whose fingerprint is in neither is new.  A hit is verified against the
    stored digests of its content bucket.  When an insertion finds no free slot
    after ``KICKS`` moves, the filter is rebuilt from the stored digests with
    twice the buckets.
    """

    def __init__(self, buckets: int = 1024):
        self.content: dict[int, dict[bytes, list]] = {}
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        one = int.from_bytes(digest[2:8], "big") & self.mask
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _bucket(self, digest: bytes) -> dict[bytes, list]:
        return self.content.setdefault(int.from_bytes(digest[8:11], "big"), {})

    def get(self, digest: bytes) -> list | None:
        mark, one, two = self._places(digest)
        if mark in self.prints[one] or mark in self.prints[two]:
            return self._bucket(digest).get(digest)
        return None

    def add(self, digest: bytes, value: list) -> None:
        """Store a digest that is not in the index yet."""
        self._bucket(digest)[digest] = value
        self.size += 1
        if not self._place(digest):
            self._grow()

    def _place(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        for bucket in (one, two):
            if len(self.prints[bucket]) < SLOTS:
                self.prints[bucket].append(mark)
                return True
        bucket = two
        for turn in range(KICKS):
            slots = self.prints[bucket]
            slots[turn % SLOTS], mark = mark, slots[turn % SLOTS]
            bucket = self._other(bucket, mark)
            if len(self.prints[bucket]) < SLOTS:
                self.prints[bucket].append(mark)
                return True
        return False

    def _grow(self) -> None:
        buckets = 2 * len(self.prints)
        while True:
            self._clear(buckets)
            if all(self._place(d) for group in self.content.values() for d in group):
                return
            buckets *= 2

    def remove(self, digest: bytes) -> list | None:
        """Take a digest out again; its value, or None if it is not there."""
        group = self._bucket(digest)
        value = group.pop(digest, None)
        if not group:
            del self.content[int.from_bytes(digest[8:11], "big")]
        if value is not None:
            mark, one, two = self._places(digest)
            self.prints[one if mark in self.prints[one] else two].remove(mark)
            self.size -= 1
        return value

    def items(self) -> Iterator[tuple[bytes, list]]:
        for group in self.content.values():
            yield from group.items()


FOLDED = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _rows(pairs: list[tuple[bytes, list]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([d for d, _ in pairs], pa.binary()), pa.array([v[0] for _, v in pairs], pa.int64()),
         pa.array([v[1] for _, v in pairs], pa.int64())], schema=FOLDED)


def fold(live: int | None = None):
    """A function over Arrow batches ``digest, keep_id, group_size`` that merges rows with equal digests.

    With ``live`` the index holds that many digests at most: the oldest half
    is then emitted and removed, and may come up again in a later row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            for digest, keep, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                value = index.get(digest)
                if value is None:
                    index.add(digest, [keep, size])
                else:
                    value[1] += size
                    if keep is not None and (value[0] is None or keep > value[0]):
                        value[0] = keep
            if live and index.size > live:
                oldest = [d for d, _ in zip((d for d, _ in index.items()), range(index.size // 2), strict=False)]
                yield _rows([(d, index.remove(d)) for d in oldest])
        out = []
        for item in index.items():
            out.append(item)
            if len(out) == 10_000:
                yield _rows(out)
                out = []
        yield _rows(out)
    return run


def mark_duplicates(docs: DataFrame, live: int = LIVE) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    The row with the largest id stays; a null text counts as an empty one.  A
    row without an id is counted in its group and stays only where no row of
    the group has one.  Rows that repeat an id are all kept or all dropped.
    """
    text = fold_case(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))
    kind = "digest binary, keep_id bigint, group_size bigint"
    part = rows.select("digest", F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = part.mapInArrow(fold(live), kind).repartition("digest").mapInArrow(fold(), kind)
    copied = groups.where("group_size > 1").select(F.col("digest").alias("_digest"), "keep_id", "group_size")
    keep = F.when(F.col("_digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(copied, F.col("digest") == F.col("_digest"), "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))
