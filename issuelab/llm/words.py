"""Words of Arrow text columns as NumPy arrays, for operators that work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES,
           max_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a part hold about ``max_bytes``; a longer text is a part of its own."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.maximum(np.cumsum(size) // max_bytes, 0) * batch.num_rows + np.arange(batch.num_rows) // max_rows
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of characters other than ASCII white space.

    Returns the row of each word, its code, and the distinct words by code.
    Null counts as an empty text.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(texts), dtype=np.int64), counts)
    distinct = coded.dictionary.to_pylist()
    if "" in distinct:
        there = code != distinct.index("")
        row, code = row[there], code[there]
    return row, code, distinct


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash for each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
