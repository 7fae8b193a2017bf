"""Find benchmark passages in documents, also where numbers, names or units were changed.

Texts become templates: words in lower case, with a typed placeholder for each
number, unit and name.  A document leaks an item if it holds a passage of
``WINDOW`` words of it, or all of a shorter item.  The passage may match word for
word, or as a template; then equal values of the item must also be equal in the
document.  Each passage is judged by itself, so text around it never clears a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelab.llm.common import BROADCAST_ROWS, broadcast_if_small
from issuelab.llm.words import hash_words, mix, slices, split
from issuelab.session import materialize

WINDOW = 13
#: A passage with fewer words besides its placeholders tells too little and is compared word for word.
LEAST_WORDS = 5

UNITS = frozenset("mm cm m km inch inches foot feet mile miles mg g kg ounce ounces pound pounds ml l litre litres liter "
                  "liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year "
                  "years cent cents dollar dollars euro euros percent degree degrees".split())
NUMBER_WORDS = frozenset("zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty "
                         "sixty seventy eighty ninety hundred thousand million".split())

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_WORD, _NUMBER, _UNIT, _NAME = range(4)
WINDOWS = "id bigint, at bigint, words int, template bigint, slots array<bigint>"
#: An odd factor and its inverse in 64-bit arithmetic.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_FILTER = 1 << 22


def _kinds(words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Bare words, their kind, whether they would be a name inside a sentence, and whether they end one."""
    bare = [_EDGES.sub("", w) for w in words]
    low = [b.lower() for b in bare]
    kind = np.array([_NUMBER if b[:1].isdigit() or b in NUMBER_WORDS else _UNIT if b in UNITS else _WORD for b in low], np.int8)
    name = np.array([b[:1].isupper() and b[1:].islower() for b in bare], bool)
    ends = np.array([w.rstrip("\"')]»”").endswith((".", "!", "?", ":")) for w in words], bool)
    return low, kind, name, ends


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Sums:
    """Hashes of all windows of a row of symbols, each the difference of two running sums."""

    def __init__(self, symbols: np.ndarray):
        self.back = _powers(_BACK, len(symbols) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * _powers(_STEP, len(symbols)), dtype=np.uint64)])

    def __call__(self, begin: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[begin + length] - self.sums[begin]) * self.back[begin]


class KnownTemplates:
    """A set of hashes; most others are turned away by a table of bits."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.there = np.sort(hashes), np.zeros(_FILTER, bool)
        self.there[hashes & (_FILTER - 1)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that are in the set."""
        maybe = np.flatnonzero(self.there[hashes & (_FILTER - 1)])
        spot = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), max(len(self.hashes) - 1, 0))
        return maybe[self.hashes[spot] == hashes[maybe]] if len(maybe) else maybe


def template_windows(ids: pa.Array, texts: pa.Array, lengths: tuple[int, ...], known: KnownTemplates | None = None,
                     whole: bool = False) -> pa.RecordBatch:
    """``id, at, words, template, slots`` of every window of the given lengths; with ``known`` only those in it.

    ``slots`` holds the values behind the placeholders and is null for a window
    taken word for word.  With ``whole``, windows shorter than the longest are
    whole texts.  In windows of fewer than ``LEAST_WORDS`` words the signs between them count too.
    """
    row, code, words = split(texts)
    low, kind, name, ends = _kinds(words)
    there = np.array([bool(w) for w in low], bool)[code] if len(code) else np.zeros(0, bool)
    signs = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(there, np.uint64(0), hash_words(words)[code] if len(code) else 0), dtype=np.uint64)])
    signs = np.diff(signs[:-1][there], prepend=np.uint64(0))
    row, code = row[there], code[there]
    value = hash_words(low)[code] if len(code) else np.zeros(0, np.uint64)
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | ends[code[:-1]]
    capital = (kind[code] == _WORD) & name[code] if len(code) else first
    kinds = np.where(capital & ~first, _NAME, kind[code]) if len(code) else np.zeros(0, np.int8)
    seen = np.where(kinds == _WORD, value, kinds.astype(np.uint64))
    plain = np.concatenate([[0], np.cumsum(kinds == _WORD)])
    exact, signed, loose = _Sums(value), _Sums(value + signs), _Sums(seen)
    count = np.bincount(row, minlength=len(texts))
    start = np.cumsum(count) - count
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]] = []

    def keep(begin: np.ndarray, template: np.ndarray, turned: np.ndarray | None, length: int) -> np.ndarray:
        template = mix(template + np.uint64(2 * length + (turned is not None)))
        kept = np.arange(len(begin)) if known is None else known.find(template)
        found.append((begin[kept], template[kept], np.full(len(kept), -1) if turned is None else turned[kept].astype(int), length))
        return kept

    for n in lengths:
        begin = np.flatnonzero(row[n - 1:] == row[:len(row) - n + 1]) if len(row) >= n else np.zeros(0, np.int64)
        if whole and n < max(lengths):
            begin = begin[count[row[begin]] == n]
        verbatim = keep(begin, exact(begin, n) if n >= LEAST_WORDS else signed(begin, n) - signs[begin], None, n)
        if n < LEAST_WORDS:
            continue
        if known is not None:
            begin = np.delete(begin, verbatim)
        telling = plain[begin + n] - plain[begin]
        keep(begin[telling >= LEAST_WORDS], loose(begin[telling >= LEAST_WORDS], n), np.zeros((telling >= LEAST_WORDS).sum()), n)
        # What stands before a passage must not tell whether its first word is a name: it is read both ways.
        was_name = kinds[begin] == _NAME
        both = capital[begin] & (telling + np.where(was_name, 1, -1) >= LEAST_WORDS)
        begin, was_name = begin[both], was_name[both]
        other = np.where(was_name, value[begin], np.uint64(_NAME))
        keep(begin, loose(begin, n) - seen[begin] + other, np.ones(len(begin)), n)

    slots = []
    for begin, _, turned, n in found:
        for b, t in zip(begin.tolist(), turned.tolist(), strict=True):
            slot = kinds[b:b + n] != _WORD
            slot[0] ^= t == 1
            slots.append(None if t < 0 else value[b:b + n][slot].view(np.int64).tolist())
    begin, template = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    text = row[begin]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array(begin - start[text]),
                                       pa.array(np.concatenate([np.full(len(f[0]), f[3], np.int32) for f in found])),
                                       pa.array(template.view(np.int64)), pa.array(slots, pa.list_(pa.int64()))],
                                      ["id", "at", "words", "template", "slots"])


def _windows(rows: DataFrame, id_col: str, lengths: tuple[int, ...], hashes: np.ndarray | None = None, whole: bool = False) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if hashes is None else KnownTemplates(hashes.view(np.uint64))
        for batch in batches:
            for part in slices(batch, "text"):
                yield template_windows(part.column("id"), part.column("text"), lengths, known, whole)

    return rows.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(run, WINDOWS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, item_ids, n_windows`` for each document that holds a benchmark passage; clean ones have no row.

    Where items share a passage, the one with the smallest id stands for all
    that have it, so a sentence of very many items costs no more than one of a
    single item.  ``n_windows`` counts the places in the document where a passage starts.
    Rows without an id cannot be named and are passed over; null and empty
    texts, and those of signs only, hold nothing.  While the benchmark has at most a million
    passages, their hashes go to the tasks, which then shuffle matching windows only; a
    larger one is joined with all windows.
    """
    windows = materialize(_windows(benchmark, "item_id", tuple(range(1, size + 1)), whole=True).where("id is not null")
                          .withColumn("same_as", F.transform("slots", lambda s: F.array_position("slots", s).cast("int")))
                          .groupBy("words", "template", "same_as").agg(F.min("id").alias("item_id")))
    hashes = windows.select("template").distinct().limit(BROADCAST_ROWS + 1).toArrow().column("template").to_numpy()
    lengths = tuple(r["words"] for r in windows.select("words").distinct().orderBy("words").collect())
    found = _windows(docs, "doc_id", lengths, hashes if len(hashes) <= BROADCAST_ROWS else None).where("id is not null")
    pairs = F.arrays_zip("slots", "same_as")
    consistent = F.col("slots").isNull() | F.forall(pairs, lambda p: p["slots"] == F.element_at("slots", p["same_as"]))
    return (found.join(broadcast_if_small(windows), ["words", "template"]).where(consistent)
            .groupBy(F.col("id").alias("doc_id"))
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.count_distinct("at").alias("n_windows")))
