"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a token's class from the classes of the two tokens before
it, and the token within its class by its count in the corpus.  Frequent words
are classes of their own; other words are classed by their last two letters.
Counts and vectors cover all training texts: the vectors learn from how often
each class follows each pair of classes.  Two class vectors, scaled and added, are
multiplied with all output vectors; with few classes these products are made
once for all contexts, normalised, and looked up for each token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelab.llm.words import slices, split
from issuelab.session import materialize

#: Ends each text and counts as a token; no word contains a blank.
END = " "
WORD_CLASSES = 128
ENDING_CLASSES = 128
CLASSES = WORD_CLASSES + ENDING_CLASSES
#: So many of the most frequent tokens are sent to the tasks with their counts; the counts of others are joined.
FREQUENT = 50_000
SIZE = 24


class Corpus(NamedTuple):
    """Counts that scoring needs: all tokens, distinct tokens, frequent tokens, and tokens and distinct ones by ending class."""

    tokens: int
    distinct: int
    frequent: dict[str, int]
    singles: dict[str, int]
    in_class: np.ndarray


def ending_class(word) -> Column:
    return (F.crc32(F.right(word, F.lit(2))) % ENDING_CLASSES).cast("int")


def _classes(words: list[str], singles: dict[str, int]) -> np.ndarray:
    return np.array([singles[w] if w in singles else WORD_CLASSES + zlib.crc32(w[-2:].encode()) % ENDING_CLASSES for w in words],
                    np.int64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Row and code of each token, ends included, in text order."""
    row, code, words = split(pc.ascii_lower(pc.fill_null(texts, "")))
    ends = np.cumsum(np.bincount(row, minlength=len(texts)))
    return np.insert(row, ends, np.arange(len(texts))), np.insert(code, ends, len(words)), [*words, END]


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word, n`` over all of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20, 1 << 20):
                _, code, words = _tokens(part.column("text"))
                n = np.bincount(code, minlength=len(words))
                there = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()).take(pa.array(there)), pa.array(n[there], pa.int64())],
                                                 ["word", "n"])

    return texts.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def summarise(counts: DataFrame) -> Corpus:
    """Read the corpus's totals; at most ``FREQUENT`` words come to the driver, found by a histogram of their counts."""
    total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    height = F.floor(F.log2("n") * 32)
    levels = counts.groupBy(height.alias("height")).count().orderBy(F.desc("height")).collect()
    low, words = float("inf"), 0
    for level in levels:
        words += level["count"]
        if words > FREQUENT:
            break
        low = level["height"]
    frequent = {r["word"]: r["n"] for r in counts.where(height >= low).collect()}
    names = [END, *sorted(frequent.keys() - {END}, key=lambda w: (-frequent[w], w))[:WORD_CLASSES - 1]]
    singles = {w: i for i, w in enumerate(names)}
    rest = counts.where(~F.col("word").isin(names)).groupBy(ending_class(F.col("word")).alias("k")).agg(F.sum("n"), F.count(F.lit(1)))
    in_class = np.ones(ENDING_CLASSES)
    for k, tokens, distinct in rest.collect():
        in_class[k] += tokens + distinct
    return Corpus(total[0] or 0, total[1], frequent, singles, in_class)


class LogBilinear:
    """Class vectors ``context`` and ``output``, a scale for each context place, and class biases."""

    def __init__(self, shares: np.ndarray, size: int = SIZE, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.noise = shares
        self.context, self.output = self.random.normal(0, 0.1, (2, len(shares), size)).astype(np.float32)
        self.scale = np.ones((2, size), np.float32)
        self.bias = np.log(shares).astype(np.float32)
        self.seen = [np.full(p.shape, 1e-2, np.float32) for p in self._parts()]

    def _parts(self) -> list[np.ndarray]:
        return [self.context, self.output, self.scale, self.bias]

    def train(self, near: np.ndarray, far: np.ndarray, counts: np.ndarray, passes: int = 40, parts: int = 48, noise: int = 64,
              rate: float = 0.1) -> None:
        """Learn to tell the classes after each context from noise drawn by their share (noise-contrastive estimation).

        ``counts`` has a row for each pair of ``near`` and ``far``.  Each pass
        uses all of them, and all noise classes at the weight of ``noise`` draws
        a token.  Contexts are dealt by size, so that each part is like the whole.
        """
        weight = counts.sum(1)
        order = np.argsort(-weight, kind="stable")
        share, log_noise = noise * self.noise.astype(np.float32), np.log(noise * self.noise).astype(np.float32)
        one = np.eye(len(self.noise), dtype=np.float32)
        size = weight.sum() / parts
        for step in range(passes * parts if len(order) else 0):
            pick = order[step % parts::parts]
            hot, seen_here = (one[near[pick]], one[far[pick]]), counts[pick]
            a, b = self.context[near[pick]], self.context[far[pick]]
            guess = a * self.scale[0] + b * self.scale[1]
            real = 1 / (1 + np.exp(log_noise - self.bias - guess @ self.output.T))
            slope = ((seen_here + weight[pick, None] * share) * real - seen_here) / size
            of_guess = slope @ self.output
            slopes = [hot[0].T @ (of_guess * self.scale[0]) + hot[1].T @ (of_guess * self.scale[1]), slope.T @ guess,
                      np.stack([(of_guess * a).sum(0), (of_guess * b).sum(0)]), slope.sum(0)]
            for part, slope, seen in zip(self._parts(), slopes, self.seen, strict=True):
                seen += slope ** 2
                part -= rate * slope / np.sqrt(seen)

    def table(self) -> np.ndarray:
        """Log10 probability of each class after each pair of classes, ``[near, far, class]``."""
        guess = (self.context * self.scale[0])[:, None] + (self.context * self.scale[1])[None]
        out = guess @ self.output.T + self.bias
        out -= out.max(axis=-1, keepdims=True)
        out -= np.log(np.exp(out).sum(axis=-1, keepdims=True))
        return out / np.float32(np.log(10))


def _contexts(row: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the two tokens before each; before a text stands its end sign."""
    near, far = np.zeros((2, len(kind)), np.int64)
    near[1:] = np.where(row[1:] == row[:-1], kind[:-1], 0)
    far[2:] = np.where(row[2:] == row[:-2], kind[:-2], 0)
    return near, far


def count_classes(texts: DataFrame, singles: dict[str, int]) -> DataFrame:
    """``triple, n``: how often each class follows each pair of classes in all of ``text``; at most ``CLASSES ** 3`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20, 1 << 20):
                row, code, words = _tokens(part.column("text"))
                kind = _classes(words, singles)[code]
                near, far = _contexts(row, kind)
                triple, n = np.unique(((near * CLASSES + far) * CLASSES + kind).astype(np.int32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(triple), pa.array(n, pa.int64())], ["triple", "n"])

    return texts.select("text").mapInArrow(run, "triple int, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, corpus: Corpus) -> LogBilinear:
    """Train the class vectors on all texts of ``docs``."""
    rows = count_classes(docs, corpus.singles).select("triple", F.col("n").cast("float").alias("n")).toArrow()
    triple, n = (rows.column(c).to_numpy() for c in ("triple", "n"))
    pairs, row = np.unique(triple // CLASSES, return_inverse=True)
    counts = np.zeros((len(pairs), CLASSES), np.float32)
    counts[row, triple % CLASSES] = n
    shares = counts.sum(0, dtype=float) + 0.5
    model = LogBilinear(shares / shares.sum())
    model.train(pairs // CLASSES, pairs % CLASSES, counts)
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) by a model of the texts in ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``;
    scores are log10 probabilities, ``base_score`` that of add-one word
    frequencies.  A null text counts as an empty one, whose only token is its
    end.  Unseen words share one more place in their class.
    """
    counts = materialize(count_tokens(training))
    corpus = summarise(counts)
    model = fit(training, corpus)
    parts = docs.sparkSession.sparkContext.broadcast((corpus, model))
    base = float(corpus.tokens + corpus.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, model = parts.value
        table = model.table()
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                row, code, words = _tokens(part.column("text"))
                kinds = _classes(words, corpus.singles)
                seen = np.array([corpus.frequent.get(w, 0) for w in words], float)
                near, far = _contexts(row, kinds[code])
                score = np.bincount(row, table[near, far, kinds[code]], n)
                ending = kinds >= WORD_CLASSES
                inside = np.where(ending, np.log10((seen + 1) / corpus.in_class[np.maximum(kinds - WORD_CLASSES, 0)]), 0.0)
                local = (seen > 0)[code]
                score += np.bincount(row[local], inside[code[local]], n)
                plain = np.bincount(row[local], np.log10((seen + 1) / base)[code[local]], n)
                pairs, times = np.unique(row[~local] * len(words) + code[~local], return_counts=True)
                key = part.column("key")
                empty = len(pairs)
                text = [pa.array([f" {k}" for k in key.to_pylist()], pa.string()),
                        pa.array(words, pa.string()).take(pa.array(pairs % len(words)))]
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([key, key.take(pa.array(pairs // len(words)))]), pa.concat_arrays(text),
                    pa.array(np.concatenate([np.zeros(n, np.int64), times])),
                    pa.concat_arrays([part.column("doc_id"), pa.nulls(empty, pa.int64())]),
                    pa.array(np.concatenate([np.bincount(row, minlength=n), np.zeros(empty, np.int64)])),
                    pa.array(np.concatenate([np.bincount(row[local], minlength=n), np.zeros(empty, np.int64)])),
                    pa.array(np.concatenate([plain, np.zeros(empty)])), pa.array(np.concatenate([score, np.zeros(empty)]))],
                    ["key", "word", "times", "doc_id", "n_tokens", "n_known", "plain", "score"])

    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "key bigint, word string, times bigint, doc_id bigint, n_tokens bigint, n_known bigint, plain double, score double")
    seen = F.coalesce("n", F.lit(0))
    room = F.element_at(F.array(*[F.lit(float(x)) for x in corpus.in_class]), ending_class(F.col("word")) + 1)
    return (rows.join(counts, "word", "left").groupBy("key")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                 F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
                 F.lit(corpus.tokens).cast("long").alias("train_tokens"),
                 F.sum(F.col("plain") + F.col("times") * F.log10((seen + 1) / base)).alias("base_score"),
                 F.sum(F.col("score") + F.col("times") * F.log10((seen + 1) / room)).alias("score"))
            .drop("key"))
