"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: letters that look Latin become Latin, and digits and
signs that stand for letters are replaced inside words.  An Aho-Corasick
automaton then finds word stems of the lexicon; an exception phrase that
starts at the same word is longer and wins over its stem.  The sum of weights
is set against the length of the text.

The lexicon has fixed entries and stems learned from labelled texts: those
that toxic texts hold far more often than others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelab.session import materialize

#: Insults that count whatever the labels say.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
INSULT_WEIGHT = 4.0
#: Harmless phrases that begin with an entry of the lexicon; they end where a word ends.
EXCEPTIONS = ("clown fish", "idiot proof", "pathetic fallacy", "trash bag", "trash bags", "trash can", "trash cans",
              "trash collection")

#: Cyrillic and Greek letters that look like the Latin ones.
LOOKALIKES = dict(zip("авекмнорстухіѕјԁɡ" + "αεικνορτυχ", "abekmhopctyxisjdg" + "aeiknoptux", strict=True))
#: Digits and signs written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}

#: At most so many labelled texts, chosen by a hash of their id, train the lexicon.
SAMPLE = 20_000
STEM_LENGTHS = range(3, 13)
LEAST_TEXTS = 5
#: Only so many stems, those with the largest surplus of toxic texts, are candidates for the lexicon.
MOST_STEMS = 2_000

_FOLD = str.maketrans(LOOKALIKES)
_LETTERS = str.maketrans(STAND_INS)
_SIGNS = re.escape("".join(STAND_INS))
_INSIDE_WORD = re.compile(rf"(?<=[^\W\d_])[{_SIGNS}]+|(?<![{_SIGNS}])[{_SIGNS}]+(?=[^\W\d_])")
_GAP = re.compile(r"[\W\d_]+")


def fold(text: str | None) -> str:
    """Lower-case words of letters, each with one blank before it."""
    text = (text or "").lower().translate(_FOLD)
    text = _INSIDE_WORD.sub(lambda m: m[0].translate(_LETTERS), text)
    return " " + _GAP.sub(" ", text).strip()


def _apart(folded: str) -> str:
    """Folded words with a blank on either side, so that a phrase can end at a word's end and leave the next word whole."""
    return folded.replace(" ", "  ")[1:] + " "


class ToxicityModel(NamedTuple):
    """Stem weights, and the logistic curve over the summed weight and the number of words."""

    weights: dict[str, float]
    curve: tuple[float, float, float]


class Scorer:
    def __init__(self, model: ToxicityModel):
        self.curve = model.curve
        self.automaton = ahocorasick.Automaton()
        for stem, weight in model.weights.items():
            self.automaton.add_word(f" {stem}", weight)
        for phrase in EXCEPTIONS:
            self.automaton.add_word(_apart(f" {phrase}"), 0.0)
        self.automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float]:
        folded = fold(text)
        total = sum(weight for _, weight in self.automaton.iter_long(_apart(folded)))
        return math.log1p(total), math.log1p(folded.count(" "))

    def score(self, text: str | None) -> float:
        a, b, c = self.curve
        x, n = self.features(text)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, a + b * x + c * n))))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            stems = {w[:k] for w in set(fold(text).split()) for k in STEM_LENGTHS if len(w) >= k}
            seen[toxic].update(stems)
    stems = list(seen[0].keys() | seen[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([seen[1][s] for s in stems], pa.int64()),
                                      pa.array([seen[0][s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])


def _surprise(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a stem's counts against toxic and clean texts holding it alike."""
    def part(k: float, n: float, p: float) -> float:
        return (k * math.log(p) if k else 0.0) + ((n - k) * math.log(1 - p) if n > k else 0.0)
    p = (toxic + clean) / (all_toxic + all_clean)
    return 2 * (part(toxic, all_toxic, toxic / all_toxic) + part(clean, all_clean, clean / all_clean)
                - part(toxic, all_toxic, p) - part(clean, all_clean, p))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Stem weights from rows ``text, toxic``.

    A stem is taken if its counts would be surprising even for the best of all
    stems looked at.  Of stems that begin alike only the most telling is kept.
    """
    weights = dict.fromkeys(INSULTS, INSULT_WEIGHT)
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    all_toxic, all_clean = size.get(1, 0), size.get(0, 0)
    if not all_toxic or not all_clean:
        return weights
    stems = sample.mapInArrow(_stem_counts, "stem string, toxic bigint, clean bigint").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = stems.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * all_clean > 8 * F.col("clean") * all_toxic))
    least = 2 * math.log(1 + 1000 * (all_toxic + all_clean)) + 4
    best = sorted(((_surprise(r["toxic"], r["clean"], all_toxic, all_clean), len(r["stem"]), r["stem"], r) for r in
                   telling.orderBy(F.desc(F.col("toxic") - F.col("clean") * (all_toxic / all_clean)), "stem")
                   .limit(MOST_STEMS).collect()), reverse=True, key=lambda x: x[:3])
    for surprise, _, stem, r in best:
        if surprise >= least and not any(stem.startswith(s) or s.startswith(stem) for s in weights):
            weights[stem] = math.log((r["toxic"] + 0.5) / (all_toxic + 1)) - math.log((r["clean"] + 0.5) / (all_clean + 1))
    return weights


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; a small penalty keeps separable data finite."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= np.clip(step, -5, 5)
    return tuple(map(float, w))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    At most ``sample`` labelled rows are used.  Rows without an id, text or
    label teach nothing; without usable labels the fixed lexicon and a fixed
    curve remain.
    """
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("_id is not null and toxic in (0, 1)").orderBy(F.xxhash64("_id"), "_id", "toxic").limit(sample))
    texts = materialize(docs.select("doc_id", "text").where("text is not null")
                        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "toxic"))
    weights = learn_lexicon(texts)
    scorer_of = ToxicityModel(weights, (0.0, 0.0, 0.0))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(scorer_of)
        for batch in batches:
            rows = [scorer.features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.float64()),
                                              pa.array([r[1] for r in rows], pa.float64()), batch.column("toxic")],
                                             ["x", "n", "toxic"])

    rows = texts.mapInArrow(features, "x double, n double, toxic int").toPandas()
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(weights, (-1.0, 2.0, -0.5))
    return ToxicityModel(weights, _fit_curve(rows[["x", "n"]].to_numpy(), rows["toxic"].to_numpy(float)))


def score_texts(rows: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add ``name``, the toxicity of ``text`` between 0 and 1, to every row; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = [scorer.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(name, T.DoubleType())]))
