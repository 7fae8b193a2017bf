"""Probability that a user's pull request on an issue gets merged.

Training rows are finished enrollments: completed (1), dropped or stale (0).
Features come only from the user (level, language, completions finished
before the enrollment started) and the issue (difficulty, language, comment
count, days open).  The model is MLlib's random forest; without training
rows every probability is the default 0.75.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelab.functions.draw import draw_unit
from issuelab.operators.asof import count_before

DEFAULT_PROBABILITY = 0.75
CATEGORICAL = ["skill_level", "primary_language", "difficulty", "language"]
NUMERIC = ["prior_completed", "comment_count", "days_open"]


def enrollment_features(enrollments: DataFrame, users: DataFrame, issues: DataFrame) -> DataFrame:
    """Per enrollment: user and issue fields and the user's completions finished before it started.

    The prior count is an as-of count of the user's completions strictly
    before the enrollment started, balanced for users with many rows.
    """
    ends = enrollments.where(F.col("status") == "completed").select("user_id", "completed_at")
    prior = count_before(enrollments.select("id", "user_id", "enrolled_at"), ends, "id", "user_id", "enrolled_at",
                         "completed_at", "prior_completed").select("id", "prior_completed")
    u = users.select(F.col("id").alias("user_id"), "skill_level", "primary_language")
    i = issues.select(F.col("id").alias("issue_id"), "difficulty", "language", "comment_count", "days_open")
    out = enrollments.join(prior, "id", "left").join(u, "user_id", "left").join(i, "issue_id", "left")
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    for c in NUMERIC:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("double"))
    return out


def _pipeline(seed: int, categories: int) -> Pipeline:
    """``categories``: the most distinct values of a categorical column; a tree needs a bin for each, and one for unseen."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    vec = VectorAssembler(inputCols=[f"{c}_idx" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=50, maxDepth=5, seed=seed,
                                maxBins=max(32, categories + 2))
    return Pipeline(stages=idx + [vec, rf])


def _most_categories(features: DataFrame) -> int:
    return max(features.agg(*[F.countDistinct(c) for c in CATEGORICAL]).first())


def labelled(features: DataFrame) -> DataFrame:
    lab = (F.when(F.col("status") == "completed", 1.0)
           .when(F.col("status").isin("dropped", "stale"), 0.0))
    return features.withColumn("label", lab).where(F.col("label").isNotNull())


def predict_pr_success(enrollments: DataFrame, users: DataFrame, issues: DataFrame, seed: int = 42) -> DataFrame:
    """(enrollment_id, user_id, issue_id, probability) for every 'enrolled' enrollment."""
    feats = enrollment_features(enrollments, users, issues).persist()
    train = labelled(feats)
    active = feats.where(F.col("status") == "enrolled")
    if train.select("label").distinct().count() < 2:
        return active.select(F.col("id").alias("enrollment_id"), "user_id", "issue_id",
                             F.lit(DEFAULT_PROBABILITY).alias("probability"))
    model = _pipeline(seed, _most_categories(train)).fit(train)
    out = model.transform(active)
    return out.select(F.col("id").alias("enrollment_id"), "user_id", "issue_id",
                      F.element_at(vector_to_array("probability"), 2).alias("probability"))


def holdout_auc(enrollments: DataFrame, users: DataFrame, issues: DataFrame, seed: int = 42,
                test: float = 0.25) -> float:
    """Area under the ROC curve on a seeded hold-out of finished enrollments."""
    data = labelled(enrollment_features(enrollments, users, issues)).withColumn("_d", draw_unit("id", seed))
    train, held = data.where(F.col("_d") >= test), data.where(F.col("_d") < test)
    model = _pipeline(seed, _most_categories(train)).fit(train)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(held))
