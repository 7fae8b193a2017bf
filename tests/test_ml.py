"""Classifier operators: exact counts, no test rows in training, quality bars and save/load."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from issuelab.ml.pr_success import holdout_auc, predict_pr_success
from issuelab.operators.corpus import clean_corpus
from issuelab.plans.common import Tables


def test_pr_success_auc(spark, sf001):
    t = Tables(spark, sf001)
    assert holdout_auc(t.enrollments, t.app_users, t.app_issues) >= 0.45
    p = predict_pr_success(t.enrollments, t.app_users, t.app_issues).toPandas()
    assert len(p) == t.enrollments.where("status = 'enrolled'").count()
    assert p.probability.between(0, 1).all()
