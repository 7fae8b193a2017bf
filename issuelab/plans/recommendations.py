"""Recommendation jobs: feeds, their stages, paging and similarity ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelab.operators import recommend as rec
from issuelab.plans.common import Tables


def recommend(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Up to k open issues per user at their level and language, never one they enrolled in."""
    t = Tables(spark, location)
    return rec.recommend(t.app_users, t.app_issues, t.enrollments, t.app_repos, k)


def candidate_issues(spark: SparkSession, location: str) -> DataFrame:
    """Every open issue matching each user's level and, when set, language."""
    t = Tables(spark, location)
    return rec.candidate_issues(t.app_users, t.app_issues)


def exclude_enrolled(spark: SparkSession, location: str) -> DataFrame:
    """Candidates without issues the user holds any enrollment for."""
    t = Tables(spark, location)
    return rec.exclude_enrolled(rec.candidate_issues(t.app_users, t.app_issues), t.enrollments)


def broaden_if_empty(spark: SparkSession, location: str) -> DataFrame:
    """Candidates with the language condition dropped for users who have no strict one."""
    t = Tables(spark, location)
    strict = rec.exclude_enrolled(rec.candidate_issues(t.app_users, t.app_issues), t.enrollments)
    return rec.broaden_if_empty(t.app_users, t.app_issues, t.enrollments, strict)


def top_k_per_user(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k candidates with the smallest issue id per user (no score)."""
    t = Tables(spark, location)
    ids = rec.recommend_ids(t.app_users, t.app_issues, t.enrollments, k)
    return ids.select("user_id", "issue_id", "rank", F.lit(None).cast("double").alias("match_score"))


def with_repo(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Recommended issues with repository name and owner."""
    t = Tables(spark, location)
    ids = rec.recommend_ids(t.app_users, t.app_issues, t.enrollments, k).drop("rank", "broadened")
    return rec.with_repo(ids, t.app_issues, t.app_repos).select(
        "user_id", "issue_id", "title", "difficulty", "language", "repo_name", "repo_owner")


def filter_feed(spark: SparkSession, location: str, difficulty: str = "all", language: str = "all") -> DataFrame:
    """Feed rows kept by the optional difficulty and language filters."""
    return rec.filter_feed(recommend(spark, location), difficulty, language).select(
        "user_id", "issue_id", "rank", "difficulty", "language")


def language_facets(spark: SparkSession, location: str) -> DataFrame:
    """Distinct languages in each user's feed."""
    return rec.language_facets(recommend(spark, location))


def page_results(spark: SparkSession, location: str, limit: int = 10, offset: int = 0,
                 language: str | None = None) -> DataFrame:
    """One page of each user's candidates with the candidate total."""
    t = Tables(spark, location)
    return rec.page_results(t.app_users, t.app_issues, t.enrollments, limit, offset, language)
