"""Community and rewards jobs over the application tables and the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelab.operators import community as cm
from issuelab.operators import lifecycle as lc
from issuelab.operators import rewards as rw
from issuelab.operators import insights
from issuelab.plans.common import Tables


def leaderboard(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """Top users by stored points."""
    return cm.leaderboard(Tables(spark, location).app_users, limit)


def user_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Profiles with contribution, enrollment and badge counts."""
    t = Tables(spark, location)
    return cm.user_profiles(t.app_users, t.enrollments, t.user_badges)


def enrollment_history(spark: SparkSession, location: str, status: str | None = None) -> DataFrame:
    """Each user's enrollments, newest first."""
    t = Tables(spark, location)
    return cm.enrollment_history(t.enrollments, t.app_issues, status)


def earned_badges(spark: SparkSession, location: str) -> DataFrame:
    """Each user's catalog badges, newest first."""
    t = Tables(spark, location)
    return cm.earned_badges(t.user_badges, t.badges)


def seed_badge_catalog(spark: SparkSession, location: str) -> DataFrame:
    """The badge table, seeded with the catalog when empty."""
    return cm.seed_badge_catalog(Tables(spark, location).badges)


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Rows of the application tables the declared schema would refuse."""
    t = Tables(spark, location)
    names = ["app_users", "app_repos", "app_issues", "enrollments", "points_log", "badges", "user_badges"]
    return cm.check_constraints({n: getattr(t, n) for n in names})


def completion_ordinal(spark: SparkSession, location: str) -> DataFrame:
    """Each completed enrollment's position in its user's completions."""
    return rw.completion_ordinal(Tables(spark, location).enrollments)


def confirm_contributions(spark: SparkSession, location: str) -> DataFrame:
    """Decisions on the contribution checks of the action log."""
    t = Tables(spark, location)
    return rw.confirm_contributions(t.user_actions, t.enrollments).select(
        "action_id", "enrollment_id", "user_id", "outcome", "completed_at")


def award_points(spark: SparkSession, location: str) -> DataFrame:
    """Ledger rows for the completed contribution checks."""
    t = Tables(spark, location)
    done = rw.confirm_contributions(t.user_actions, t.enrollments).where(F.col("outcome") == "completed")
    return rw.award_points(done, t.enrollments)


def award_badges(spark: SparkSession, location: str) -> DataFrame:
    """Badges newly met by the stored completions and ledger."""
    t = Tables(spark, location)
    return rw.award_badges(t.app_users, t.enrollments, t.points_log, t.badges, t.user_badges)


def promote_mentors(spark: SparkSession, location: str) -> DataFrame:
    """Mentor flags under the mentor rule."""
    t = Tables(spark, location)
    return rw.promote_mentors(t.app_users, t.enrollments, t.points_log)


def _settle(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    t = Tables(spark, location)
    return rw.settle_contributions(t.user_actions, t.enrollments, t.app_users, t.points_log, t.badges, t.user_badges)


def settle_contributions(spark: SparkSession, location: str) -> DataFrame:
    """Per-user outcome of applying the contribution checks end to end."""
    return _settle(spark, location)["summary"]


def gamification_log(spark: SparkSession, location: str) -> DataFrame:
    """Activity events for the run's ledger rows and new badges."""
    return _settle(spark, location)["events"]


def admit_enrollments(spark: SparkSession, location: str) -> DataFrame:
    """Decisions on the enroll requests of the action log."""
    t = Tables(spark, location)
    return lc.admit_enrollments(t.user_actions, t.enrollments, t.app_issues).select(
        "action_id", "user_id", "issue_id", "outcome")


def upsert_users(spark: SparkSession, location: str) -> DataFrame:
    """Users created or updated by login actions."""
    t = Tables(spark, location)
    return lc.upsert_users(t.user_actions, t.app_users)


def apply_updates(spark: SparkSession, location: str) -> DataFrame:
    """Field changes from withdrawals and profile edits."""
    t = Tables(spark, location)
    return lc.apply_updates(t.user_actions, t.enrollments, t.app_users)


def enrollment_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Whether people finish the issues they take."""
    t = Tables(spark, location)
    return insights.enrollment_outcomes(t.enrollments, t.app_users, t.app_issues)


def reconcile_rewards(spark: SparkSession, location: str) -> DataFrame:
    """Users whose activity log disagrees with their ledger or badges."""
    t = Tables(spark, location)
    return insights.reconcile_rewards(t.points_log, t.user_badges, t.gamification_events)
