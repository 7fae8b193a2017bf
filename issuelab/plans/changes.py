"""Jobs that leave new versions of the application tables.

Each function takes the stored tables as attributes (``t.enrollments`` and so
on) and returns the tables that change, whole and in their stored form.  Rows
added by a job have no id until the application's database gives them one.
A second run over the changed tables finds nothing left to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelab import schemas
from issuelab.operators import community as cm
from issuelab.operators import lifecycle as lc
from issuelab.operators import rewards as rw
from issuelab.plans.common import Tables
from issuelab.session import checkpoint_dir
from issuelab.sources.tables import read_or_empty, write_tables


def _append(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``stored`` and ``rows``, which may lack columns."""
    return stored.unionByName(rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema.fields]))


def settle(t) -> dict[str, DataFrame]:
    """Accepted contribution checks: enrollments, ledger, badges, activity log and users."""
    settled = rw.settle_contributions(t.user_actions, t.enrollments, t.app_users, t.points_log, t.badges, t.user_badges)
    log = rw.activity_log(t.gamification_events, settled)
    times = settled["decisions"].select("action_id", F.col("completed_at").alias("created_at"))
    causes = rw.badge_causes(settled).select("user_id", "badge_id", F.col("created_at").alias("earned_at"))
    return {
        "enrollments": settled["enrollments"],
        "points_log": _append(t.points_log, settled["ledger"].join(times, "action_id")),
        "user_badges": _append(t.user_badges, settled["user_badges"].join(causes, ["user_id", "badge_id"], "left")),
        "gamification_events": log.withColumnRenamed("event_id", "id"),
        "app_users": settled["users"],
    }


def admit(t) -> dict[str, DataFrame]:
    """Admitted enroll requests become enrollments."""
    return {"enrollments": _append(t.enrollments, lc.admitted_rows(lc.admit_enrollments(t.user_actions, t.enrollments, t.app_issues)))}


def expire(t) -> dict[str, DataFrame]:
    """Enrollments past the cutoff become stale, and their users are notified."""
    expired = lc.expire_stale(t.enrollments)
    return {"enrollments": lc.apply_expiry(t.enrollments, expired),
            "notifications": lc.add_notifications(t.notifications, lc.expiry_notifications(expired))}


def total(t) -> dict[str, DataFrame]:
    """Stored points totals follow the ledger."""
    return {"app_users": cm.replace_totals(t.app_users, t.points_log)}


def award_extra(t) -> dict[str, DataFrame]:
    """First-enrollment, language and streak badges; a new streak badge also brings points."""
    got = rw.extra_badges(t.enrollments, t.app_issues, t.badges, t.user_badges)
    ledger = _append(t.points_log, got["points"])
    return {"user_badges": _append(t.user_badges, got["badges"]), "points_log": ledger, "app_users": cm.replace_totals(t.app_users, ledger)}


def update(t) -> dict[str, DataFrame]:
    """Withdrawals and profile edits."""
    changes = lc.apply_updates(t.user_actions, t.enrollments, t.app_users)
    return {"enrollments": lc.apply_changes(changes, t.enrollments, "enrollment"),
            "app_users": lc.apply_changes(changes, t.app_users, "user")}


def with_notifications(spark: SparkSession, location: str) -> Tables:
    """The stored tables; before anyone was notified there is no notifications table."""
    tables = Tables(spark, location)
    tables.notifications = read_or_empty(spark, location, "notifications", schemas.NOTIFICATIONS)
    return tables


def publish(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return write_tables(tables, f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}")


def gamification_events_table(spark: SparkSession, location: str) -> DataFrame:
    """The activity log after the contribution checks are settled; all tables that this changes are written."""
    return publish(spark, settle(Tables(spark, location)))["gamification_events"].select(
        F.col("id").alias("event_id"), "action_id", "user_id", "event_type", "badge_id", "extra_data", "created_at")


def refresh_users(spark: SparkSession, location: str) -> DataFrame:
    """All users after logins, profile edits, settled points and mentor promotions, written as a new version."""
    t = Tables(spark, location)
    settled = rw.settle_contributions(t.user_actions, t.enrollments, t.app_users, t.points_log, t.badges, t.user_badges)
    users = lc.refresh_users(t.user_actions, t.app_users, t.enrollments, settled["summary"])
    return publish(spark, {"app_users": users})["app_users"]


def expire_stale(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments that expire at the default cutoff; the enrollments and notifications that this leaves are written."""
    t = with_notifications(spark, location)
    publish(spark, expire(t))
    return lc.expire_stale(t.enrollments)


def points_totals(spark: SparkSession, location: str) -> DataFrame:
    """Ledger totals next to stored totals for every user; the users table is written with the ledger's totals."""
    t = Tables(spark, location)
    publish(spark, total(t))
    return cm.points_totals(t.app_users, t.points_log)


def extra_badges(spark: SparkSession, location: str) -> DataFrame:
    """First-enrollment, three-language and streak badges newly met; badges, ledger and totals are written."""
    t = Tables(spark, location)
    publish(spark, award_extra(t))
    return rw.extra_badges(t.enrollments, t.app_issues, t.badges, t.user_badges)["badges"]
