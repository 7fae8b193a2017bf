"""Enrollment lifecycle and user maintenance from the application's action log.

Actions arrive in ``seq`` order and can arrive twice, so each operator keeps
one row per ``action_id``.  Sequential rules reduce to a per-key minimum or
maximum of ``seq`` (an aggregate that combines map-side), joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelab.functions.time import utc
from issuelab.operators.corpus import keep_first
from issuelab.operators.rewards import checks_of
from issuelab.schemas import LEVELS

DEFAULT_AS_OF = "2025-01-01 00:00:00"
LOGIN_FIELDS = ["github_username", "email", "avatar_url"]
SETTLED_FIELDS = ["points_total", "is_mentor"]
USER_FIELDS = ["github_id", *LOGIN_FIELDS, "skill_level", "primary_language", *SETTLED_FIELDS]
# Fields that withdrawals and profile edits may change.
UPDATED_FIELDS = {"enrollment": ["status"], "user": ["skill_level", "primary_language"]}


def admit_enrollments(actions: DataFrame, enrollments: DataFrame, issues: DataFrame) -> DataFrame:
    """Decide enroll requests: already_active, issue_missing, issue_not_open or admitted.

    A user holding an 'enrolled' row rejects every request.  Otherwise the
    first request naming an existing open issue is admitted and every later
    one finds the user already active.
    """
    req = checks_of(actions, "enroll").select("action_id", "seq", "ts", "user_id", "issue_id")
    active = enrollments.where(F.col("status") == "enrolled").select("user_id").distinct().withColumn(
        "_active", F.lit(True))
    i = issues.select(F.col("id").alias("issue_id"), F.col("state").alias("_state"), F.lit(True).alias("_exists"))
    r = req.join(i, "issue_id", "left").join(active, "user_id", "left")
    ok = F.coalesce("_exists", F.lit(False)) & F.coalesce(F.col("_state") == "open", F.lit(False))
    r = r.withColumn("_ok", ok)
    first = (r.where(F.col("_ok") & F.col("_active").isNull()).groupBy("user_id")
             .agg(F.min("seq").alias("_first")))
    r = r.join(first, "user_id", "left")
    outcome = (F.when(F.coalesce("_active", F.lit(False)), F.lit("already_active"))
               .when(F.col("seq") > F.col("_first"), F.lit("already_active"))
               .when(~F.coalesce("_exists", F.lit(False)), F.lit("issue_missing"))
               .when(~ok, F.lit("issue_not_open"))
               .otherwise(F.lit("admitted")))
    return r.select("action_id", "user_id", "issue_id", outcome.alias("outcome"), "seq", "ts")


def admitted_rows(decisions: DataFrame) -> DataFrame:
    """New 'enrolled' enrollment rows for admitted requests (id = the request's action id)."""
    return decisions.where(F.col("outcome") == "admitted").select(
        F.col("action_id").alias("id"), "user_id", "issue_id", F.lit("enrolled").alias("status"),
        F.lit(None).cast("string").alias("pr_url"), F.col("ts").alias("enrolled_at"),
        F.lit(None).cast("timestamp").alias("completed_at"))


def _as_of(as_of: str | dt.datetime) -> Column:
    if isinstance(as_of, str):
        return F.lit(utc(as_of))
    return F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc))


def stale_message(issue_id: Column) -> Column:
    return F.format_string("Your enrollment in issue #%d expired after 14 days without a merged pull request.",
                           issue_id)


def expire_stale(enrollments: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """'enrolled' rows whose enrolled_at is strictly before ``as_of - days`` become 'stale'."""
    cutoff = _as_of(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    out = enrollments.where((F.col("status") == "enrolled") & (F.col("enrolled_at") < cutoff))
    return out.select("id", "user_id", "issue_id", "enrolled_at", F.lit("stale").alias("status"),
                      stale_message(F.col("issue_id")).alias("message"))


def apply_expiry(enrollments: DataFrame, expired: DataFrame) -> DataFrame:
    """The enrollment table with expired rows marked 'stale'."""
    hit = expired.select(F.col("id").alias("_hit"))
    out = enrollments.join(hit, enrollments["id"] == hit["_hit"], "left")
    return out.withColumn("status", F.when(F.col("_hit").isNotNull(), F.lit("stale")).otherwise(F.col("status"))) \
        .select(*enrollments.columns)


def notifications_for(completions: DataFrame, expired: DataFrame,
                      as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One unread notification per merge completion and per expiry."""
    return merge_notifications(completions).unionByName(expiry_notifications(expired, as_of))


def merge_notifications(completions: DataFrame) -> DataFrame:
    return completions.select(
        F.lit("merged").alias("kind"), "enrollment_id", "user_id",
        F.format_string("Your pull request was merged and your contribution is complete: %s",
                        F.coalesce("pr_url", F.lit(""))).alias("message"),
        F.lit(False).alias("is_read"), F.col("completed_at").alias("created_at"))


def expiry_notifications(expired: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return expired.select(F.lit("stale").alias("kind"), F.col("id").alias("enrollment_id"), "user_id", "message",
                          F.lit(False).alias("is_read"), _as_of(as_of).alias("created_at"))


def add_notifications(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``stored`` and those of ``new`` that no earlier run stored; there is one for each kind and enrollment."""
    key = ["kind", "enrollment_id"]
    return stored.unionByName(new.join(stored.select(*key), key, "left_anti"))


def pending_notifications(notifications: DataFrame, limit: int = 100, preview_chars: int = 80) -> DataFrame:
    """The oldest unread notifications with a short preview; nothing is marked read."""
    order = [F.col("created_at"), F.col("kind"), F.col("enrollment_id")]
    top = notifications.where(~F.col("is_read")).orderBy(*order).limit(limit)
    return top.select("kind", "enrollment_id", "user_id", "created_at",
                      F.substring("message", 1, preview_chars).alias("preview"),
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"))


def _non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def upsert_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Create or update users from logins by external id.

    The username follows the last login; email and avatar follow the last
    non-empty value, else stay stored.  New users start as beginners with 0
    points and no mentor flag.
    """
    logins = checks_of(actions, "login").where(F.col("github_id").isNotNull())
    latest = logins.groupBy("github_id").agg(
        F.max_by("github_username", "seq").alias("login_username"),
        F.max_by(F.when(_non_empty("email"), F.col("email")), F.when(_non_empty("email"), F.col("seq"))).alias("login_email"),
        F.max_by(F.when(_non_empty("avatar_url"), F.col("avatar_url")),
                 F.when(_non_empty("avatar_url"), F.col("seq"))).alias("login_avatar"))
    stored = keep_first(users.where(F.col("github_id").isNotNull()), ["github_id"], ["id"])
    out = latest.join(stored, "github_id", "left")
    is_new = F.col("id").isNull()
    return out.select(
        "github_id", F.col("login_username").alias("github_username"),
        F.coalesce("login_email", "email").alias("email"),
        F.coalesce("login_avatar", "avatar_url").alias("avatar_url"),
        F.when(is_new, F.lit("beginner")).otherwise(F.col("skill_level")).alias("skill_level"),
        F.when(is_new, F.lit(0)).otherwise(F.col("points_total")).cast("long").alias("points_total"),
        F.when(is_new, F.lit(False)).otherwise(F.col("is_mentor")).alias("is_mentor"),
        is_new.alias("is_new"))


def apply_updates(actions: DataFrame, enrollments: DataFrame, users: DataFrame) -> DataFrame:
    """Field changes from withdrawals and profile edits, one row per changed field."""
    wd = checks_of(actions, "withdraw").where(F.col("enrollment_id").isNotNull())
    last_wd = keep_first(wd.select("enrollment_id", (-F.col("seq")).alias("_neg"), "user_id"),
                         ["enrollment_id"], ["_neg"])
    e = enrollments.select(F.col("id").alias("enrollment_id"), F.col("user_id").alias("_owner"), "status")
    drops = (last_wd.join(e, "enrollment_id")
             .where((F.col("user_id") == F.col("_owner")) & (F.col("status") == "enrolled"))
             .select(F.lit("enrollment").alias("entity"), F.col("enrollment_id").alias("entity_id"),
                     F.lit("status").alias("field"), F.lit("dropped").alias("value")))
    pr = checks_of(actions, "profile").where(F.col("user_id").isNotNull())
    last_pr = keep_first(pr.select("user_id", (-F.col("seq")).alias("_neg"),
                                   F.col("skill_level").alias("new_level"),
                                   F.col("primary_language").alias("new_language")), ["user_id"], ["_neg"])
    u = users.select(F.col("id").alias("user_id"), "skill_level", "primary_language")
    p = last_pr.join(u, "user_id")
    level = p.where(F.col("new_level").isin(*LEVELS) & ~F.col("new_level").eqNullSafe(F.col("skill_level"))).select(
        F.lit("user").alias("entity"), F.col("user_id").alias("entity_id"), F.lit("skill_level").alias("field"),
        F.col("new_level").alias("value"))
    lang = p.where(F.col("new_language").isNotNull()
                   & ~F.col("new_language").eqNullSafe(F.col("primary_language"))).select(
        F.lit("user").alias("entity"), F.col("user_id").alias("entity_id"), F.lit("primary_language").alias("field"),
        F.col("new_language").alias("value"))
    return drops.unionByName(level).unionByName(lang)


def apply_changes(changes: DataFrame, table: DataFrame, entity: str) -> DataFrame:
    """``table`` with the field changes of ``apply_updates`` for its entity ('enrollment' or 'user')."""
    mine = changes.where(F.col("entity") == entity)
    fields = [f for f in UPDATED_FIELDS[entity] if f in table.columns]
    new = mine.groupBy(F.col("entity_id").alias("_entity")).agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"_new_{f}") for f in fields])
    out = table.join(new, F.col("id") == F.col("_entity"), "left")
    return out.select(*[F.coalesce(f"_new_{c}", c).alias(c) if c in fields else F.col(c) for c in table.columns])


def refresh_users(actions: DataFrame, users: DataFrame, enrollments: DataFrame, settled: DataFrame) -> DataFrame:
    """All users after logins, profile edits and settled contribution checks, with ``changed``.

    ``settled`` has one row per user with an accepted check (``user_id,
    points_total, is_mentor``).  Users created by a login have no id yet.
    """
    logins = upsert_users(actions, users)
    login_of = users.where(F.col("github_id").isNotNull()).groupBy("github_id").agg(F.min("id").alias("id")).join(
        logins.where("not is_new"), "github_id").select(
        "id", F.lit(True).alias("_login"), *[F.col(c).alias(f"_{c}") for c in LOGIN_FIELDS])
    edited = apply_changes(apply_updates(actions, enrollments, users), users, "user")
    points = settled.select(F.col("user_id").alias("id"), F.lit(True).alias("_settled"),
                            *[F.col(c).alias(f"_{c}") for c in SETTLED_FIELDS])
    stored = users.select("id", F.struct(*USER_FIELDS).alias("_stored")).dropDuplicates(["id"])
    now = edited.join(login_of, "id", "left").join(points, "id", "left").join(stored, "id", "left")
    source = dict.fromkeys(LOGIN_FIELDS, "_login") | dict.fromkeys(SETTLED_FIELDS, "_settled")
    now = now.select("id", "_stored", *[F.when(F.col(source[c]), F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
                                        if c in source else F.col(c) for c in USER_FIELDS])
    kept = now.select(F.col("id").alias("user_id"), *USER_FIELDS, (~F.struct(*USER_FIELDS).eqNullSafe(F.col("_stored"))).alias("changed"))
    new = logins.where("is_new").withColumn("user_id", F.lit(None).cast("long")).withColumn(
        "primary_language", F.lit(None).cast("string")).withColumn("changed", F.lit(True))
    return kept.unionByName(new.select(*kept.columns))
