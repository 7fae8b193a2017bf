"""Contribution checks, points, badges and mentor status.

Checks are decided in arrival order (``seq``).  The sequential rule "the
first valid check of an enrollment completes it; later ones find it already
completed" only needs the smallest valid ``seq`` per enrollment, an
aggregate joined back, so no per-key ordering ever runs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelab.operators.community import enrollment_counts, ledger_sums
from issuelab.operators.ranking import rank_within
from issuelab.session import materialize

# Points per ledger reason.
POINT_RULES = {"merged_pr": 100, "first_contribution": 50, "streak": 20}
# Completion thresholds of the contribution badges.
COMPLETION_BADGES = [("first_pr_merged", 1), ("5_prs_merged", 5), ("10_prs_merged", 10)]
MENTOR_POINTS = 500
MENTOR_COMPLETIONS = 10
MENTOR_TRIGGER = "mentor_promoted"
# Event type of the activity log for an earned badge; ledger rows log their reason.
BADGE_EVENT = "badge_earned"


def checks_of(actions: DataFrame, kind: str) -> DataFrame:
    """Actions of one kind, one row per action id (arrivals may repeat)."""
    return actions.where(F.col("kind") == kind).dropDuplicates(["action_id"])


def completion_ordinal(enrollments: DataFrame) -> DataFrame:
    """Each completed enrollment's position in its user's completions (by time, then id)."""
    done = enrollments.where(F.col("status") == "completed").withColumnRenamed("id", "enrollment_id")
    out = rank_within(done, ["user_id"], [F.col("completed_at").asc_nulls_last(), F.col("enrollment_id")], "ordinal")
    return out.select("enrollment_id", "user_id", F.col("ordinal").cast("int"))


def confirm_contributions(actions: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Decide contribution checks: not_found, not_owner, not_enrolled or completed."""
    checks = checks_of(actions, "check").select("action_id", "seq", "ts", "user_id", "enrollment_id")
    e = enrollments.select(F.col("id").alias("enrollment_id"), F.col("user_id").alias("owner"), "status",
                           F.lit(True).alias("found"))
    c = checks.join(e, "enrollment_id", "left")
    found = F.coalesce("found", F.lit(False))
    owner_ok = F.coalesce(F.col("user_id") == F.col("owner"), F.lit(False))
    c = c.withColumn("_ok", found & owner_ok)
    first = c.where("_ok").groupBy("enrollment_id").agg(F.min("seq").alias("first_ok"))
    c = c.join(first, "enrollment_id", "left")
    outcome = (F.when(~found, F.lit("not_found"))
               .when(~owner_ok, F.lit("not_owner"))
               .when((F.col("status") == "enrolled") & (F.col("seq") == F.col("first_ok")), F.lit("completed"))
               .otherwise(F.lit("not_enrolled")))
    c = c.withColumn("outcome", outcome)
    return c.select("action_id", "enrollment_id", "user_id", "outcome", "seq",
                    F.when(F.col("outcome") == "completed", F.col("ts")).alias("completed_at"))


def apply_completions(enrollments: DataFrame, completions: DataFrame) -> DataFrame:
    """The enrollment table with the given completions applied (status, completed_at, pr_url kept)."""
    done = completions.select("enrollment_id", F.col("completed_at").alias("_done_at"),
                              *([F.col("pr_url").alias("_pr")] if "pr_url" in completions.columns else []))
    out = enrollments.join(done, enrollments["id"] == done["enrollment_id"], "left")
    hit = F.col("enrollment_id").isNotNull()
    out = (out.withColumn("status", F.when(hit, F.lit("completed")).otherwise(F.col("status")))
           .withColumn("completed_at", F.when(hit, F.col("_done_at")).otherwise(F.col("completed_at"))))
    if "_pr" in out.columns:
        out = out.withColumn("pr_url", F.when(hit, F.col("_pr")).otherwise(F.col("pr_url")))
    return out.select(*enrollments.columns)


def award_points(completions: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Ledger rows: merged_pr for each completion, plus first_contribution for a user's very first."""
    stored = enrollment_counts(enrollments).select("user_id", "completed")
    first = completions.groupBy("user_id").agg(F.min("seq").alias("_first_seq"))
    c = completions.join(stored, "user_id", "left").join(first, "user_id")
    is_first = (F.coalesce("completed", F.lit(0)) == 0) & (F.col("seq") == F.col("_first_seq"))
    rows = F.array(F.struct(F.lit("merged_pr").alias("reason"), F.lit(POINT_RULES["merged_pr"]).alias("points")))
    bonus = F.array(F.struct(F.lit("first_contribution").alias("reason"),
                             F.lit(POINT_RULES["first_contribution"]).alias("points")))
    c = c.withColumn("_rows", F.when(is_first, F.concat(rows, bonus)).otherwise(rows))
    return c.select("action_id", "user_id", F.explode("_rows").alias("r")).select(
        "action_id", "user_id", "r.reason", F.col("r.points").cast("int").alias("points"))


def met_rules(stats: DataFrame) -> DataFrame:
    """(user_id, trigger_condition) for every badge rule a user meets, from completed and points."""
    rules = [F.when(F.col("completed") >= n, F.lit(t)) for t, n in COMPLETION_BADGES]
    rules.append(F.when((F.col("points") >= MENTOR_POINTS) & (F.col("completed") >= MENTOR_COMPLETIONS),
                        F.lit(MENTOR_TRIGGER)))
    return (stats.select("user_id", F.explode(F.array(*rules)).alias("trigger_condition"))
            .where(F.col("trigger_condition").isNotNull()))


def new_badges(met: DataFrame, badges: DataFrame, user_badges: DataFrame) -> DataFrame:
    """Met rules whose trigger is in the catalog and whose badge the user does not hold yet."""
    catalog = badges.select(F.col("id").alias("badge_id"), "trigger_condition")
    held = user_badges.select("user_id", "badge_id").distinct()
    return met.join(catalog, "trigger_condition").join(held, ["user_id", "badge_id"], "left_anti").select(
        "user_id", "badge_id", "trigger_condition")


def user_stats(users: DataFrame, enrollments: DataFrame, points_log: DataFrame) -> DataFrame:
    """Per app user: completed enrollments and ledger points (0 when none)."""
    e = enrollment_counts(enrollments).select("user_id", "completed")
    p = ledger_sums(points_log)
    u = users.select(F.col("id").alias("user_id"), "is_mentor")
    return (u.join(e, "user_id", "left").join(p, "user_id", "left")
            .select("user_id", "is_mentor", F.coalesce("completed", F.lit(0)).alias("completed"),
                    F.coalesce("ledger_points", F.lit(0)).alias("points")))


def award_badges(users: DataFrame, enrollments: DataFrame, points_log: DataFrame, badges: DataFrame,
                 user_badges: DataFrame) -> DataFrame:
    """Badges newly met by completion and points thresholds, once each, only from the catalog."""
    return new_badges(met_rules(user_stats(users, enrollments, points_log)), badges, user_badges)


def mentor_rule() -> F.Column:
    return (F.col("points") >= MENTOR_POINTS) & (F.col("completed") >= MENTOR_COMPLETIONS)


def promote_mentors(users: DataFrame, enrollments: DataFrame, points_log: DataFrame) -> DataFrame:
    """Mentor flag per user: stored or the rule, never cleared; promoted when it turns on."""
    s = user_stats(users, enrollments, points_log)
    stored = F.coalesce("is_mentor", F.lit(False))
    return s.select("user_id", (stored | mentor_rule()).alias("is_mentor"), (~stored & mentor_rule()).alias("promoted"))


def gamification_log(ledger_rows: DataFrame, badge_rows: DataFrame) -> DataFrame:
    """One event per new ledger row and one 'badge_earned' per new badge."""
    a = ledger_rows.select("user_id", F.col("reason").alias("event_type"), F.col("points").cast("int"),
                           F.lit(None).cast("long").alias("badge_id"))
    b = badge_rows.select("user_id", F.lit(BADGE_EVENT).alias("event_type"), F.lit(None).cast("int").alias("points"),
                          "badge_id")
    return a.unionByName(b)


def settle_contributions(actions: DataFrame, enrollments: DataFrame, users: DataFrame, points_log: DataFrame,
                         badges: DataFrame, user_badges: DataFrame) -> dict[str, DataFrame]:
    """Apply contribution checks end to end.

    Returns ``summary`` (one row per user with an accepted check) and the
    side outputs: ``decisions`` (with rejected reasons), ``enrollments``
    (updated snapshot), ``ledger`` (appended rows), ``user_badges``
    (appended), ``events`` (gamification log) and ``users`` (totals and
    mentor flags).
    """
    decisions = materialize(confirm_contributions(actions, enrollments))
    completions = decisions.where(F.col("outcome") == "completed")
    ledger = materialize(award_points(completions, enrollments))
    enrollments_after = apply_completions(enrollments, completions)
    ledger_after = points_log.select("user_id", "points").unionByName(ledger.select("user_id", "points"))
    stats = materialize(user_stats(users, enrollments_after, ledger_after))
    badges_new = materialize(new_badges(met_rules(stats), badges, user_badges))
    added = (ledger.groupBy("user_id").agg(F.sum("points").cast("long").alias("points_added"))
             .join(completions.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("completions_added")),
                   "user_id"))
    got = badges_new.groupBy("user_id").agg(F.array_sort(F.collect_list("trigger_condition")).alias("new_badges"))
    stored = F.coalesce("is_mentor", F.lit(False))
    summary = (added.join(stats, "user_id", "left").join(got, "user_id", "left")
               .select("user_id", "completions_added", "points_added",
                       F.col("points").cast("long").alias("points_total"),
                       F.col("completed").cast("long").alias("completed_total"),
                       F.coalesce("new_badges", F.array().cast("array<string>")).alias("new_badges"),
                       (stored | F.coalesce(mentor_rule(), F.lit(False))).alias("is_mentor")))
    settled = summary.select(F.col("user_id").alias("id"), F.col("points_total").alias("_points"), F.col("is_mentor").alias("_mentor"))
    users_after = (users.join(settled, "id", "left").withColumn("points_total", F.coalesce("_points", "points_total"))
                   .withColumn("is_mentor", F.coalesce("_mentor", "is_mentor")).select(*users.columns))
    return {"summary": summary, "decisions": decisions, "enrollments": enrollments_after, "ledger": ledger,
            "user_badges": badges_new, "events": gamification_log(ledger, badges_new), "users": users_after}


def badge_causes(settled: dict[str, DataFrame]) -> DataFrame:
    """``user_id, badge_id, action_id, created_at``: the accepted check after which each new badge's rule first held.

    A user's n-th accepted check brings ``n`` completions and a known number
    of points, so the n that meets a rule follows from the totals after the
    run and the check is found by its number.
    """
    done = settled["decisions"].where(F.col("outcome") == "completed").select("user_id", "seq", "action_id", "completed_at")
    done = rank_within(done, ["user_id"], ["seq", "action_id"], "n")
    total = settled["summary"].select("user_id", "completions_added", "completed_total", "points_total")
    needed = F.coalesce(*[F.when(F.col("trigger_condition") == t, F.lit(n)) for t, n in COMPLETION_BADGES],
                        F.lit(MENTOR_COMPLETIONS))
    spare = F.col("completed_total") - needed
    spare_points = F.floor((F.col("points_total") - MENTOR_POINTS) / POINT_RULES["merged_pr"])
    spare = F.when(F.col("trigger_condition") == MENTOR_TRIGGER, F.least(spare, spare_points)).otherwise(spare)
    n = F.greatest(F.col("completions_added") - spare, F.lit(1)).cast("long")
    return (settled["user_badges"].join(total, "user_id").withColumn("n", n).join(done, ["user_id", "n"])
            .select("user_id", "badge_id", "action_id", F.col("completed_at").alias("created_at")))


def activity_log(stored: DataFrame, settled: dict[str, DataFrame]) -> DataFrame:
    """The stored activity log with one event more for each new ledger row and each badge that a check brought."""
    times = settled["decisions"].where(F.col("outcome") == "completed").select("action_id", F.col("completed_at").alias("created_at"))
    points = settled["ledger"].join(times, "action_id").select(
        "action_id", "user_id", F.col("reason").alias("event_type"), F.lit(None).cast("long").alias("badge_id"), "created_at")
    badges = badge_causes(settled).select("action_id", "user_id", F.lit(BADGE_EVENT).alias("event_type"), "badge_id", "created_at")
    new = points.unionByName(badges).select(
        F.lit(None).cast("long").alias("event_id"), "action_id", "user_id", "event_type", "badge_id",
        F.lit(None).cast("string").alias("extra_data"), "created_at")
    old = stored.select(F.col("id").alias("event_id"), F.lit(None).cast("long").alias("action_id"), "user_id", "event_type",
                        F.lit(None).cast("long").alias("badge_id"), "extra_data", "created_at")
    return old.unionByName(new)


def extra_badges(enrollments: DataFrame, issues: DataFrame, badges: DataFrame,
                 user_badges: DataFrame) -> dict[str, DataFrame]:
    """First-enrollment, three-language and seven-day-streak badges, plus streak points.

    The streak is gaps-and-islands over a user's distinct completion days:
    consecutive days share ``day - row_number``.  A user has at most one row
    per calendar day, so the window is small even for the busiest user.
    """
    first = enrollments.select("user_id").distinct().withColumn("trigger_condition", F.lit("first_enrollment"))
    done = enrollments.where(F.col("status") == "completed")
    langs = (done.join(issues.select(F.col("id").alias("issue_id"), "language"), "issue_id")
             .where(F.col("language").isNotNull()).groupBy("user_id")
             .agg(F.count_distinct("language").alias("n")).where("n >= 3")
             .select("user_id", F.lit("3_languages_contributed").alias("trigger_condition")))
    days = done.where(F.col("completed_at").isNotNull()).select(
        "user_id", F.to_date("completed_at").alias("d")).distinct()
    w = Window.partitionBy("user_id").orderBy("d")
    islands = (days.withColumn("island", F.date_sub("d", F.row_number().over(w).cast("int")))
               .groupBy("user_id", "island").count().where("count >= 7"))
    streak = islands.select("user_id").distinct().withColumn("trigger_condition", F.lit("7_day_streak"))
    met = first.unionByName(langs).unionByName(streak)
    got = new_badges(met, badges, user_badges)
    points = got.where(F.col("trigger_condition") == "7_day_streak").select(
        "user_id", F.lit("streak").alias("reason"), F.lit(POINT_RULES["streak"]).alias("points"))
    return {"badges": got, "points": points}
