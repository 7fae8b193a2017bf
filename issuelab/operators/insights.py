"""Reports on contributors, enrollments, the growth and cleaning of the corpus, and lost or doubled reward events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelab.operators.ranking import first_n_per_group, rank_within
from issuelab.operators.rewards import BADGE_EVENT, POINT_RULES
from issuelab.session import materialize

LEVELS = ("beginner", "intermediate", "advanced")


def contributor_milestones(prs: DataFrame, intermediate: int = 4, advanced: int = 21) -> DataFrame:
    """When each contributor reached the merge counts at which the experience label changes.

    Only the first ``advanced`` merges of a contributor are ranked; all are counted.
    """
    prs = prs.where(F.col("contributor").isNotNull())
    early = first_n_per_group(prs.select("contributor", "merged_at"), ["contributor"], ["merged_at"], advanced)
    reached = early.groupBy(F.col("contributor").alias("_who")).agg(
        F.max(F.when(F.col("rank") == intermediate, F.col("merged_at"))).alias("intermediate_at"),
        F.max(F.when(F.col("rank") == advanced, F.col("merged_at"))).alias("advanced_at"))
    total = prs.groupBy("contributor").agg(F.count(F.lit(1)).alias("merged_prs"), F.min("merged_at").alias("first_merged_at"))

    def days(until: str):
        return F.floor((F.unix_micros(until) - F.unix_micros("first_merged_at")) / 86_400_000_000).cast("long")

    return total.join(reached, F.col("contributor") == F.col("_who")).select(
        "contributor", "merged_prs", "first_merged_at", "intermediate_at", "advanced_at",
        days("intermediate_at").alias("days_to_intermediate"), days("advanced_at").alias("days_to_advanced"))


def contributor_retention(prs: DataFrame) -> DataFrame:
    """Share of the contributors first merged in a month who merged again so many months later."""
    month = F.trunc(F.to_utc_timestamp("merged_at", F.current_timezone()), "month")
    active = prs.where(F.col("contributor").isNotNull()).select("contributor", month.alias("month")).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("contributor")))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("contributors"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("contributors"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("share", F.col("contributors") / F.col("cohort_size"))


def enrollment_outcomes(enrollments: DataFrame, users: DataFrame, issues: DataFrame) -> DataFrame:
    """How enrollments end, by skill level, difficulty and whether user and issue share a language.

    The median comes from the middle positions of the ranked times, so no task holds all times of a group.
    """
    group = ["skill_level", "difficulty", "language_match"]
    u = users.select(F.col("id").alias("user_id"), "skill_level", F.nullif("primary_language", F.lit("")).alias("_speaks"))
    i = issues.select(F.col("id").alias("issue_id"), "difficulty", F.nullif("language", F.lit("")).alias("_needs"))
    match = (F.when(F.col("_speaks").isNull() | F.col("_needs").isNull(), "unset")
             .when(F.col("_speaks") == F.col("_needs"), "same").otherwise("other"))
    days = (F.unix_micros("completed_at") - F.unix_micros("enrolled_at")) / 86_400_000_000
    rows = materialize(enrollments.select("user_id", "issue_id", "status", "enrolled_at", "completed_at")
                       .join(u, "user_id", "left").join(i, "issue_id", "left")
                       .select(F.coalesce("skill_level", F.lit("unknown")).alias("skill_level"),
                               F.coalesce("difficulty", F.lit("unknown")).alias("difficulty"), match.alias("language_match"),
                               "status", F.when(F.col("status") == "completed", days).alias("days")))
    counts = [F.count_if(F.col("status") == s).alias(n) for s, n in
              (("completed", "completed"), ("dropped", "dropped"), ("stale", "stale"), ("enrolled", "active"))]
    out = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("enrollments"), *counts, F.count("days").alias("_timed"))
    ranked = rank_within(rows.where("days is not null").select(*group, "days"), group, ["days"], "_at")
    middle = (ranked.join(out.select(*group, "_timed"), group).where("_at in ((_timed + 1) div 2, _timed div 2 + 1)")
              .groupBy(*group).agg(F.avg("days").alias("median_days")))
    ended = F.col("completed") + F.col("dropped") + F.col("stale")
    return out.join(middle, group, "left").select(
        *group, "enrollments", "completed", "dropped", "stale", "active",
        F.when(ended > 0, F.col("completed") / ended).alias("completion_rate"), "median_days")


def cleaned_label_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows and share of each difficulty label before and after cleaning; the three known labels always have a row."""
    label = F.coalesce(F.lower("difficulty_label"), F.lit("missing")).alias("label")
    known = before.sparkSession.createDataFrame([(level, 0, 0) for level in LEVELS], "label string, was bigint, stays bigint")
    rows = (before.select(label, F.lit(1).alias("was"), F.lit(0).alias("stays"))
            .unionByName(after.select(label, F.lit(0).alias("was"), F.lit(1).alias("stays"))).unionByName(known))
    counts = rows.groupBy("label").agg(F.sum("was").alias("rows_before"), F.sum("stays").alias("rows_after"))

    def share(column: str):
        total = F.sum(column).over(Window.partitionBy())
        return F.when(total > 0, 100 * F.col(column) / total).otherwise(0.0)

    return counts.select("label", "rows_before", "rows_after", share("rows_before").alias("share_before"),
                         share("rows_after").alias("share_after"))


def corpus_growth_report(grown: DataFrame) -> DataFrame:
    """Rows that each source added to the corpus, from the ``source`` of the grown one; always three rows."""
    def rows(*sources: str):
        return F.count_if(F.col("source").isin(*sources))

    sizes = grown.agg(rows("existing").alias("stored"), rows("tags").alias("tags"), rows("repo").alias("repo"))
    return sizes.selectExpr("""inline(array(
        named_struct('source', 'tags', 'rows_before', stored, 'rows_added', tags, 'rows_after', stored + tags),
        named_struct('source', 'repo', 'rows_before', stored + tags, 'rows_added', repo, 'rows_after', stored + tags + repo),
        named_struct('source', 'total', 'rows_before', stored, 'rows_added', tags + repo, 'rows_after', stored + tags + repo)))""")


def reconcile_rewards(points_log: DataFrame, user_badges: DataFrame, events: DataFrame) -> DataFrame:
    """Users whose activity log holds more or fewer events of a type than awards were saved."""
    awards = points_log.where(F.col("reason").isin(*POINT_RULES)).select("user_id", F.col("reason").alias("event_type"))
    awards = awards.unionByName(user_badges.select("user_id", F.lit(BADGE_EVENT).alias("event_type")))
    told = events.where(F.col("event_type").isin(*POINT_RULES, BADGE_EVENT)).select("user_id", "event_type")
    both = awards.withColumn("saved", F.lit(True)).unionByName(told.withColumn("saved", F.lit(False)))
    counts = both.groupBy("user_id", "event_type").agg(F.count_if("saved").alias("recorded"), F.count_if(~F.col("saved")).alias("logged"))
    return counts.where("recorded <> logged").withColumn("difference", F.col("recorded") - F.col("logged"))
