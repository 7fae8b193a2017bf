"""Community tables: totals, leaderboard, profiles, histories, catalog and constraint audit.

Child tables are aggregated per user before they are joined to users, so a
user with millions of rows adds one row to the join, and partial
aggregation absorbs the hot keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelab import schemas
from issuelab.operators.ranking import rank_within

# Badge triggers of the catalog, in catalog order (ids 1-8 when seeded).
CATALOG_TRIGGERS = ["first_enrollment", "first_pr_merged", "5_prs_merged", "10_prs_merged", "mentor_promoted",
                    "7_day_streak", "helped_mentee", "3_languages_contributed"]


def ledger_sums(points_log: DataFrame) -> DataFrame:
    return points_log.groupBy("user_id").agg(F.sum("points").cast("long").alias("ledger_points"))


def points_totals(users: DataFrame, points_log: DataFrame) -> DataFrame:
    """Every user's ledger sum (0 without rows) next to the stored total."""
    sums = ledger_sums(points_log)
    out = users.select(F.col("id").alias("user_id"), F.col("points_total").alias("stored_total")).join(
        sums, "user_id", "left")
    total = F.coalesce("ledger_points", F.lit(0)).cast("long")
    return out.select("user_id", total.alias("points_total"), "stored_total",
                      (~total.eqNullSafe(F.col("stored_total"))).alias("differs"))


def replace_totals(users: DataFrame, points_log: DataFrame) -> DataFrame:
    """The user table with every stored total replaced by the ledger's."""
    totals = points_totals(users, points_log).select(F.col("user_id").alias("id"), F.col("points_total").alias("_total")).distinct()
    return users.join(totals, "id").withColumn("points_total", F.col("_total")).select(*users.columns)


def leaderboard(users: DataFrame, limit: int = 10) -> DataFrame:
    """Top users by stored points, then id; rank is the list position."""
    top = users.orderBy(F.col("points_total").desc(), F.col("id")).limit(limit)
    w = Window.orderBy(F.col("points_total").desc(), F.col("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("id").alias("user_id"),
                      "github_username", "points_total")


def enrollment_counts(enrollments: DataFrame) -> DataFrame:
    return enrollments.groupBy("user_id").agg(
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "enrolled").alias("active"))


def user_profiles(users: DataFrame, enrollments: DataFrame, user_badges: DataFrame) -> DataFrame:
    """Profile fields with completed, active and badge counts (aggregated before the joins)."""
    e = enrollment_counts(enrollments)
    b = user_badges.groupBy("user_id").agg(F.count(F.lit(1)).alias("badges"))
    u = users.select(F.col("id").alias("user_id"), "github_username", "skill_level", "primary_language",
                     "points_total", "is_mentor")
    out = u.join(e, "user_id", "left").join(b, "user_id", "left")
    return out.select("user_id", "github_username", "skill_level", "primary_language", "points_total", "is_mentor",
                      F.coalesce("completed", F.lit(0)).cast("long").alias("completed_contributions"),
                      F.coalesce("active", F.lit(0)).cast("long").alias("active_enrollments"),
                      F.coalesce("badges", F.lit(0)).cast("long").alias("badges_earned"))


def enrollment_history(enrollments: DataFrame, issues: DataFrame, status: str | None = None) -> DataFrame:
    """Each user's enrollments with issue fields, newest first (balanced for users with many rows)."""
    e = enrollments if status is None else enrollments.where(F.col("status") == status)
    i = issues.select(F.col("id").alias("issue_id"), F.col("title").alias("issue_title"),
                      F.col("difficulty").alias("issue_difficulty"))
    out = e.withColumnRenamed("id", "enrollment_id").join(i, "issue_id", "left")
    out = rank_within(out, ["user_id"], [F.col("enrolled_at").desc_nulls_last(), F.col("enrollment_id").desc()],
                      "position")
    return out.select("user_id", "enrollment_id", F.col("position").cast("int"), "status", "issue_id", "issue_title",
                      "issue_difficulty", "pr_url", "enrolled_at", "completed_at")


def earned_badges(user_badges: DataFrame, badges: DataFrame) -> DataFrame:
    """Each user's catalog badges with name and description, newest first."""
    b = badges.select(F.col("id").alias("badge_id"), "name", "description")
    out = user_badges.withColumnRenamed("id", "user_badge_id").join(b, "badge_id")
    w = Window.partitionBy("user_id").orderBy(F.col("earned_at").desc_nulls_last(), "badge_id", "user_badge_id")
    return out.select("user_id", "user_badge_id", "badge_id", "name", "description", "earned_at",
                      F.row_number().over(w).cast("int").alias("position"))


def seed_badge_catalog(badges: DataFrame, names: list[str] | None = None,
                       descriptions: list[str] | None = None) -> DataFrame:
    """The eight catalog rows when ``badges`` is empty; otherwise the table unchanged."""
    spark = badges.sparkSession
    names = names or [t.replace("_", " ").title() for t in CATALOG_TRIGGERS]
    descriptions = descriptions or [f"Awarded for {t.replace('_', ' ')}." for t in CATALOG_TRIGGERS]
    rows = [(i + 1, n, d, t) for i, (n, d, t) in enumerate(zip(names, descriptions, CATALOG_TRIGGERS))]
    catalog = spark.createDataFrame(rows, "id bigint, name string, description string, trigger_condition string")
    current = badges.select("id", "name", "description", "trigger_condition")
    return catalog if current.isEmpty() else current


def _row_rules(table: str) -> dict[tuple[str, str], Column]:
    """``(rule, column) -> condition`` for the rules of a table that one row breaks by itself."""
    rules = {("null", c): F.col(c).isNull() for c in schemas.NOT_NULL.get(table, [])}
    rules |= {("enum", c): ~F.col(c).isin(*domain) for c, domain in schemas.ENUMS.get(table, {}).items()}
    rules |= {("length", c): F.length(c) > n for c, n in schemas.MAX_LENGTH.get(table, {}).items()}
    return rules


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows the declared schema would refuse: duplicate, null, enum, length and orphan.

    All rules that a row breaks by itself are checked in one pass over its
    table; only duplicates and orphans need joins, on single columns.
    """
    parts = []

    def report(table: str, rows: DataFrame, rule, column) -> None:
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), rule.alias("rule"),
                                 column.alias("column_name")))

    for table, df in tables.items():
        broken = F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column")))
                                           for (rule, c), cond in _row_rules(table).items()]))
        report(table, df.select("id", F.explode(broken).alias("broken")), F.col("broken.rule"), F.col("broken.column"))
    for table, cols in schemas.UNIQUE.items():
        for c in cols:
            held = tables[table].select("id", c).where(F.col(c).isNotNull())
            report(table, held.join(held.groupBy(c).count().where("count > 1"), c, "left_semi"), F.lit("duplicate"), F.lit(c))
    for (table, c), (ref_table, ref_col) in schemas.REFERENCES.items():
        held = tables[table].select("id", c).where(F.col(c).isNotNull())
        report(table, held.join(tables[ref_table].select(F.col(ref_col).alias(c)), c, "left_anti"), F.lit("orphan"), F.lit(c))
    return reduce(DataFrame.unionByName, parts)
