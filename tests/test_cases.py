"""Worked cases on small tables built here, including odd rows, and plan shape checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from issuelab import schemas
from issuelab.operators import archive as ar
from issuelab.operators import corpus as cp
from issuelab.operators import lifecycle as lc
from issuelab.operators import rewards as rw

T0 = dt.datetime(2024, 6, 1)


def _df(spark, schema, rows):
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


# Open issues made up for these tests: id -> (language, difficulty).
OPEN_ISSUES = {11: ("Kotlin", "beginner"), 12: ("Kotlin", "beginner"), 13: ("Kotlin", "intermediate"),
               14: ("Elixir", "beginner"), 15: ("Elixir", "intermediate"), 16: ("Elixir", "intermediate"),
               17: ("Perl", "advanced"), 18: ("Haskell", "advanced")}


@pytest.fixture(scope="module")
def demo(spark):
    issues = [dict(id=i, github_issue_id=1000 + i, repo_id=1, title=f"issue {i}", language=l, difficulty=d,
                   state="open") for i, (l, d) in OPEN_ISSUES.items()]
    # Odd rows: a closed issue, one with NULL difficulty, one with upper-case difficulty.
    issues += [dict(id=30, github_issue_id=1030, repo_id=1, title="closed", language="Kotlin", difficulty="beginner",
                    state="closed"),
               dict(id=31, github_issue_id=1031, repo_id=9, title="unlabelled", language="Kotlin", difficulty=None,
                    state="open"),
               dict(id=32, github_issue_id=1032, repo_id=1, title="shouting", language="Kotlin",
                    difficulty="BEGINNER", state="open")]
    users = [dict(id=1, github_username="ann", github_id=1, skill_level="beginner", primary_language="Kotlin"),
             dict(id=2, github_username="ben", github_id=2, skill_level="intermediate", primary_language="Elixir"),
             dict(id=3, github_username="cem", github_id=3, skill_level="advanced", primary_language="Perl"),
             dict(id=4, github_username="dia", github_id=4, skill_level="advanced", primary_language="Perl"),
             dict(id=5, github_username="rust", github_id=5, skill_level="beginner", primary_language="Rust"),
             dict(id=6, github_username="none", github_id=6, skill_level="beginner", primary_language=""),
             dict(id=7, github_username="odd", github_id=7, skill_level="Beginner", primary_language=None)]
    enrollments = [dict(id=1, user_id=4, issue_id=17, status="dropped"),
                   dict(id=2, user_id=4, issue_id=17, status="dropped")]
    repos = [dict(id=1, github_repo_id=1, owner="demo", name="app", full_name="demo/app")]
    return (_df(spark, schemas.APP_USERS, users), _df(spark, schemas.APP_ISSUES, issues),
            _df(spark, schemas.ENROLLMENTS, enrollments), _df(spark, schemas.APP_REPOS, repos))


def _feed(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["user_id"], []).append((r["rank"], r["issue_id"]))
    return {u: [i for _, i in sorted(v)] for u, v in out.items()}


def test_experience_label_boundaries(spark):
    df = spark.createDataFrame([(None,), (3,), (4,), (20,), (21,)], "n bigint")
    assert [r[0] for r in df.select(ar.experience_label(F.col("n"))).collect()] == [
        "beginner", "beginner", "intermediate", "intermediate", "advanced"]


def test_corpus_filters(spark):
    rows = [(1, "This update breaks login", "x" * 200), (2, "A normal title", "y" * 149),
            (3, "A normal title", "y" * 150), (4, "ééé" + "a" * 7, "z" * 200), (5, "éééé" + "a" * 6, "z" * 200)]
    df = spark.createDataFrame(rows, "line_no long, title string, body string")
    assert {r[0] for r in cp.drop_bot_noise(df).collect()} == {2, 3, 4, 5}
    assert {r[0] for r in cp.min_length(df, "clean").collect()} == {1, 3, 4, 5}
    assert {r[0] for r in cp.drop_non_ascii_titles(df).collect()} == {1, 2, 3, 4}


def test_tag_priority_beginner_wins(spark):
    api = spark.createDataFrame([
        (1, "search", "q", "2022-01-01..2022-06-30", 1, 1, T0, 1, "t", "b", "https://x/1", "https://api/r/a/b",
         [("hard",), ("easy",)], None, dt.datetime(2022, 3, 1))], schemas.API_ISSUES)
    assert [r["difficulty"] for r in cp.label_by_tags(api).collect()] == ["beginner"]


def _actions(spark, rows):
    return _df(spark, schemas.USER_ACTIONS, rows)


def test_settle_thresholds(spark):
    """1, 5 and 10 confirmed contributions give 150, 550 and 1,050 points and 1, 2 and 4 badges."""
    badges = _df(spark, schemas.BADGES, [dict(id=i + 1, name=t, description=t, trigger_condition=t)
                                         for i, t in enumerate(["first_enrollment", "first_pr_merged", "5_prs_merged",
                                                                "10_prs_merged", "mentor_promoted"])])
    for n, points, nbadges, mentor in [(1, 150, 1, False), (5, 550, 2, False), (10, 1050, 4, True)]:
        users = _df(spark, schemas.APP_USERS, [dict(id=1, github_username="u", github_id=1, skill_level="beginner",
                                                    points_total=0, is_mentor=False)])
        enr = _df(spark, schemas.ENROLLMENTS, [dict(id=i, user_id=1, issue_id=i, status="enrolled",
                                                    enrolled_at=T0) for i in range(1, n + 1)])
        acts = _actions(spark, [dict(action_id=100 + i, seq=i, ts=T0 + dt.timedelta(days=i), kind="check", user_id=1,
                                     enrollment_id=i) for i in range(1, n + 1)])
        out = rw.settle_contributions(acts, enr, users, spark.createDataFrame([], schemas.POINTS_LOG), badges,
                                      spark.createDataFrame([], schemas.USER_BADGES))
        s = out["summary"].collect()[0]
        assert (s["points_total"], len(s["new_badges"]), s["is_mentor"]) == (points, nbadges, mentor)


def test_confirm_order_and_webhook_completion_blocks_bonus(spark):
    enr = _df(spark, schemas.ENROLLMENTS, [dict(id=1, user_id=1, issue_id=1, status="completed", enrolled_at=T0),
                                           dict(id=2, user_id=1, issue_id=2, status="enrolled", enrolled_at=T0)])
    acts = _actions(spark, [
        dict(action_id=1, seq=1, ts=T0, kind="check", user_id=1, enrollment_id=2),
        dict(action_id=2, seq=2, ts=T0, kind="check", user_id=1, enrollment_id=2),
        dict(action_id=3, seq=3, ts=T0, kind="check", user_id=2, enrollment_id=2),
        dict(action_id=4, seq=4, ts=T0, kind="check", user_id=1, enrollment_id=99),
        dict(action_id=4, seq=4, ts=T0, kind="check", user_id=1, enrollment_id=99)])
    dec = {r["action_id"]: r["outcome"] for r in rw.confirm_contributions(acts, enr).collect()}
    assert dec == {1: "completed", 2: "not_enrolled", 3: "not_owner", 4: "not_found"}
    done = rw.confirm_contributions(acts, enr).where("outcome = 'completed'")
    assert [r["reason"] for r in rw.award_points(done, enr).collect()] == ["merged_pr"]


def test_admit_already_active_wins(spark):
    enr = _df(spark, schemas.ENROLLMENTS, [dict(id=1, user_id=1, issue_id=1, status="enrolled", enrolled_at=T0)])
    issues = _df(spark, schemas.APP_ISSUES, [dict(id=1, github_issue_id=1, repo_id=1, title="t", state="open"),
                                             dict(id=2, github_issue_id=2, repo_id=1, title="t", state="closed")])
    acts = _actions(spark, [dict(action_id=1, seq=1, ts=T0, kind="enroll", user_id=1, issue_id=99),
                            dict(action_id=2, seq=2, ts=T0, kind="enroll", user_id=2, issue_id=2),
                            dict(action_id=3, seq=3, ts=T0, kind="enroll", user_id=2, issue_id=1),
                            dict(action_id=4, seq=4, ts=T0, kind="enroll", user_id=2, issue_id=1)])
    got = {r["action_id"]: r["outcome"] for r in lc.admit_enrollments(acts, enr, issues).collect()}
    assert got == {1: "already_active", 2: "issue_not_open", 3: "admitted", 4: "already_active"}


def test_expiry_boundary(spark):
    as_of = dt.datetime(2025, 1, 1)
    enr = _df(spark, schemas.ENROLLMENTS, [
        dict(id=1, user_id=1, issue_id=5, status="enrolled", enrolled_at=as_of - dt.timedelta(days=14)),
        dict(id=2, user_id=1, issue_id=6, status="enrolled",
             enrolled_at=as_of - dt.timedelta(days=14, microseconds=1)),
        dict(id=3, user_id=1, issue_id=7, status="enrolled", enrolled_at=None)])
    out = lc.expire_stale(enr, as_of).collect()
    assert [r["id"] for r in out] == [2] and "#6" in out[0]["message"]


def test_upsert_users_keeps_email_on_empty_login(spark):
    users = _df(spark, schemas.APP_USERS, [dict(id=1, github_username="old", github_id=10, email="a@x.test",
                                                skill_level="advanced", points_total=5, is_mentor=True)])
    # Made-up logins for the test.
    acts = _actions(spark, [dict(action_id=1, seq=1, ts=T0, kind="login", github_id=10, github_username="new",
                                 email=""),
                            dict(action_id=2, seq=2, ts=T0, kind="login", github_id=11, github_username="fresh",
                                 email="f@x.test")])
    got = {r["github_id"]: r for r in lc.upsert_users(acts, users).collect()}
    assert got[10]["email"] == "a@x.test" and got[10]["github_username"] == "new" and not got[10]["is_new"]
    assert got[11]["skill_level"] == "beginner" and got[11]["points_total"] == 0 and got[11]["is_new"]
