"""Jobs that change the stored tables leave nothing for a second run, and report what they changed."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from issuelab import schemas
from issuelab.operators import community, lifecycle, rewards
from issuelab.plans import changes
from issuelab.plans.common import Tables
from issuelab.sources.tables import write_tables

NAMES = ["user_actions", "enrollments", "app_users", "app_issues", "app_repos", "points_log", "badges", "user_badges",
         "gamification_events"]


@pytest.fixture(scope="module")
def stored(spark, sf001):
    tables = Tables(spark, sf001)
    return SimpleNamespace(**{name: getattr(tables, name) for name in NAMES}, notifications=spark.createDataFrame([], schemas.NOTIFICATIONS))


def _after(stored, changed, folder):
    return SimpleNamespace(**(vars(stored) | write_tables(changed, str(folder))))


def test_settled_checks_are_not_settled_again(stored, tmp_path):
    new = _after(stored, changes.settle(stored), tmp_path)
    first = rewards.settle_contributions(*[getattr(stored, n) for n in (
        "user_actions", "enrollments", "app_users", "points_log", "badges", "user_badges")])
    ledger, badges = first["ledger"].count(), new.user_badges.count() - stored.user_badges.count()
    assert new.points_log.count() == stored.points_log.count() + ledger and ledger > 0
    per_user = {r["user_id"]: len(r["new_badges"]) for r in first["summary"].collect()}
    assert new.gamification_events.count() == stored.gamification_events.count() + ledger + sum(per_user.values())
    assert badges == first["user_badges"].count() > 0
    again = changes.settle(new)
    for name in again:
        assert again[name].count() == getattr(new, name).count()
    assert again["enrollments"].exceptAll(new.enrollments).isEmpty()


def test_each_badge_comes_from_the_first_check_that_meets_its_rule(stored):
    settled = rewards.settle_contributions(*[getattr(stored, n) for n in (
        "user_actions", "enrollments", "app_users", "points_log", "badges", "user_badges")])
    done = stored.enrollments.where("status = 'completed'").groupBy("user_id").count().toPandas().set_index("user_id")["count"]
    points = stored.points_log.groupBy("user_id").sum("points").toPandas().set_index("user_id").iloc[:, 0]
    trigger = {r["id"]: r["trigger_condition"] for r in stored.badges.collect()}
    checks = settled["decisions"].where("outcome = 'completed'").orderBy("seq").toPandas()
    needed = dict(rewards.COMPLETION_BADGES)
    for r in rewards.badge_causes(settled).collect():
        completed, total = int(done.get(r["user_id"], 0)), int(points.get(r["user_id"], 0))
        for action in checks[checks.user_id == r["user_id"]].action_id:
            total += 100 + 50 * (completed == 0)
            completed += 1
            rule = trigger[r["badge_id"]]
            if (completed >= needed[rule]) if rule in needed else (completed >= 10 and total >= 500):
                break
        assert action == r["action_id"]


@pytest.mark.parametrize("change", [changes.admit, changes.expire, changes.update, changes.total, changes.award_extra])
def test_a_second_run_changes_nothing(stored, tmp_path, change):
    first = change(stored)
    assert any(not df.exceptAll(getattr(stored, name)).isEmpty() for name, df in first.items())
    new = _after(stored, first, tmp_path)
    for name, df in change(new).items():
        assert df.exceptAll(getattr(new, name)).isEmpty() and df.count() == getattr(new, name).count()


def test_expiries_notify_once(stored, tmp_path):
    expired = {r["id"]: r["user_id"] for r in lifecycle.expire_stale(stored.enrollments).collect()}
    new = _after(stored, changes.expire(stored), tmp_path)
    notes = new.notifications.collect()
    assert {r["enrollment_id"]: r["user_id"] for r in notes} == expired and len(notes) == len(expired) > 0
    # A run that stopped before it wrote the enrollments finds the same expiries again.
    assert lifecycle.add_notifications(new.notifications, lifecycle.expiry_notifications(lifecycle.expire_stale(stored.enrollments))).count() == len(notes)
    order = sorted(notes, key=lambda r: (r["created_at"], r["kind"], r["enrollment_id"]))[:5]
    pending = lifecycle.pending_notifications(new.notifications, 5, 10).orderBy("position").collect()
    assert [(r["position"], r["enrollment_id"], r["preview"]) for r in pending] == [
        (i, r["enrollment_id"], r["message"][:10]) for i, r in enumerate(order, 1)]
    read = new.notifications.withColumn("is_read", F.lit(True))
    assert lifecycle.pending_notifications(read).count() == 0


def test_totals_and_streaks_are_stored(spark, tmp_path):
    """Made-up users: 1 completes something on each of seven days, 2 has a stale total."""
    users = spark.createDataFrame([(i, f"u{i}", i, None, None, "beginner", None, 5, False, None, None) for i in (1, 2)], schemas.APP_USERS)
    done = [(i, 1, i, "completed", None, None, dt.datetime(2024, 3, i, 12)) for i in range(1, 8)]
    t = SimpleNamespace(
        app_users=users, enrollments=spark.createDataFrame(done, schemas.ENROLLMENTS), app_issues=spark.createDataFrame([], schemas.APP_ISSUES),
        badges=spark.createDataFrame([(3, "Streak", None, "7_day_streak", None, None)], schemas.BADGES),
        user_badges=spark.createDataFrame([], schemas.USER_BADGES),
        points_log=spark.createDataFrame([(1, 2, 100, "merged_pr", None, None)], schemas.POINTS_LOG))
    new = _after(t, changes.award_extra(t), tmp_path)
    assert {(r["id"], r["points_total"]) for r in new.app_users.collect()} == {(1, 20), (2, 100)}
    assert [(r["user_id"], r["badge_id"]) for r in new.user_badges.collect()] == [(1, 3)]
    assert {r["id"]: r["points_total"] for r in changes.total(t)["app_users"].collect()} == {1: 0, 2: 100}


def test_users_take_each_field_from_its_own_source(spark):
    # Made-up users: 1 logs in and settles a check, 2 edits the profile, 3 repeats the external id of 1, 4 does nothing.
    users = spark.createDataFrame([
        (i, name, gid, "old@x.test", None, "beginner", "C", 10, False, None, None)
        for i, name, gid in [(1, "one", 71), (2, "two", 72), (3, "three", 71), (4, "four", 74)]], schemas.APP_USERS)
    columns = schemas.USER_ACTIONS.fieldNames()
    rows = [dict(action_id=1, seq=1, kind="login", github_id=71, github_username="uno", email=""),
            dict(action_id=2, seq=2, kind="login", github_id=79, github_username="new", email="n@x.test"),
            dict(action_id=3, seq=3, kind="profile", user_id=2, skill_level="advanced", primary_language=""),
            dict(action_id=4, seq=4, kind="profile", user_id=99, skill_level="advanced")]
    actions = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schemas.USER_ACTIONS)
    settled = spark.createDataFrame([(1, 160, True)], "user_id bigint, points_total bigint, is_mentor boolean")
    got = lifecycle.refresh_users(actions, users, spark.createDataFrame([], schemas.ENROLLMENTS), settled).collect()
    short = {r["github_username"]: (r["user_id"], r["email"], r["skill_level"], r["primary_language"], r["points_total"],
                                    r["is_mentor"], r["changed"]) for r in got}
    assert short == {
        "uno": (1, "old@x.test", "beginner", "C", 160, True, True), "two": (2, "old@x.test", "advanced", "", 10, False, True),
        "three": (3, "old@x.test", "beginner", "C", 10, False, False), "four": (4, "old@x.test", "beginner", "C", 10, False, False),
        "new": (None, "n@x.test", "beginner", None, 0, False, True)}


def test_constraints_match_a_check_of_every_value(spark, stored):
    names = ["app_users", "app_repos", "app_issues", "enrollments", "points_log", "badges", "user_badges"]
    data = {n: getattr(stored, n).toPandas() for n in names}
    expected = set()
    for table, rows in data.items():
        for column in rows.columns:
            values = rows[column]
            counts = values.value_counts()
            for row_id, value in zip(rows["id"], values, strict=True):
                if pd.isna(value):
                    broken = {"null": column in schemas.NOT_NULL[table]}
                else:
                    target = schemas.REFERENCES.get((table, column))
                    limit = schemas.MAX_LENGTH.get(table, {}).get(column)
                    domain = schemas.ENUMS.get(table, {}).get(column)
                    broken = {"duplicate": column in schemas.UNIQUE.get(table, []) and counts[value] > 1,
                              "enum": domain is not None and value not in domain,
                              "length": limit is not None and len(value) > limit,
                              "orphan": target is not None and value not in data[target[0]][target[1]].values}
                expected |= {(table, row_id, rule, column) for rule, yes in broken.items() if yes}
    got = community.check_constraints({n: getattr(stored, n) for n in names}).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
