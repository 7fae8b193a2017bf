"""The per-user enrollment state machine on made-up events."""

from __future__ import annotations

import datetime as dt

from issuelab.plans.common import Tables
from issuelab.streaming import lifecycle

T0 = dt.datetime(2025, 1, 1)


def _event(user, days, kind, seq=0, action=None, enrollment=None, issue_state=None, owner=None):
    return (user, T0 + dt.timedelta(days=days), kind, seq, action, enrollment, issue_state, owner)


def _run(spark, folder, rows):
    spark.createDataFrame(rows, lifecycle.EVENT).write.mode("append").parquet(str(folder / "events"))
    out = lifecycle.enrollment_lifecycle(spark, str(folder / "events"), str(folder / "state")).collect()
    return out, {(r["user_id"], r["kind"], r["action_id"] or r["enrollment_id"]): (r["outcome"], r["completed_total"]) for r in out}


def test_events_fold_in_time_order_over_stored_enrollments(spark, tmp_path):
    rows = [
        _event(1, 0, "enroll", 1, action=10, issue_state="open"),
        _event(1, 1, "enroll", 2, action=11, issue_state="open"),
        _event(1, 2, "check", 3, action=12, enrollment=10),
        _event(1, 3, "enroll", 4, action=13, issue_state="closed"),
        _event(1, 4, "enroll", 5, action=14, issue_state="open"),
        _event(1, 30, "enroll", 6, action=15),
        _event(2, 1, "merged"), _event(2, 0, "active_before", enrollment=77), _event(2, 0, "completed_before", 3),
        _event(3, 20, "check", 1, action=30, enrollment=88, owner=3), _event(3, 0, "active_before", enrollment=88),
        # Does nothing after enrolling; the clock finds the enrollment too old.
        _event(4, 0, "active_before", enrollment=99), _event(4, 31, "clock"),
    ]
    out, got = _run(spark, tmp_path, rows)
    assert got == {
        (1, "enroll", 10): ("admitted", 0), (1, "enroll", 11): ("already_active", 0), (1, "check", 12): ("completed", 1),
        (1, "enroll", 13): ("issue_not_open", 1), (1, "enroll", 14): ("admitted", 1), (1, "expiry", 14): ("stale", 1),
        (1, "enroll", 15): ("issue_missing", 1), (2, "merged", 77): ("completed", 4), (3, "expiry", 88): ("stale", 0),
        (3, "check", 30): ("not_enrolled", 0), (4, "expiry", 99): ("stale", 0)}

    # A later batch: an event older than those applied is reported, a newer one is applied.
    more, got = _run(spark, tmp_path, [_event(1, 5, "withdraw", 7, action=16, enrollment=14),
                                       _event(1, 32, "enroll", 8, action=17, issue_state="open")])
    assert len(more) == len(out) + 2
    assert got[(1, "withdraw", 16)] == ("late", 1) and got[(1, "enroll", 17)] == ("admitted", 1)


def test_a_merge_delivered_again_counts_once(spark, sf001):
    t = Tables(spark, sf001)

    def merges(deliveries):
        return lifecycle.events_of(t.user_actions, deliveries, t.app_users, t.app_issues, t.enrollments,
                                   "fixture-webhook-secret").where("kind = 'merged'").count()

    assert merges(t.deliveries.union(t.deliveries)) == merges(t.deliveries) == merges(t.deliveries.dropDuplicates(["delivery_id"])) > 0
