"""Per-user enrollment state machine over interleaved enroll, check, withdraw and merge events.

Whether a request is admitted depends on what earlier events did, so the
events of one user are folded in time order over a small state: the active
enrollments and the completed count.  The fold runs in Structured
Streaming's ``applyInPandasWithState`` keyed by user.

* Stored enrollments come first, as events of their own: one for each active
  enrollment and one with the number of completed ones.
* An enrollment expires ('stale') once it is more than ``days`` old at the
  user's next event.  A clock event at the end of the data expires those of
  users who did nothing more.
* An event older than what an earlier batch already applied to its user can
  no longer change anything; it is reported with the outcome 'late'.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from issuelab.operators import webhooks as wh

#: Order of events at the same time; stored facts precede everything.
KINDS = ["completed_before", "active_before", "merged", "check", "withdraw", "enroll", "clock"]

EVENT = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("action_id", T.LongType()), T.StructField("enrollment_id", T.LongType()),
    T.StructField("issue_state", T.StringType()), T.StructField("owner", T.LongType()),
])

TRANSITION = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("action_id", T.LongType()),
    T.StructField("enrollment_id", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("completed_total", T.LongType()),
])

STATE = T.StructType([
    T.StructField("active", T.ArrayType(T.LongType())), T.StructField("since", T.ArrayType(T.TimestampType())),
    T.StructField("completed", T.LongType()), T.StructField("seen", T.TimestampType()),
])


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def _request(event, user: int, active: dict) -> str:
    """The outcome of one event for a user with the given active enrollments."""
    enrollment = _whole(event.enrollment_id)
    if event.kind == "enroll":
        if active:
            return "already_active"
        if pd.isna(event.issue_state):
            return "issue_missing"
        return "admitted" if event.issue_state == "open" else "issue_not_open"
    if event.kind == "merged":
        return "completed" if active else "ignored"
    if event.kind == "withdraw":
        return "dropped" if enrollment in active else "ignored"
    if enrollment in active:
        return "completed"
    owner = _whole(event.owner)
    return "not_found" if owner is None else "not_enrolled" if owner == user else "not_owner"


def _fold(days: int):
    limit = pd.Timedelta(days=days)

    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = int(key[0])
        ids, since, completed, seen = state.get if state.exists else ([], [], 0, None)
        active = {a: pd.Timestamp(s) for a, s in zip(ids, since, strict=True)}
        rows = pd.concat(list(chunks), ignore_index=True)
        rows["_order"] = rows["kind"].map(KINDS.index)
        rows["_stored"] = rows["_order"] >= 2
        out, latest = [], seen
        for event in rows.sort_values(["_stored", "ts", "_order", "seq"], kind="stable").itertuples(index=False):
            ts, enrollment, action = pd.Timestamp(event.ts), _whole(event.enrollment_id), _whole(event.action_id)
            if event.kind == "completed_before":
                completed += int(event.seq)
                continue
            if event.kind == "active_before":
                active[enrollment] = ts
                continue
            if seen is not None and ts < seen:
                if event.kind != "clock":
                    out.append((user, ts, event.kind, action, enrollment, "late", completed))
                continue
            latest = ts
            for old in [a for a, s in active.items() if s + limit < ts]:
                out.append((user, active.pop(old) + limit, "expiry", None, old, "stale", completed))
            if event.kind == "clock":
                continue
            outcome = _request(event, user, active)
            if outcome == "admitted":
                enrollment = action
                active[action] = ts
            elif outcome in ("completed", "dropped"):
                if event.kind == "merged":
                    enrollment = min(active, key=lambda a: (not pd.isna(active[a]), active[a], a))
                active.pop(enrollment)
                completed += outcome == "completed"
            out.append((user, ts, event.kind, action, enrollment, outcome, completed))
        times = [None if pd.isna(s) else s.to_pydatetime() for s in active.values()]
        state.update((list(active), times, completed, None if latest is None else pd.Timestamp(latest).to_pydatetime()))
        if out:
            yield pd.DataFrame(out, columns=TRANSITION.fieldNames())

    return step


def events_of(actions: DataFrame, deliveries: DataFrame, users: DataFrame, issues: DataFrame,
              enrollments: DataFrame, secret: str) -> DataFrame:
    """All events of the state machine: stored enrollments, requests, merged pull requests of known users and the clock.

    Actions and deliveries that arrive again count once.
    """
    def event(rows: DataFrame, kind, **columns) -> DataFrame:
        given = {"kind": kind} | columns
        return rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EVENT.fields])

    requests = (actions.where(F.col("kind").isin("enroll", "check", "withdraw") & F.col("user_id").isNotNull())
                .dropDuplicates(["action_id"]))
    states = issues.select(F.col("id").alias("issue_id"), F.col("state").alias("issue_state")).dropDuplicates(["issue_id"])
    owners = enrollments.select(F.col("id").alias("enrollment_id"), F.col("user_id").alias("owner")).dropDuplicates(["enrollment_id"])
    requests = requests.join(states, "issue_id", "left").join(owners, "enrollment_id", "left")
    merged = wh.merged_pr_events(wh.applied_deliveries(deliveries, secret)).join(wh.user_by_login(users), "author")
    owned = enrollments.where(F.col("user_id").isNotNull())
    active = owned.where(F.col("status") == "enrolled")
    done = owned.where(F.col("status") == "completed").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    end = actions.agg(F.max("ts").alias("end")).unionByName(deliveries.agg(F.max("received_at").alias("end"))).agg(F.max("end")).first()[0]

    user, ts = F.col("user_id"), F.col("ts")
    facts = event(done, F.lit("completed_before"), user_id=user, seq=F.col("n")).unionByName(
        event(active, F.lit("active_before"), user_id=user, ts=F.col("enrolled_at"), enrollment_id=F.col("id")))
    asked = event(requests, F.col("kind"), user_id=user, ts=ts, seq=F.col("seq"), action_id=F.col("action_id"),
                  enrollment_id=F.col("enrollment_id"), issue_state=F.col("issue_state"), owner=F.col("owner"))
    merges = event(merged, F.lit("merged"), user_id=user, ts=F.col("received_at"), seq=F.lit(0))
    everyone = active.select("user_id").union(requests.where("kind = 'enroll'").select("user_id")).distinct()
    clock = event(everyone, F.lit("clock"), user_id=user, ts=F.lit(end))
    return facts.unionByName(asked).unionByName(merges).unionByName(clock)


def enrollment_lifecycle(spark: SparkSession, events_source: str, state_dir: str, days: int = 14) -> DataFrame:
    """Run the state machine over landed event files (Parquet with the ``EVENT`` schema) and return transitions."""
    stream = spark.readStream.schema(EVENT).parquet(events_source)
    out = stream.groupBy("user_id").applyInPandasWithState(_fold(days), TRANSITION, STATE, "append", GroupStateTimeout.NoTimeout)
    sink = os.path.join(state_dir, "transitions")
    query = (out.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(TRANSITION).parquet(sink)
