"""Labelled corpus from the public event archive.

An issue closure is labelled by the experience of whoever closed it: the
number of merged pull requests credited to that login.  Archive rows may be
repeated exactly, so every operator treats rows sharing ``event_id`` as one
event, and filters before deduplicating so the shuffle carries only the
survivors.  Payloads are parsed once with a narrow schema; a truncated or
invalid payload qualifies for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelab.functions import text as tx
from issuelab.functions.draw import draw_key
from issuelab.functions.json import is_valid, parse_json, with_scalars
from issuelab.functions.time import date_range_filter, whole_days_between
from issuelab.operators.asof import count_before
from issuelab.session import materialize

S = T.StringType()

# The payload fields the archive jobs read, all as text: numbers keep their JSON spelling.
PAYLOAD = T.StructType([
    T.StructField("action", S),
    T.StructField("sender", T.StructType([T.StructField("login", S)])),
    T.StructField("issue", T.StructType([
        T.StructField("id", S), T.StructField("number", S), T.StructField("title", S), T.StructField("body", S),
        T.StructField("comments", S), T.StructField("created_at", S), T.StructField("state", S),
        T.StructField("state_reason", S), T.StructField("user", T.StructType([T.StructField("login", S)])),
    ])),
    T.StructField("pull_request", T.StructType([
        T.StructField("number", S), T.StructField("title", S), T.StructField("merged", S),
        T.StructField("user", T.StructType([T.StructField("login", S)])),
    ])),
])

ISSUE_WINDOW = ("2018-01-01", "2020-12-31")
PR_WINDOW = ("2015-01-01", "2020-12-31")
SHARD_WINDOW = ("2010-01-01", "2019-12-31")


def one_per_event(df: DataFrame) -> DataFrame:
    """Rows sharing ``event_id`` are copies of one event: keep one."""
    return df.dropDuplicates(["event_id"])


def parsed(events: DataFrame, event_type: str | None = None) -> DataFrame:
    """Events of one type with the payload parsed into ``p`` and a ``valid`` flag.

    The parsed value comes out of a one-element array: the optimizer copies
    plain expressions into every filter and column that reads them, and each
    copy would parse the payload again.
    """
    df = events if event_type is None else events.where(F.col("type") == event_type)
    return (df.select("*", F.explode(F.array(parse_json("payload", PAYLOAD))).alias("p"))
            .withColumn("valid", is_valid(F.col("p"), F.col("payload"))))


def _is_closure() -> Column:
    return (F.col("valid") & (F.col("p.action") == "closed") & (F.col("p.issue.state_reason") == "completed")
            & F.col("p.issue.title").isNotNull() & F.col("p.issue.body").isNotNull())


def _closure_columns() -> dict[str, Column]:
    return {
        "event_id": F.col("event_id"),
        "github_issue_id": F.col("p.issue.id"),
        "title": F.col("p.issue.title"),
        "description": F.col("p.issue.body"),
        "issue_author": F.col("p.issue.user.login"),
        "resolver": F.col("p.sender.login"),
        "repo_full_name": F.col("repo.name"),
        "comment_count": F.col("p.issue.comments"),
        "issue_created_at": F.col("p.issue.created_at"),
        "closed_at": F.col("created_at"),
        "days_open": whole_days_between(F.col("p.issue.created_at"), F.col("created_at")),
    }


def closed_issues(events: DataFrame, start: str = ISSUE_WINDOW[0], end: str = ISSUE_WINDOW[1]) -> DataFrame:
    """Completed issue closures with title and body, in an inclusive UTC date range."""
    p = parsed(events.where(date_range_filter("created_at", start, end)), "IssuesEvent")
    return one_per_event(p.where(_is_closure()).select(*[c.alias(name) for name, c in _closure_columns().items()]))


def _is_merge() -> Column:
    return F.col("valid") & (F.col("p.action") == "closed") & (F.col("p.pull_request.merged") == "true")


def merged_prs(events: DataFrame, start: str = PR_WINDOW[0], end: str = PR_WINDOW[1]) -> DataFrame:
    """Merged pull-request closures: ``merged`` is JSON true or the text 'true'."""
    p = parsed(events.where(date_range_filter("created_at", start, end)), "PullRequestEvent")
    out = p.where(_is_merge()).select("event_id", F.col("actor.login").alias("contributor"),
                                      F.col("repo.name").alias("repo_full_name"), F.col("created_at").alias("merged_at"))
    return one_per_event(out)


def closures_and_merges(events: DataFrame, fields: list[str] | None = None, issue_window: tuple[str, str] = ISSUE_WINDOW,
                        pr_window: tuple[str, str] = PR_WINDOW) -> tuple[DataFrame, DataFrame]:
    """``closed_issues`` (all columns, or ``fields``) and the contributor and time of ``merged_prs``, from one scan.

    Jobs that relate the two read the archive once this way; the few rows that
    qualify are written and read from there.
    """
    closing = (F.col("type") == "IssuesEvent") & date_range_filter("created_at", *issue_window)
    merging = (F.col("type") == "PullRequestEvent") & date_range_filter("created_at", *pr_window)
    p = parsed(events.where(closing | merging))
    found = p.where(F.when(F.col("type") == "IssuesEvent", _is_closure()).otherwise(_is_merge()))
    columns = _closure_columns()
    fields = fields or list(columns)
    rows = materialize(one_per_event(found.select("type", *[columns[f].alias(f) for f in fields], F.col("actor.login").alias("_actor"),
                                                  F.col("created_at").alias("_at"))))
    return (rows.where("type = 'IssuesEvent'").select(*fields),
            rows.where("type = 'PullRequestEvent'").select("event_id", F.col("_actor").alias("contributor"),
                                                           F.col("_at").alias("merged_at")))


def contributor_experience(prs: DataFrame) -> DataFrame:
    """Merged-PR count and first and last merge per contributor (partial aggregation absorbs hot logins)."""
    return prs.groupBy("contributor").agg(F.count(F.lit(1)).alias("prior_merged_prs"),
                                          F.min("merged_at").alias("first_pr_at"),
                                          F.max("merged_at").alias("last_pr_at"))


def experience_label(count, beginner_max: int = 3, intermediate_max: int = 20):
    """0 to ``beginner_max`` beginner, up to ``intermediate_max`` intermediate, above advanced; NULL is 0."""
    c = F.coalesce(count if not isinstance(count, str) else F.col(count), F.lit(0))
    return (F.when(c <= beginner_max, F.lit("beginner"))
            .when(c <= intermediate_max, F.lit("intermediate")).otherwise(F.lit("advanced")))


def attach_experience(closed: DataFrame, experience: DataFrame) -> DataFrame:
    """Each closure with its resolver's merged-PR count (0 without a match) and label."""
    e = experience.select(F.col("contributor").alias("resolver"), "prior_merged_prs")
    out = closed.join(e, "resolver", "left")
    n = F.coalesce("prior_merged_prs", F.lit(0)).cast("long")
    return out.withColumn("resolver_prior_prs", n).withColumn("difficulty", experience_label(n)).drop("prior_merged_prs")


def experience_as_of(closed: DataFrame, prs: DataFrame, bucket: str = "hour") -> DataFrame:
    """Merges by the resolver strictly before each closure (an as-of count, balanced for hot logins)."""
    probes = closed.select("event_id", "resolver", "closed_at")
    events = prs.select(F.col("contributor").alias("resolver"), "merged_at")
    out = count_before(probes, events, "event_id", "resolver", "closed_at", "merged_at",
                       "prior_merged_prs_as_of", bucket)
    return out.select("event_id", "resolver", "closed_at", "prior_merged_prs_as_of",
                      experience_label(F.col("prior_merged_prs_as_of")).alias("difficulty"))


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform, the same for a seed whatever the partitioning.

    Rows are ordered by ``md5(seed:key)``.  A first pass counts the rows, a
    filter on the draw keeps a little more than the share needed, and only
    those few are sorted, so no task ever sorts the whole input.
    """
    total = df.count()
    if total <= n:
        return df
    d = df.withColumn("_draw", draw_key(key, seed))
    share = min(1.0, n / total * 1.2 + 1000.0 / total)
    while True:
        bound = format(min(int(share * 16 ** 8), 16 ** 8), "08x") if share < 1.0 else "g"
        kept = d.where(F.substring("_draw", 1, 8) < F.lit(bound))
        if share >= 1.0 or kept.count() >= n:
            break
        share *= 2
    return kept.orderBy("_draw", key).limit(n).drop("_draw")


def label_archive(events: DataFrame, limit: int | None = 60000, seed: int = 42,
                  shards: tuple[str, str] = SHARD_WINDOW, issue_window: tuple[str, str] = ISSUE_WINDOW,
                  pr_window: tuple[str, str] = PR_WINDOW) -> DataFrame:
    """Raw archive events to the labelled corpus of completed closures with text features."""
    shard = events.where((F.col("day") >= F.lit(shards[0]).cast("date")) & (F.col("day") <= F.lit(shards[1]).cast("date")))
    closed, prs = closures_and_merges(shard, None, issue_window, pr_window)
    closed = closed.where((F.length("title") > 10) & (F.length("description") > 20))
    if limit is not None:
        closed = sample_rows(closed, limit, "event_id", seed)
    return attach_experience(closed, contributor_experience(prs)).select(
        "github_issue_id", "title", "description", "repo_full_name", "resolver", "resolver_prior_prs",
        "difficulty",
        F.length("title").cast("int").alias("title_length"),
        F.length("description").cast("int").alias("description_length"),
        tx.split_code_blocks("description").alias("code_block_count"),
        F.expr("try_cast(comment_count AS BIGINT)").alias("comment_count"),
        "days_open", "issue_created_at", "closed_at")


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, in column order, from one aggregate."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, null_count)") \
        .withColumn("null_count", F.col("null_count").cast("long"))


def code_block_counts(events: DataFrame) -> DataFrame:
    """Fences per issue body with the closed-pairs and split-fence block counts."""
    p = parsed(events, "IssuesEvent")
    counted = one_per_event(p.select("event_id", tx.fence_count(F.when(F.col("valid"), F.col("p.issue.body"))).alias("fences")))
    return counted.select("event_id", "fences", F.floor(F.col("fences") / 2).cast("int").alias("closed_form"),
                          F.ceil(F.col("fences") / 2).cast("int").alias("split_form"))


def days_open(events: DataFrame) -> DataFrame:
    """Whole days from each closed issue's creation text to the closing event."""
    p = parsed(events, "IssuesEvent")
    p = p.where(F.col("valid") & (F.col("p.action") == "closed"))
    return one_per_event(p.select(
        "event_id", F.col("p.issue.created_at").alias("issue_created_at"), F.col("created_at").alias("closed_at"),
        whole_days_between(F.col("p.issue.created_at"), F.col("created_at")).alias("days_open")))


JSON_PATHS = [("action", "$.action"), ("issue_id", "$.issue.id"), ("issue_title", "$.issue.title"),
              ("issue_comments", "$.issue.comments"), ("state_reason", "$.issue.state_reason"),
              ("sender_login", "$.sender.login"), ("pr_merged", "$.pull_request.merged")]


def json_scalars(events: DataFrame, paths: list[tuple[str, str]] = JSON_PATHS) -> DataFrame:
    """Scalar payload fields as text, numbers as spelled; NULL for absent, JSON null, objects, arrays and invalid JSON."""
    return with_scalars(events, "event_id", "payload", paths)
