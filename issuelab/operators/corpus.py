"""Tagged-corpus building, cleaning and profiling.

Landed API pages become corpus rows labelled by maintainer tags or by
repository; the corpus is filtered to usable human issues with a valid
label and one row per URL, and profiled.  "Keep the first row per key" is an
aggregate of ``min(struct(order..., row...))``: it combines map-side, so a
key repeated across a third of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelab.functions import text as tx
from issuelab.functions.time import date_range_filter
from issuelab.functions.draw import draw_key
from issuelab.operators.ranking import first_n_per_group, rank_within
from issuelab.schemas import LEVELS

# Title phrases of bots and digests (lower-case substrings).
BOT_TITLES = ["dependency dashboard", "renovate", "dependabot", "happy new year", "[bounty]", "tutorial page",
              "qa orange", "qa green", "public thread", "issues digest", "release:", "studio plans,",
              "dependency review", "auto comment"]
# Title phrases of uptime monitors (lower-case substrings).
UPTIME_TITLES = ["is down", "has degraded", "is up", "http code: 0", "response time: 0 ms", "was down", "was up"]
# Body phrases of bots (lower-case substrings).
BOT_BODIES = ["this issue lists renovate", "renovate updates and detected dependencies", "affected server: qa",
              "no prs in v", "required reviews", "public thread", "message 6c366"]

# Maintainer tags per difficulty, in priority order (the earliest group wins).
TAG_GROUPS = [
    ("beginner", ["good first issue", "good-first-issue", "beginner", "easy", "first timers only",
                  "first-timers-only", "low-hanging-fruit", "newbie", "trivial"]),
    ("intermediate", ["help wanted", "help-wanted", "moderate", "intermediate", "difficulty: medium",
                      "status: help wanted", "community help wanted"]),
    ("advanced", ["hard", "difficulty: hard", "difficulty: high", "advanced", "complex", "expert"]),
]
# Tags that mark an issue as meant for newcomers.
NEWCOMER_TAGS = ["good first issue", "good-first-issue", "help wanted", "help-wanted"]
TAG_WINDOW = ("2022-01-01", "2024-12-31")

# Length gates: (title measure, title minimum, body measure, body minimum, strict '>' comparison).
LENGTH_PRESETS = {
    "archive": ("raw", 10, "raw", 20, True),
    "processed": ("clean", 10, "clean", 20, False),
    "collection": ("strip", 1, "strip", 100, False),
    "clean": ("strip", 10, "strip", 150, False),
}
SIZE_TARGET = 50000


def keep_first(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The first row per key in ``order`` (NULL keys form one group), via a combinable aggregate."""
    rest = [c for c in df.columns if c not in key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*key).agg(first).select(*key, "_first.*").select(*df.columns)


def _measure(kind: str, c: str) -> Column:
    if kind == "raw":
        return F.length(tx.col_or_empty(c))
    if kind == "clean":
        return F.length(tx.clean_text(c))
    return F.length(tx.strip(tx.col_or_empty(c)))


def length_gate(preset: str, title: str = "title", body: str = "body") -> Column:
    tk, tmin, bk, bmin, strict = LENGTH_PRESETS[preset]
    t, b = _measure(tk, title), _measure(bk, body)
    return (t > tmin) & (b > bmin) if strict else (t >= tmin) & (b >= bmin)


def min_length(df: DataFrame, preset: str = "clean", title: str = "title", body: str = "body") -> DataFrame:
    """Rows passing one of the four title/body length gates."""
    return df.where(length_gate(preset, title, body))


def label_is_valid(c: str = "difficulty_label", ignore_case: bool = True) -> Column:
    x = F.lower(F.col(c)) if ignore_case else F.col(c)
    return F.coalesce(x.isin(*LEVELS), F.lit(False))


def valid_label(df: DataFrame, ignore_case: bool = True, c: str = "difficulty_label") -> DataFrame:
    """Rows whose label (lower-cased when ``ignore_case``, never trimmed) is a known level."""
    return df.where(label_is_valid(c, ignore_case))


def _lower(c: str) -> Column:
    return F.lower(tx.col_or_empty(c))


def bot_title(c: str = "title") -> Column:
    return tx.contains_any(_lower(c), BOT_TITLES)


def uptime_title(c: str = "title") -> Column:
    return tx.contains_any(_lower(c), UPTIME_TITLES)


def bot_body(c: str = "body") -> Column:
    return tx.contains_any(_lower(c), BOT_BODIES)


def drop_bot_noise(df: DataFrame, title: str = "title", body: str = "body") -> DataFrame:
    """Drop rows whose title or body carries a bot, digest or uptime phrase (plain substrings)."""
    return df.where(~(bot_title(title) | uptime_title(title) | bot_body(body)))


def mostly_ascii(c: str = "title", max_ratio: float = 0.3) -> Column:
    return tx.non_ascii_ratio(c) <= F.lit(max_ratio)


def drop_non_ascii_titles(df: DataFrame, max_ratio: float = 0.3, title: str = "title") -> DataFrame:
    """Drop rows whose unstripped title has more than ``max_ratio`` code points above 127."""
    return df.where(mostly_ascii(title, max_ratio))


def dedup_keep_first(df: DataFrame, key: str = "url", order: str = "line_no") -> DataFrame:
    """The row with the smallest ``order`` per key (exact text; NULL keys form one group)."""
    return keep_first(df, [key], [order])


def _stage_flags(df: DataFrame) -> list[tuple[str, Column]]:
    t, b = tx.strip(tx.col_or_empty("title")), tx.strip(tx.col_or_empty("body"))
    return [
        ("non_empty", (F.length(t) > 0) & (F.length(b) > 0)),
        ("min_length", length_gate("clean")),
        ("valid_label", label_is_valid("difficulty_label", True)),
        ("bot_title", ~bot_title()),
        ("uptime_title", ~uptime_title()),
        ("bot_body", ~bot_body()),
        ("non_ascii", mostly_ascii("title")),
    ]


def _survivors(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for _, flag in _stage_flags(df):
        cond = cond & flag
    return df.where(cond)


def clean_corpus(corpus: DataFrame) -> DataFrame:
    """Usable, human, mostly-ASCII rows with a valid label, one per URL (smallest line_no)."""
    return dedup_keep_first(_survivors(corpus), "url", "line_no")


def funnel_report(corpus: DataFrame, target: int = SIZE_TARGET) -> DataFrame:
    """Rows left after each cleaning stage, computed in one scan plus one distinct count."""
    flags = _stage_flags(corpus)
    cum, cols = F.lit(True), []
    for i, (name, flag) in enumerate(flags):
        cum = cum & flag
        cols.append(F.count_if(cum).alias(f"s{i}"))
    url = F.col("url")
    dedup = F.count_distinct(F.when(cum, url)) + F.coalesce(F.max(F.when(cum & url.isNull(), 1)), F.lit(0))
    both = corpus.agg(F.count(F.lit(1)).alias("input"), *cols, dedup.alias("dedup"))
    names = ["input"] + [n for n, _ in flags] + ["dedup_url"]
    values = ["input"] + [f"s{i}" for i in range(len(flags))] + ["dedup"]
    stack = ", ".join(f"{i + 1}, '{n}', CAST({v} AS BIGINT)" for i, (n, v) in enumerate(zip(names, values)))
    rows = both.selectExpr(f"stack({len(names)}, {stack}) AS (stage_no, stage, rows_left)")
    w = Window.orderBy("stage_no")
    return (rows.withColumn("removed", F.coalesce(F.lag("rows_left").over(w) - F.col("rows_left"), F.lit(0)))
            .withColumn("meets_target", F.col("rows_left") >= target)
            .select(F.col("stage_no").cast("int"), "stage", "rows_left", F.col("removed").cast("long"), "meets_target"))


def rounded(x: Column, digits: int) -> Column:
    """Round half to even on the scaled value (``rint``), as NumPy rounds."""
    scale = 10.0 ** digits
    return F.rint(x * scale) / scale


def label_distribution(df: DataFrame, c: str = "difficulty_label") -> DataFrame:
    """Count and share of each lower-cased label (NULL as 'missing'), largest first."""
    label = F.coalesce(F.lower(F.col(c)), F.lit("missing"))
    counts = df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("count"))
    w_all = Window.partitionBy(F.lit(1))
    w_rank = Window.orderBy(F.col("count").desc(), "label")
    return (counts.withColumn("percentage", rounded(100.0 * F.col("count") / F.sum("count").over(w_all), 1))
            .withColumn("rank", F.row_number().over(w_rank)))


def shuffle_rows(df: DataFrame, key: str = "line_no", seed: int = 42) -> DataFrame:
    """A seeded permutation: position 0..n-1 by ``md5(seed:key)``, balanced across tasks."""
    d = df.withColumn("_draw", draw_key(key, seed))
    return rank_within(d, [], ["_draw", key], "position").withColumn("position", F.col("position") - 1).drop("_draw")


# ---------------------------------------------------------------------------
# Landed API pages
# ---------------------------------------------------------------------------

def tag_names(api: DataFrame) -> DataFrame:
    """Joined tag names with membership flags for the difficulty tags."""
    names = F.transform("labels", lambda l: l["name"])
    gfi = F.coalesce(F.exists("labels", lambda l: l["name"] == "good first issue"), F.lit(False))
    newcomer = F.coalesce(F.exists("labels", lambda l: F.lower(l["name"]).isin(*NEWCOMER_TAGS)), F.lit(False))
    return api.select("fetch_id", F.coalesce(F.array_join(names, ","), F.lit("")).alias("labels_text"),
                      gfi.alias("has_good_first_issue"), newcomer.alias("has_newcomer_tag"))


def repo_from_url(api: DataFrame) -> DataFrame:
    """owner/name of each item's repository from its API repository URL."""
    full = tx.repo_from_url("repository_url")
    owner, name = tx.split_owner(full)
    return api.select("fetch_id", full.alias("repo_full"), owner.alias("repo_owner"), name.alias("repo_name"))


def flatten_issue(api: DataFrame) -> DataFrame:
    """Corpus-shaped rows: stripped text, joined tags, repository and URL."""
    repo = F.when(F.col("page_kind") == "repo", F.col("query")).otherwise(tx.repo_from_url("repository_url"))
    return api.select("fetch_id",
                      tx.strip(tx.col_or_empty("title")).alias("title"),
                      tx.strip(tx.col_or_empty("body")).alias("body"),
                      F.coalesce(F.array_join(F.transform("labels", lambda l: l["name"]), ","), F.lit("")).alias("labels"),
                      repo.alias("repo_name"), F.col("number").alias("issue_number"),
                      tx.col_or_empty("html_url").alias("url"))


def _tag_priority() -> Column:
    entries = []
    for prio, (_, tags) in enumerate(TAG_GROUPS):
        for tag in tags:
            entries += [F.lit(tag), F.lit(prio)]
    lookup = F.create_map(*entries)
    return F.array_min(F.transform("labels", lambda l: F.element_at(lookup, F.lower(l["name"]))))


def _searched_issues(api: DataFrame, window: tuple[str, str]) -> DataFrame:
    return api.where((F.col("page_kind") == "search") & F.col("pull_request").isNull()
                     & F.coalesce(F.col("html_url") != "", F.lit(False))
                     & date_range_filter("created_at", *window))


def label_by_tags(api: DataFrame, window: tuple[str, str] = TAG_WINDOW) -> DataFrame:
    """One row per URL of search items: the highest-priority difficulty any of its tags gives."""
    rows = _searched_issues(api, window).withColumn("prio", _tag_priority())
    per_url = rows.groupBy(F.col("html_url").alias("url")).agg(
        F.min("prio").alias("prio"),
        F.min(F.struct("fetched_at", "page", "position", "fetch_id")).alias("first"))
    names = F.array(*[F.lit(d) for d, _ in TAG_GROUPS])
    return (per_url.where(F.col("prio").isNotNull())
            .select("url", F.col("first.fetch_id").alias("fetch_id"),
                    F.element_at(names, F.col("prio") + 1).alias("difficulty")))


def label_by_repo(api: DataFrame, repos: list[str] | DataFrame | None = None) -> DataFrame:
    """Items of listed repositories labelled advanced unless a newcomer tag marks them.

    ``repos`` is a list of full names or a one-column frame of them; by
    default every repository that has landed repository pages.
    """
    rows = api.where((F.col("page_kind") == "repo") & F.col("pull_request").isNull()
                     & F.coalesce(F.col("html_url") != "", F.lit(False)))
    newcomer = F.coalesce(F.exists("labels", lambda l: F.lower(l["name"]).isin(*NEWCOMER_TAGS)), F.lit(False))
    rows = rows.where(~newcomer)
    if isinstance(repos, list):
        rows = rows.where(F.col("query").isin(*repos))
    elif isinstance(repos, DataFrame):
        rows = rows.join(repos.select(F.col(repos.columns[0]).alias("query")).distinct(), "query", "left_semi")
    return rows.select("fetch_id", F.col("html_url").alias("url"), F.col("query").alias("repo_name"),
                       F.lit("advanced").alias("difficulty"))


def cap_per_group(api: DataFrame, n_search: int = 1000, n_repo: int = 800) -> DataFrame:
    """The newest ``n_search`` items per (tag, window) and the first ``n_repo`` per repository."""
    s = first_n_per_group(api.where(F.col("page_kind") == "search"), ["query", "date_window"],
                          [F.col("created_at").desc(), F.col("fetch_id")], n_search)
    r = first_n_per_group(api.where(F.col("page_kind") == "repo"), ["query"],
                          ["page", "position", "fetch_id"], n_repo)
    return s.unionByName(r).withColumn("rank", F.col("rank").cast("int"))


def unseen_urls(api: DataFrame, corpus: DataFrame) -> DataFrame:
    """Items whose URL (as given) is not among the corpus URLs (stripped, non-empty)."""
    seen = corpus.select(tx.strip(F.col("url")).alias("url")).where(F.col("url") != "").distinct()
    items = api.where(F.coalesce(F.col("html_url") != "", F.lit(False))).select("fetch_id", F.col("html_url").alias("url"))
    return items.join(seen, "url", "left_anti").select("fetch_id", "url")


CORPUS_FIELDS = ["title", "body", "labels", "repo_name", "issue_number", "difficulty_label", "url"]


def append_corpus(corpus: DataFrame, api: DataFrame) -> DataFrame:
    """Bag union: the corpus, then tag-labelled rows, then repository-labelled rows."""
    flat = flatten_issue(api)
    tags = label_by_tags(api).select("fetch_id", F.col("difficulty").alias("difficulty_label"))
    repo = label_by_repo(api).select("fetch_id", F.col("difficulty").alias("difficulty_label"))
    old = corpus.select(F.lit(0).alias("priority"), F.col("line_no").alias("seq"), *CORPUS_FIELDS)
    t = flat.join(tags, "fetch_id").select(F.lit(1).alias("priority"), F.col("fetch_id").alias("seq"), *CORPUS_FIELDS)
    r = flat.join(repo, "fetch_id").select(F.lit(2).alias("priority"), F.col("fetch_id").alias("seq"), *CORPUS_FIELDS)
    return old.unionByName(t).unionByName(r)


def collect_corpus(api: DataFrame, corpus: DataFrame, n_search: int = 1000, n_repo: int = 800) -> DataFrame:
    """Grow the corpus from landed pages: cap, label, gate, shape, drop seen URLs, keep one row per URL.

    All items of a URL share the label that its tags give, so one that is too
    short does not keep out another.
    """
    kept = cap_per_group(api, n_search, n_repo).select("fetch_id")
    capped = api.join(kept, "fetch_id", "left_semi").where(F.col("pull_request").isNull())
    tagged = label_by_tags(capped).select(F.col("url").alias("html_url"), F.col("difficulty").alias("difficulty_label"))
    tags = _searched_issues(capped, TAG_WINDOW).join(tagged, "html_url").select(
        "fetch_id", "difficulty_label", F.lit("tags").alias("source"), F.lit(1).alias("priority"))
    repo = label_by_repo(capped).select("fetch_id", F.col("difficulty").alias("difficulty_label"),
                                        F.lit("repo").alias("source"), F.lit(2).alias("priority"))
    gated = capped.where(length_gate("collection"))
    order = gated.select("fetch_id", "fetched_at", "page", "position")
    new = (flatten_issue(gated).join(order, "fetch_id")
           .join(tags.unionByName(repo), "fetch_id"))
    seen = corpus.select(tx.strip(F.col("url")).alias("_seen")).where(F.col("_seen") != "").distinct()
    new = (new.withColumn("_key", tx.strip(F.col("url"))).where(F.col("_key") != "")
           .join(seen, F.col("_key") == F.col("_seen"), "left_anti").drop("_key"))
    old = corpus.select(*CORPUS_FIELDS, F.lit("existing").alias("source"), F.lit(0).alias("priority"),
                        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("int").alias("page"),
                        F.lit(None).cast("int").alias("position"), F.col("line_no").alias("seq"))
    new = new.select(*CORPUS_FIELDS, "source", "priority", "fetched_at", "page", "position",
                     F.col("fetch_id").alias("seq"))
    both = old.unionByName(new)
    return keep_first(both, ["url"], ["priority", "fetched_at", "page", "position", "seq"]).select(
        *CORPUS_FIELDS, "source")


# ---------------------------------------------------------------------------
# Archive-corpus preparation
# ---------------------------------------------------------------------------

def handle_missing(corpus: DataFrame) -> DataFrame:
    """Drop rows without title or label; empty text and zero counts for the missing rest."""
    out = corpus.where(F.col("title").isNotNull() & F.col("difficulty").isNotNull())
    return (out.withColumn("description", F.coalesce("description", F.lit("")))
            .withColumn("comment_count", F.coalesce("comment_count", F.lit(0)).cast("long"))
            .withColumn("days_open", F.coalesce("days_open", F.lit(0)).cast("long"))
            .withColumn("resolver_prior_prs", F.coalesce("resolver_prior_prs", F.lit(0)).cast("long")))


PROCESSED_COLUMNS = ["github_issue_id", "title", "description", "repo_full_name", "resolver", "resolver_prior_prs",
                     "difficulty", "title_length", "description_length", "code_block_count", "comment_count",
                     "days_open", "issue_created_at", "closed_at", "title_char_count", "description_char_count",
                     "linked_issue_count"]


def prepare_training_data(corpus: DataFrame, max_len: int = 10000) -> DataFrame:
    """Clean, gate, cut, featurize and deduplicate the labelled archive corpus."""
    out = handle_missing(corpus)
    out = out.withColumn("title", tx.clean_text("title")).withColumn("description", tx.clean_text("description"))
    out = out.where((F.length("title") >= 10) & (F.length("description") >= 20))
    out = out.withColumn("description", F.substring("description", 1, max_len))
    out = out.where(label_is_valid("difficulty", ignore_case=False))
    out = (out.withColumn("title_char_count", F.length("title").cast("int"))
           .withColumn("description_char_count", F.length("description").cast("int"))
           .withColumn("code_block_count", tx.closed_code_blocks("description"))
           .withColumn("linked_issue_count", tx.linked_issue_count("description")))
    out = out.select(*PROCESSED_COLUMNS)
    return keep_first(out, ["github_issue_id"], ["closed_at", "title", "description"])


def dataset_stats(df: DataFrame) -> DataFrame:
    """One-row profile: size, label counts and shares, rounded means, column list."""
    per_label = df.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("title_char_count").alias("st"), F.count("title_char_count").alias("nt"),
        F.sum("description_char_count").alias("sd"), F.count("description_char_count").alias("nd"),
        F.sum("days_open").alias("so"), F.count("days_open").alias("no"),
        F.sum("comment_count").alias("sc"), F.count("comment_count").alias("nc"),
        F.sum("code_block_count").alias("sb"), F.count("code_block_count").alias("nb"))
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")

    def mean(s, n, d):
        return rounded(F.sum(s) / F.sum(n), d)

    entries = F.collect_list(F.when(F.col("difficulty").isNotNull(), F.struct("difficulty", "n")))
    out = per_label.agg(
        total.alias("total_rows"),
        F.map_from_entries(entries).alias("difficulty_distribution"),
        mean("st", "nt", 1).alias("avg_title_length"), mean("sd", "nd", 1).alias("avg_description_length"),
        mean("sb", "nb", 2).alias("avg_code_blocks"), mean("so", "no", 1).alias("avg_days_open"),
        mean("sc", "nc", 1).alias("avg_comment_count"))
    pct = F.transform_values("difficulty_distribution", lambda k, v: rounded(100.0 * v / F.col("total_rows"), 1))
    cols = F.array(*[F.lit(c) for c in df.columns])
    return out.select("total_rows",
                      F.col("difficulty_distribution").cast("map<string,bigint>").alias("difficulty_distribution"),
                      pct.alias("difficulty_percentages"), "avg_title_length", "avg_description_length",
                      "avg_code_blocks", "avg_days_open", "avg_comment_count", cols.alias("columns"))
