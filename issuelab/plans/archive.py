"""Archive jobs: closures, merged PRs, experience, labelling and corpus preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelab.operators import archive as ar
from issuelab.operators import corpus as cp
from issuelab.operators import insights
from issuelab.plans.common import Tables


def _events(spark: SparkSession, location: str) -> DataFrame:
    return Tables(spark, location).archive_events


def closed_issues(spark: SparkSession, location: str) -> DataFrame:
    """Completed issue closures of 2018-2020 with resolver, times and age."""
    return ar.closed_issues(_events(spark, location))


def merged_prs(spark: SparkSession, location: str) -> DataFrame:
    """Merged pull-request closures of 2015-2020."""
    return ar.merged_prs(_events(spark, location))


def contributor_experience(spark: SparkSession, location: str) -> DataFrame:
    """Merged-PR count and first and last merge per contributor."""
    return ar.contributor_experience(ar.merged_prs(_events(spark, location)))


def experience_label(spark: SparkSession, location: str) -> DataFrame:
    """Each contributor's merged-PR count mapped to a difficulty."""
    exp = ar.contributor_experience(ar.merged_prs(_events(spark, location)))
    return exp.select("contributor", "prior_merged_prs", ar.experience_label(F.col("prior_merged_prs")).alias("difficulty"))


def attach_experience(spark: SparkSession, location: str) -> DataFrame:
    """Every completed closure with its resolver's merged-PR count and label."""
    closed, prs = ar.closures_and_merges(_events(spark, location), ["event_id", "resolver"])
    return ar.attach_experience(closed, ar.contributor_experience(prs)).select("event_id", "resolver", "resolver_prior_prs", "difficulty")


def experience_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Merges by the resolver strictly before each closure."""
    return ar.experience_as_of(*ar.closures_and_merges(_events(spark, location), ["event_id", "resolver", "closed_at"]))


def sample_rows(spark: SparkSession, location: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A reproducible uniform preview sample of distinct archive events."""
    ev = ar.one_per_event(_events(spark, location).select("event_id", "type", "created_at"))
    return ar.sample_rows(ev, n, "event_id", seed)


def json_scalar(spark: SparkSession, location: str) -> DataFrame:
    """Scalar payload fields of every archive row as text."""
    return ar.json_scalars(_events(spark, location))


def days_open(spark: SparkSession, location: str) -> DataFrame:
    """Whole days from creation to closing for closed-issue events."""
    return ar.days_open(_events(spark, location))


def code_block_count(spark: SparkSession, location: str) -> DataFrame:
    """Fence counts of issue bodies in both block-count forms."""
    return ar.code_block_counts(_events(spark, location))


def label_archive(spark: SparkSession, location: str, limit: int | None = 60000) -> DataFrame:
    """The labelled archive corpus, sampled beyond ``limit`` rows."""
    return ar.label_archive(_events(spark, location), limit)


def null_profile(spark: SparkSession, location: str) -> DataFrame:
    """NULL counts per column of the unsampled labelled corpus."""
    return ar.null_profile(ar.label_archive(_events(spark, location), None))


def handle_missing(spark: SparkSession, location: str) -> DataFrame:
    """The labelled corpus without untitled or unlabelled rows, gaps filled."""
    out = cp.handle_missing(ar.label_archive(_events(spark, location), None))
    return out.select("github_issue_id", "closed_at", "title", "description", "difficulty", "comment_count",
                      "days_open", "resolver_prior_prs")


def prepare_training_data(spark: SparkSession, location: str) -> DataFrame:
    """The processed training corpus: cleaned, gated, cut, featurized, one row per issue."""
    return cp.prepare_training_data(ar.label_archive(_events(spark, location), None))


def dataset_stats(spark: SparkSession, location: str) -> DataFrame:
    """One-row profile of the processed training corpus."""
    return cp.dataset_stats(prepare_training_data(spark, location))


def _all_merges(spark: SparkSession, location: str) -> DataFrame:
    return ar.merged_prs(Tables(spark, location).archive_events, "0001-01-01", "9999-12-30")


def contributor_milestones(spark: SparkSession, location: str) -> DataFrame:
    """When each contributor grew to intermediate and to advanced."""
    return insights.contributor_milestones(_all_merges(spark, location))


def contributor_retention(spark: SparkSession, location: str) -> DataFrame:
    """How many newcomers of each month merge again in later months."""
    return insights.contributor_retention(_all_merges(spark, location))
