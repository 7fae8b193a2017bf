"""Tagged-corpus jobs over the stored corpus and landed API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelab.functions import text as tx
from issuelab.operators import corpus as cp
from issuelab.operators import insights
from issuelab.plans.common import Tables


def _corpus(spark, location) -> DataFrame:
    return Tables(spark, location).tagged_corpus


def _api(spark, location) -> DataFrame:
    return Tables(spark, location).api_issues


def clean_text(spark: SparkSession, location: str) -> DataFrame:
    """Newline- and white-space-normalized titles and bodies."""
    return _corpus(spark, location).select("line_no", tx.clean_text("title").alias("clean_title"),
                                           tx.clean_text("body").alias("clean_body"))


def length_features(spark: SparkSession, location: str, max_len: int = 10000) -> DataFrame:
    """Raw and cleaned lengths, with the cleaned body cut to ``max_len``."""
    c = _corpus(spark, location)
    return c.select("line_no", tx.code_point_length("title").alias("title_length"),
                    tx.code_point_length("body").alias("description_length"),
                    F.length(tx.clean_text("title")).cast("int").alias("title_char_count"),
                    F.length(F.substring(tx.clean_text("body"), 1, max_len)).cast("int").alias("description_char_count"))


def linked_issue_count(spark: SparkSession, location: str) -> DataFrame:
    """Issue references such as #123 per body."""
    return _corpus(spark, location).select("line_no", tx.linked_issue_count("body").alias("linked_issue_count"))


def normalize_for_model(spark: SparkSession, location: str) -> DataFrame:
    """Titles and bodies as the classifier sees them."""
    return _corpus(spark, location).select("line_no", tx.normalize_for_model("title").alias("norm_title"),
                                           tx.normalize_for_model("body").alias("norm_body"))


def model_text(spark: SparkSession, location: str) -> DataFrame:
    """Classifier input text and whether training keeps it."""
    text = tx.model_text("title", "body")
    return _corpus(spark, location).select("line_no", text.alias("text"), (F.length(text) > 10).alias("keep"))


def min_length(spark: SparkSession, location: str, preset: str = "clean") -> DataFrame:
    """Rows passing one length gate."""
    return cp.min_length(_corpus(spark, location), preset).select("line_no", "title", "body", "url")


def valid_label(spark: SparkSession, location: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose label is a known level."""
    return cp.valid_label(_corpus(spark, location), ignore_case).select("line_no", "difficulty_label")


def drop_bot_noise(spark: SparkSession, location: str) -> DataFrame:
    """Rows without bot, digest or uptime phrases."""
    return cp.drop_bot_noise(_corpus(spark, location)).select("line_no", "title", "body")


def drop_non_ascii_titles(spark: SparkSession, location: str, max_ratio: float = 0.3) -> DataFrame:
    """Rows whose title is mostly ASCII."""
    return cp.drop_non_ascii_titles(_corpus(spark, location), max_ratio).select("line_no", "title")


def dedup_keep_first(spark: SparkSession, location: str) -> DataFrame:
    """The first row per URL."""
    return cp.dedup_keep_first(_corpus(spark, location)).select("line_no", "url", "difficulty_label")


def clean_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Usable, human, mostly-ASCII rows with a valid label, one per URL."""
    return cp.clean_corpus(_corpus(spark, location))


def funnel_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    return cp.funnel_report(_corpus(spark, location))


def label_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count and share of each raw label."""
    return cp.label_distribution(_corpus(spark, location))


def shuffle_rows(spark: SparkSession, location: str, seed: int = 42) -> DataFrame:
    """A seeded permutation of the corpus rows."""
    return cp.shuffle_rows(_corpus(spark, location).select("line_no"), "line_no", seed)


def tag_names(spark: SparkSession, location: str) -> DataFrame:
    """Joined tag names and tag flags per landed item."""
    return cp.tag_names(_api(spark, location))


def repo_from_url(spark: SparkSession, location: str) -> DataFrame:
    """Repository owner/name per landed item."""
    return cp.repo_from_url(_api(spark, location))


def flatten_issue(spark: SparkSession, location: str) -> DataFrame:
    """Landed items shaped as corpus rows."""
    return cp.flatten_issue(_api(spark, location))


def label_by_tags(spark: SparkSession, location: str) -> DataFrame:
    """Search items labelled by their maintainer tags, one row per URL."""
    return cp.label_by_tags(_api(spark, location))


def label_by_repo(spark: SparkSession, location: str) -> DataFrame:
    """Repository items labelled advanced unless a newcomer tag marks them."""
    return cp.label_by_repo(_api(spark, location))


def cap_per_group(spark: SparkSession, location: str) -> DataFrame:
    """Items kept by the per-tag-window and per-repository caps."""
    return cp.cap_per_group(_api(spark, location)).select("fetch_id", "page_kind", "query", "rank")


def unseen_urls(spark: SparkSession, location: str) -> DataFrame:
    """Landed items whose URL is not yet in the corpus."""
    return cp.unseen_urls(_api(spark, location), _corpus(spark, location))


def append_corpus(spark: SparkSession, location: str) -> DataFrame:
    """The corpus and the newly labelled rows, in priority order."""
    return cp.append_corpus(_corpus(spark, location), _api(spark, location))


def collect_corpus(spark: SparkSession, location: str) -> DataFrame:
    """The corpus grown from landed pages, one row per URL."""
    return cp.collect_corpus(_api(spark, location), _corpus(spark, location))


def cleaned_label_report(spark: SparkSession, location: str) -> DataFrame:
    """What cleaning does to the shares of the difficulty labels."""
    rows = _corpus(spark, location)
    return insights.cleaned_label_report(rows, cp.clean_corpus(rows))


def corpus_growth_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows that tag searches and listed repositories add to the corpus."""
    return insights.corpus_growth_report(collect_corpus(spark, location))
