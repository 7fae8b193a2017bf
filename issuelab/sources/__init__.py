"""Readers and writers for tables, archives, landed pages and corpus files."""

from issuelab.sources.tables import (
    read_corpus_csv, read_event_archive, read_issue_pages, read_table, seed_if_empty, write_corpus_csv,
    write_snapshot, write_stats_json,
)

__all__ = ["read_corpus_csv", "read_event_archive", "read_issue_pages", "read_table", "seed_if_empty",
           "write_corpus_csv", "write_snapshot", "write_stats_json"]
