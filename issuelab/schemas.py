"""Declared schemas of the application tables, the event archive and landed inputs.

Ids are 64-bit, counts 32-bit, times UTC timestamps.  Length limits and
not-null columns are the declared constraints that ``check_constraints``
reports against.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APP_USERS = _struct(("id", L), ("github_username", S), ("github_id", L), ("email", S), ("avatar_url", S),
                    ("skill_level", S), ("primary_language", S), ("points_total", L), ("is_mentor", B),
                    ("created_at", TS), ("updated_at", TS))
APP_REPOS = _struct(("id", L), ("github_repo_id", L), ("owner", S), ("name", S), ("full_name", S),
                    ("language", S), ("stars", I), ("description", S), ("last_synced_at", TS), ("created_at", TS))
APP_ISSUES = _struct(("id", L), ("github_issue_id", L), ("repo_id", L), ("title", S), ("description", S),
                     ("difficulty", S), ("language", S), ("state", S), ("embedding_id", L), ("github_url", S),
                     ("comment_count", I), ("days_open", I), ("created_at", TS), ("updated_at", TS))
ENROLLMENTS = _struct(("id", L), ("user_id", L), ("issue_id", L), ("status", S), ("pr_url", S),
                      ("enrolled_at", TS), ("completed_at", TS))
POINTS_LOG = _struct(("id", L), ("user_id", L), ("points", I), ("reason", S), ("extra_data", S), ("created_at", TS))
BADGES = _struct(("id", L), ("name", S), ("description", S), ("trigger_condition", S), ("icon_url", S),
                 ("created_at", TS))
USER_BADGES = _struct(("id", L), ("user_id", L), ("badge_id", L), ("earned_at", TS))
GAMIFICATION_EVENTS = _struct(("id", L), ("user_id", L), ("event_type", S), ("extra_data", S), ("created_at", TS))
NOTIFICATIONS = _struct(("kind", S), ("enrollment_id", L), ("user_id", L), ("message", S), ("is_read", B), ("created_at", TS))

ARCHIVE_EVENTS = _struct(("event_id", L), ("type", S),
                         ("actor", _struct(("id", L), ("login", S))),
                         ("repo", _struct(("id", L), ("name", S))),
                         ("created_at", TS), ("payload", S), ("day", D))

DELIVERIES = _struct(("delivery_id", S), ("event", S), ("signature", S), ("body", T.BinaryType()),
                     ("received_at", TS))

API_ISSUES = _struct(("fetch_id", L), ("page_kind", S), ("query", S), ("date_window", S), ("page", I),
                     ("position", I), ("fetched_at", TS), ("number", L), ("title", S), ("body", S),
                     ("html_url", S), ("repository_url", S),
                     ("labels", T.ArrayType(_struct(("name", S)))),
                     ("pull_request", _struct(("url", S))), ("created_at", TS))

TAGGED_CORPUS = _struct(("line_no", L), ("title", S), ("body", S), ("labels", S), ("repo_name", S),
                        ("issue_number", L), ("difficulty_label", S), ("url", S))

USER_ACTIONS = _struct(("action_id", L), ("seq", L), ("ts", TS), ("kind", S), ("user_id", L), ("issue_id", L),
                       ("enrollment_id", L), ("github_id", L), ("github_username", S), ("email", S),
                       ("avatar_url", S), ("skill_level", S), ("primary_language", S))

EMBEDDINGS = _struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())))

TABLES = {
    "app_users": APP_USERS, "app_repos": APP_REPOS, "app_issues": APP_ISSUES, "enrollments": ENROLLMENTS,
    "points_log": POINTS_LOG, "badges": BADGES, "user_badges": USER_BADGES, "archive_events": ARCHIVE_EVENTS,
    "deliveries": DELIVERIES, "api_issues": API_ISSUES, "tagged_corpus": TAGGED_CORPUS,
    "user_actions": USER_ACTIONS, "embeddings": EMBEDDINGS,
    "gamification_events": GAMIFICATION_EVENTS, "notifications": NOTIFICATIONS,
}

# Not-null columns per application table, as declared.
NOT_NULL = {
    "app_users": ["github_username", "github_id", "skill_level", "points_total", "is_mentor"],
    "app_repos": ["github_repo_id", "owner", "name", "full_name"],
    "app_issues": ["github_issue_id", "repo_id", "title"],
    "enrollments": ["user_id", "issue_id"],
    "points_log": ["user_id", "points", "reason"],
    "badges": ["name", "description", "trigger_condition"],
    "user_badges": ["user_id", "badge_id"],
}

# Maximum length in code points of bounded string columns, as declared.
MAX_LENGTH = {
    "app_users": {"github_username": 100, "email": 255, "avatar_url": 500, "primary_language": 50},
    "app_repos": {"owner": 100, "name": 100, "full_name": 200, "language": 50},
    "app_issues": {"title": 500, "language": 50, "github_url": 500},
    "enrollments": {"pr_url": 500},
    "points_log": {"reason": 100},
    "badges": {"name": 100, "trigger_condition": 100, "icon_url": 500},
}

# Unique columns besides the id.
UNIQUE = {
    "app_users": ["github_id", "github_username"],
    "app_repos": ["github_repo_id"],
    "app_issues": ["github_issue_id"],
    "badges": ["name", "trigger_condition"],
}

LEVELS = ["beginner", "intermediate", "advanced"]
ISSUE_STATES = ["open", "closed"]
ENROLLMENT_STATUSES = ["enrolled", "completed", "dropped", "stale"]

# Lower-case value domains of the enum columns.
ENUMS = {
    "app_users": {"skill_level": LEVELS},
    "app_issues": {"difficulty": LEVELS, "state": ISSUE_STATES},
    "enrollments": {"status": ENROLLMENT_STATUSES},
}

# Foreign keys: (table, column) -> (referenced table, referenced column).
REFERENCES = {
    ("app_issues", "repo_id"): ("app_repos", "id"),
    ("enrollments", "user_id"): ("app_users", "id"),
    ("enrollments", "issue_id"): ("app_issues", "id"),
    ("points_log", "user_id"): ("app_users", "id"),
    ("user_badges", "user_id"): ("app_users", "id"),
    ("user_badges", "badge_id"): ("badges", "id"),
}
