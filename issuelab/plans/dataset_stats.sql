-- Reference result of the dataset stats job, by brute force.
WITH ev AS (SELECT DISTINCT ON (event_id) * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
    FROM archive_events WHERE day BETWEEN DATE '2010-01-01' AND DATE '2019-12-31' ORDER BY event_id),
closed AS (
    SELECT event_id, json_extract_string(payload, '$.issue.id') AS github_issue_id, json_extract_string(payload, '$.issue.title') AS title,
           json_extract_string(payload, '$.issue.body') AS description, json_extract_string(payload, '$.issue.user.login') AS issue_author,
           json_extract_string(payload, '$.sender.login') AS resolver, repo.name AS repo_full_name, json_extract_string(payload, '$.issue.comments') AS comment_count,
           json_extract_string(payload, '$.issue.created_at') AS issue_created_at, created_at AS closed_at,
           CAST(trunc((epoch_us(created_at) - epoch_us(TRY_CAST(json_extract_string(payload, '$.issue.created_at') AS TIMESTAMPTZ))) / 86400000000.0) AS BIGINT) AS days_open
    FROM ev
    WHERE type = 'IssuesEvent' AND json_valid(payload)
      AND created_at >= TIMESTAMPTZ '2018-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'
      AND json_extract_string(payload, '$.action') = 'closed' AND json_extract_string(payload, '$.issue.state_reason') = 'completed'
      AND json_extract_string(payload, '$.issue.title') IS NOT NULL AND json_extract_string(payload, '$.issue.body') IS NOT NULL
),
prs AS (
    SELECT event_id, actor.login AS contributor, repo.name AS repo_full_name, created_at AS merged_at
    FROM ev
    WHERE type = 'PullRequestEvent' AND json_valid(payload)
      AND created_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'
      AND json_extract_string(payload, '$.action') = 'closed' AND json_extract_string(payload, '$.pull_request.merged') = 'true'
),
exp AS (
    SELECT contributor, count(*) AS prior_merged_prs, min(merged_at) AS first_pr_at, max(merged_at) AS last_pr_at
    FROM prs GROUP BY contributor
),
lab AS (
    SELECT c.github_issue_id, c.title, c.description, c.repo_full_name, c.resolver,
           CAST(coalesce(x.prior_merged_prs, 0) AS BIGINT) AS resolver_prior_prs,
           CASE WHEN coalesce(x.prior_merged_prs, 0) <= 3 THEN 'beginner' WHEN coalesce(x.prior_merged_prs, 0) <= 20 THEN 'intermediate' ELSE 'advanced' END AS difficulty,
           CAST(length(c.title) AS INTEGER) AS title_length, CAST(length(c.description) AS INTEGER) AS description_length,
           CAST(ceil((length(c.description) - length(replace(c.description, '```', ''))) / 3 / 2) AS INTEGER) AS code_block_count,
           TRY_CAST(c.comment_count AS BIGINT) AS comment_count, c.days_open, c.issue_created_at, c.closed_at
    FROM closed c LEFT JOIN exp x ON x.contributor = c.resolver
    WHERE length(c.title) > 10 AND length(c.description) > 20
),
c AS (
    SELECT * REPLACE (regexp_replace(regexp_replace(regexp_replace(replace(replace(coalesce(title, ''), chr(13) || chr(10), chr(10)), chr(13), chr(10)), '\x00', '', 'g'), '\n{3,}', chr(10) || chr(10), 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title, regexp_replace(regexp_replace(regexp_replace(replace(replace(coalesce(description, ''), chr(13) || chr(10), chr(10)), chr(13), chr(10)), '\x00', '', 'g'), '\n{3,}', chr(10) || chr(10), 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS description,
                      coalesce(comment_count, 0) AS comment_count, coalesce(days_open, 0) AS days_open,
                      coalesce(resolver_prior_prs, 0) AS resolver_prior_prs)
    FROM lab WHERE title IS NOT NULL AND difficulty IS NOT NULL
), g AS (
    SELECT * REPLACE (substr(description, 1, 10000) AS description) FROM c
    WHERE length(title) >= 10 AND length(description) >= 20 AND difficulty IN ('beginner', 'intermediate', 'advanced')
), f AS (
    SELECT * REPLACE (CAST((length(description) - length(replace(description, '```', ''))) // 3 // 2 AS INTEGER) AS code_block_count),
           CAST(length(title) AS INTEGER) AS title_char_count, CAST(length(description) AS INTEGER) AS description_char_count,
           CAST(len(regexp_extract_all(description, '#\p{Nd}+')) AS INTEGER) AS linked_issue_count,
           row_number() OVER (PARTITION BY github_issue_id ORDER BY closed_at, title, description) AS rn
    FROM g
)
, p AS (SELECT * EXCLUDE (rn) FROM f WHERE rn = 1),
lc AS (SELECT difficulty, count(*) AS n FROM p GROUP BY 1),
t AS (SELECT count(*) AS total_rows, round(avg(title_char_count), 1) AS avg_title_length,
        round(avg(description_char_count), 1) AS avg_description_length, round(avg(code_block_count), 2) AS avg_code_blocks,
        round(avg(days_open), 1) AS avg_days_open, round(avg(comment_count), 1) AS avg_comment_count FROM p)
SELECT t.total_rows,
  (SELECT map(list(difficulty), list(n)) FROM lc) AS difficulty_distribution,
  (SELECT map(list(difficulty), list(round(100.0 * n / t.total_rows, 1))) FROM lc) AS difficulty_percentages,
  avg_title_length, avg_description_length, avg_code_blocks, avg_days_open, avg_comment_count,
  ['github_issue_id', 'title', 'description', 'repo_full_name', 'resolver', 'resolver_prior_prs', 'difficulty',
   'title_length', 'description_length', 'code_block_count', 'comment_count', 'days_open', 'issue_created_at',
   'closed_at', 'title_char_count', 'description_char_count', 'linked_issue_count'] AS columns
FROM t
