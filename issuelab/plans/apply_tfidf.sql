-- Reference result of the apply tfidf job, by brute force.
WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no) AS rn
    FROM tagged_corpus WHERE length(regexp_replace(coalesce(title, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0 AND length(regexp_replace(coalesce(body, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0 AND length(regexp_replace(coalesce(title, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 10 AND length(regexp_replace(coalesce(body, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 150 AND coalesce(lower(difficulty_label) IN ('beginner', 'intermediate', 'advanced'), false) AND NOT (contains(lower(coalesce(title, '')), 'dependency dashboard') OR contains(lower(coalesce(title, '')), 'renovate') OR contains(lower(coalesce(title, '')), 'dependabot') OR contains(lower(coalesce(title, '')), 'happy new year') OR contains(lower(coalesce(title, '')), '[bounty]') OR contains(lower(coalesce(title, '')), 'tutorial page') OR contains(lower(coalesce(title, '')), 'qa orange') OR contains(lower(coalesce(title, '')), 'qa green') OR contains(lower(coalesce(title, '')), 'public thread') OR contains(lower(coalesce(title, '')), 'issues digest') OR contains(lower(coalesce(title, '')), 'release:') OR contains(lower(coalesce(title, '')), 'studio plans,') OR contains(lower(coalesce(title, '')), 'dependency review') OR contains(lower(coalesce(title, '')), 'auto comment')) AND NOT (contains(lower(coalesce(title, '')), 'is down') OR contains(lower(coalesce(title, '')), 'has degraded') OR contains(lower(coalesce(title, '')), 'is up') OR contains(lower(coalesce(title, '')), 'http code: 0') OR contains(lower(coalesce(title, '')), 'response time: 0 ms') OR contains(lower(coalesce(title, '')), 'was down') OR contains(lower(coalesce(title, '')), 'was up')) AND NOT (contains(lower(coalesce(body, '')), 'this issue lists renovate') OR contains(lower(coalesce(body, '')), 'renovate updates and detected dependencies') OR contains(lower(coalesce(body, '')), 'affected server: qa') OR contains(lower(coalesce(body, '')), 'no prs in v') OR contains(lower(coalesce(body, '')), 'required reviews') OR contains(lower(coalesce(body, '')), 'public thread') OR contains(lower(coalesce(body, '')), 'message 6c366')) AND (length(coalesce(title,'')) - length(regexp_replace(coalesce(title,''), '[^\x00-\x7F]', '', 'g'))) / greatest(length(coalesce(title,'')), 1) <= 0.3) WHERE rn = 1),
enc AS (SELECT *, upper(substr(regexp_replace(difficulty_label, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(difficulty_label, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 2)) AS label FROM clean
    WHERE difficulty_label IS NOT NULL),
docs AS (SELECT * FROM (SELECT line_no, label, regexp_replace(concat_ws(' ', regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), 'http[^\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '(?s)```.*?```', ' code ', 'g'), '[^a-z0-9\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\-_]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), 'http[^\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '(?s)```.*?```', ' code ', 'g'), '[^a-z0-9\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\-_]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), 'http[^\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '(?s)```.*?```', ' code ', 'g'), '[^a-z0-9\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\-_]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), substr(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(body, '')), 'http[^\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '(?s)```.*?```', ' code ', 'g'), '[^a-z0-9\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\-_]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 500)), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text FROM enc) WHERE length(text) > 10),
toks AS (SELECT line_no, regexp_extract_all(text, '\w{2,}') AS tok FROM docs),
terms AS (SELECT line_no, unnest(list_concat(tok, list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1]))) AS term FROM toks),
tf AS (SELECT line_no, term, count(*) AS tf FROM terms GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM docs),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY 1),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, df, CAST(total AS BIGINT) AS total,
          ln((1 + n.n) / (1.0 + df)) + 1 AS idf
  FROM (SELECT * FROM st, n WHERE df >= 3 AND df <= 0.95 * n.n ORDER BY total DESC, term LIMIT 15000) s, n),
raw AS (SELECT tf.line_no, tf.term, (1 + ln(tf.tf)) * v.idf AS raw FROM tf JOIN vocab v USING (term))
SELECT line_no, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY line_no)) AS weight FROM raw
