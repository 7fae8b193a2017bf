-- Reference result of the clean corpus job, by brute force.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no) AS rn FROM tagged_corpus WHERE length(regexp_replace(coalesce(title, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0 AND length(regexp_replace(coalesce(body, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0 AND length(regexp_replace(coalesce(title, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 10 AND length(regexp_replace(coalesce(body, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 150 AND coalesce(lower(difficulty_label) IN ('beginner', 'intermediate', 'advanced'), false) AND NOT (contains(lower(coalesce(title, '')), 'dependency dashboard') OR contains(lower(coalesce(title, '')), 'renovate') OR contains(lower(coalesce(title, '')), 'dependabot') OR contains(lower(coalesce(title, '')), 'happy new year') OR contains(lower(coalesce(title, '')), '[bounty]') OR contains(lower(coalesce(title, '')), 'tutorial page') OR contains(lower(coalesce(title, '')), 'qa orange') OR contains(lower(coalesce(title, '')), 'qa green') OR contains(lower(coalesce(title, '')), 'public thread') OR contains(lower(coalesce(title, '')), 'issues digest') OR contains(lower(coalesce(title, '')), 'release:') OR contains(lower(coalesce(title, '')), 'studio plans,') OR contains(lower(coalesce(title, '')), 'dependency review') OR contains(lower(coalesce(title, '')), 'auto comment')) AND NOT (contains(lower(coalesce(title, '')), 'is down') OR contains(lower(coalesce(title, '')), 'has degraded') OR contains(lower(coalesce(title, '')), 'is up') OR contains(lower(coalesce(title, '')), 'http code: 0') OR contains(lower(coalesce(title, '')), 'response time: 0 ms') OR contains(lower(coalesce(title, '')), 'was down') OR contains(lower(coalesce(title, '')), 'was up')) AND NOT (contains(lower(coalesce(body, '')), 'this issue lists renovate') OR contains(lower(coalesce(body, '')), 'renovate updates and detected dependencies') OR contains(lower(coalesce(body, '')), 'affected server: qa') OR contains(lower(coalesce(body, '')), 'no prs in v') OR contains(lower(coalesce(body, '')), 'required reviews') OR contains(lower(coalesce(body, '')), 'public thread') OR contains(lower(coalesce(body, '')), 'message 6c366')) AND (length(coalesce(title,'')) - length(regexp_replace(coalesce(title,''), '[^\x00-\x7F]', '', 'g'))) / greatest(length(coalesce(title,'')), 1) <= 0.3) WHERE rn = 1
