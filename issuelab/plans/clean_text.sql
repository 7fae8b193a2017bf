-- Reference result of the clean text job, by brute force.
SELECT line_no, regexp_replace(regexp_replace(regexp_replace(replace(replace(coalesce(title, ''), chr(13) || chr(10), chr(10)), chr(13), chr(10)), '\x00', '', 'g'), '\n{3,}', chr(10) || chr(10), 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS clean_title, regexp_replace(regexp_replace(regexp_replace(replace(replace(coalesce(body, ''), chr(13) || chr(10), chr(10)), chr(13), chr(10)), '\x00', '', 'g'), '\n{3,}', chr(10) || chr(10), 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS clean_body FROM tagged_corpus
