-- Reference result of the length features job, by brute force.
SELECT line_no, CAST(length(coalesce(title, '')) AS INTEGER) AS title_length,
  CAST(length(coalesce(body, '')) AS INTEGER) AS description_length,
  CAST(length(regexp_replace(regexp_replace(regexp_replace(replace(replace(coalesce(title, ''), chr(13) || chr(10), chr(10)), chr(13), chr(10)), '\x00', '', 'g'), '\n{3,}', chr(10) || chr(10), 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS INTEGER) AS title_char_count,
  CAST(length(substr(regexp_replace(regexp_replace(regexp_replace(replace(replace(coalesce(body, ''), chr(13) || chr(10), chr(10)), chr(13), chr(10)), '\x00', '', 'g'), '\n{3,}', chr(10) || chr(10), 'g'), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 10000)) AS INTEGER) AS description_char_count FROM tagged_corpus
