-- Reference result of the linked issue count job, by brute force.
SELECT line_no, CAST(len(regexp_extract_all(coalesce(body, ''), '#\p{Nd}+')) AS INTEGER) AS linked_issue_count FROM tagged_corpus
