-- Reference result of the dedup keep first job, by brute force.
SELECT line_no, url, difficulty_label FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_no) AS rn FROM tagged_corpus) WHERE rn = 1
