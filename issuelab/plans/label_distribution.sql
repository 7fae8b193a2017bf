-- Reference result of the label distribution job, by brute force.
WITH c AS (SELECT coalesce(lower(difficulty_label), 'missing') AS label, count(*) AS count FROM tagged_corpus GROUP BY 1)
SELECT label, count, round(100.0 * count / sum(count) OVER (), 1) AS percentage,
       CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS rank FROM c
