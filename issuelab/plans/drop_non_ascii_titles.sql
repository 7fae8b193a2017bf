-- Reference result of the drop non ascii titles job, by brute force.
SELECT line_no, title FROM tagged_corpus WHERE (length(coalesce(title,'')) - length(regexp_replace(coalesce(title,''), '[^\x00-\x7F]', '', 'g'))) / greatest(length(coalesce(title,'')), 1) <= 0.3
