-- Reference result of the seed badge catalog job, by brute force.
SELECT id, name, description, trigger_condition FROM badges
