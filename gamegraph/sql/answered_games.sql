-- Each game of each group answer.
SELECT * FROM group_entries WHERE fetch_id IN (SELECT fetch_id FROM standing_answers)
