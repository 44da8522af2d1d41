WITH members AS (SELECT DISTINCT run_id, session_id, user_id FROM clean_events)
SELECT DISTINCT a.user_id, b.user_id AS neighbour
FROM members a JOIN members b USING (run_id, session_id)
WHERE a.user_id <> b.user_id
