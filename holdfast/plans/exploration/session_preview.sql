SELECT * FROM sessions ORDER BY session_id LIMIT 10000
