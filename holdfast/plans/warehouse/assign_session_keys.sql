SELECT session_id, row_number() OVER (ORDER BY load_no, session_id) AS fact_session_sk, load_no
FROM (SELECT session_id, if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', 1, 2) AS load_no FROM sessions)
