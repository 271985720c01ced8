SELECT strftime(session_start, '%Y%m')::INT AS month_id, if(month_id < 202409, 'archive', 'live') AS tier,
       count(*) AS row_count, min(session_start) AS first_start, max(session_start) AS last_start,
       coalesce(sum(exercises_completed), 0)::BIGINT AS exercises
FROM sessions GROUP BY month_id
