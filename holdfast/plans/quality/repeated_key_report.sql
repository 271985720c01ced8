WITH counts (table_name, n) AS (
    SELECT 'users', count(*) FROM users
    WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'user_snapshots', count(*) FROM user_snapshots
    WHERE user_id IS NOT NULL AND snapshot_at IS NOT NULL GROUP BY user_id, snapshot_at
    UNION ALL
    SELECT 'landing_rows', count(*) FROM landing_rows
    WHERE line_id IS NOT NULL GROUP BY line_id
    UNION ALL
    SELECT 'user_courses', count(*) FROM user_courses
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL GROUP BY user_id, course_id
    UNION ALL
    SELECT 'daily_activity', count(*) FROM daily_activity
    WHERE user_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY user_id, activity_date
    UNION ALL
    SELECT 'sessions', count(*) FROM sessions
    WHERE user_id IS NOT NULL AND session_start IS NOT NULL GROUP BY user_id, session_start
    UNION ALL
    SELECT 'notifications', count(*) FROM notifications
    WHERE user_id IS NOT NULL AND sent_date IS NOT NULL GROUP BY user_id, sent_date
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS checked_rows, count(*) FILTER (n > 1) AS repeated_keys,
       checked_rows - count(n) AS surplus_rows, coalesce(max(n), 0) AS max_rows_per_key
FROM unnest(['users', 'user_snapshots', 'landing_rows', 'user_courses', 'daily_activity', 'sessions',
             'notifications']) checked (table_name)
LEFT JOIN counts USING (table_name) GROUP BY table_name
