WITH owners (table_name, user_ids) AS (
    SELECT 'user_snapshots', list(user_id) FROM user_snapshots
    UNION ALL SELECT 'user_courses', list(user_id) FROM user_courses
    UNION ALL SELECT 'user_course_snapshots', list(user_id) FROM user_course_snapshots
    UNION ALL SELECT 'churn_labels', list(user_id) FROM churn_labels
    UNION ALL SELECT 'churn_label_snapshots', list(user_id) FROM churn_label_snapshots
    UNION ALL SELECT 'daily_activity', list(user_id) FROM daily_activity
    UNION ALL SELECT 'sessions', list(user_id) FROM sessions
    UNION ALL SELECT 'notifications', list(user_id) FROM notifications
    UNION ALL SELECT 'notification_trials', list(user_id) FROM notification_trials
    UNION ALL SELECT 'landing_rows', list(user_id) FROM landing_rows
), marked AS (
    SELECT table_name, user_id,
           coalesce(user_id IN (SELECT user_id FROM user_snapshots EXCEPT SELECT user_id FROM users), false) AS erased
    FROM (SELECT table_name, unnest(user_ids) AS user_id FROM owners)
)
SELECT table_name, count(erased) AS rows_before,
       count(*) FILTER (erased) AS rows_erased, count(DISTINCT user_id) FILTER (erased) AS users_erased,
       count(*) FILTER (NOT erased) AS rows_after, count(DISTINCT user_id) FILTER (NOT erased) AS users_after
FROM (SELECT table_name FROM owners) LEFT JOIN marked USING (table_name) GROUP BY table_name
