SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'daily_activity', count(*) FROM daily_activity
UNION ALL SELECT 'churn_labels', count(*) FROM churn_labels
UNION ALL SELECT 'notifications', count(*) FROM notifications
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'courses', count(*) FROM courses
UNION ALL SELECT 'user_courses', count(*) FROM user_courses
