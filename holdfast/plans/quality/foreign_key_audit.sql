SELECT 'courses' AS child_table, 'target_language_id' AS child_column, 'languages' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT target_language_id AS k, k NOT IN (SELECT language_id FROM languages) AS lost FROM courses)
UNION ALL
SELECT 'courses' AS child_table, 'base_language_id' AS child_column, 'languages' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT base_language_id AS k, k NOT IN (SELECT language_id FROM languages) AS lost FROM courses)
UNION ALL
SELECT 'user_courses' AS child_table, 'course_id' AS child_column, 'courses' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT course_id AS k, k NOT IN (SELECT course_id FROM courses) AS lost FROM user_courses)
UNION ALL
SELECT 'sessions' AS child_table, 'user_course_id' AS child_column, 'user_courses' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT user_course_id AS k, k NOT IN (SELECT user_course_id FROM user_courses) AS lost FROM sessions)
UNION ALL
SELECT 'user_courses' AS child_table, 'user_id' AS child_column, 'users' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT user_id AS k, k NOT IN (SELECT user_id FROM users) AS lost FROM user_courses)
UNION ALL
SELECT 'daily_activity' AS child_table, 'user_id' AS child_column, 'users' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT user_id AS k, k NOT IN (SELECT user_id FROM users) AS lost FROM daily_activity)
UNION ALL
SELECT 'sessions' AS child_table, 'user_id' AS child_column, 'users' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT user_id AS k, k NOT IN (SELECT user_id FROM users) AS lost FROM sessions)
UNION ALL
SELECT 'notifications' AS child_table, 'user_id' AS child_column, 'users' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT user_id AS k, k NOT IN (SELECT user_id FROM users) AS lost FROM notifications)
UNION ALL
SELECT 'churn_labels' AS child_table, 'user_id' AS child_column, 'users' AS parent_table,
       count(*) AS child_rows, count(*) - count(k) AS null_rows, count(k) FILTER (lost) AS orphan_rows,
       count(DISTINCT k) FILTER (lost) AS orphan_keys, orphan_rows = 0 AS passed
FROM (SELECT user_id AS k, k NOT IN (SELECT user_id FROM users) AS lost FROM churn_labels)
