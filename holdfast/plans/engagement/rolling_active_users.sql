WITH active AS (
    SELECT DISTINCT user_id, activity_date FROM daily_activity
    WHERE lessons_completed > 0 AND user_id IS NOT NULL
)
SELECT d::DATE AS report_date,
       count(DISTINCT user_id) FILTER (activity_date = d::DATE) AS daily_users,
       count(DISTINCT user_id) FILTER (activity_date > d::DATE - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users, daily_users / nullif(monthly_users, 0) AS stickiness
FROM generate_series(DATE '2023-09-01', DATE '2025-08-31', INTERVAL 1 DAY) days (d)
LEFT JOIN active ON activity_date BETWEEN d::DATE - 29 AND d::DATE
GROUP BY d
