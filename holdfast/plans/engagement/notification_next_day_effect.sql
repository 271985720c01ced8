WITH active AS (
    SELECT DISTINCT user_id, activity_date FROM daily_activity
    WHERE lessons_completed > 0 AND user_id IS NOT NULL
), days AS (
    SELECT user_id, signup_date, unnest(generate_series(signup_date - 6, DATE '2025-08-31', INTERVAL 1 DAY))::DATE
           AS activity_date
    FROM users
), units AS (
    SELECT sent.user_id IS NOT NULL AS notified,
           count(active.user_id) OVER (series ROWS 6 PRECEDING)::INT AS recent_active_days,
           (lead(active.user_id) OVER series IS NOT NULL)::INT AS success
    FROM days
    LEFT JOIN active USING (user_id, activity_date)
    LEFT JOIN (SELECT DISTINCT user_id, sent_date::DATE AS activity_date FROM notifications) sent
         USING (user_id, activity_date)
    WINDOW series AS (PARTITION BY days.user_id ORDER BY days.activity_date)
    QUALIFY days.activity_date BETWEEN signup_date AND DATE '2025-08-30'
)
SELECT recent_active_days, count(*) FILTER (notified) AS notified_days, count(*) FILTER (NOT notified) AS other_days,
       avg(success) FILTER (notified) AS notified_rate, avg(success) FILTER (NOT notified) AS other_rate,
       notified_rate - other_rate AS effect
FROM units GROUP BY recent_active_days
