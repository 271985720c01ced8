WITH active AS (
    SELECT DISTINCT user_id, activity_date FROM daily_activity
    WHERE lessons_completed > 0 AND user_id IS NOT NULL
), runs AS (
    SELECT user_id, count(*) AS days, max(activity_date) AS last_day
    FROM (SELECT *, activity_date - row_number() OVER (PARTITION BY user_id ORDER BY activity_date)::INT AS run
          FROM active WHERE activity_date <= DATE '2025-08-31')
    GROUP BY user_id, run
), notified AS (
    SELECT user_id, max(sent_date) AS last_notified_at FROM notifications
    WHERE sent_date < DATE '2025-09-01' GROUP BY user_id
)
SELECT user_id, days::INT AS streak, last_notified_at,
       (last_notified_at::DATE = DATE '2025-08-31') IS TRUE AS notified_today
FROM users JOIN runs USING (user_id) LEFT JOIN notified USING (user_id)
WHERE last_day = DATE '2025-08-30'
