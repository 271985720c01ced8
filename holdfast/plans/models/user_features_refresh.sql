WITH runs (run_no, run_day, taken_through) AS (
    VALUES (1, DATE '2025-06-01', TIMESTAMP '2025-06-01 12:00:00'),
           (2, DATE '2025-08-31', TIMESTAMP '2025-08-31 12:00:00'),
           (3, DATE '2025-09-01', TIMESTAMP 'infinity')
), reports AS (
    FROM daily_activity JOIN runs ON arrived_at <= taken_through AND activity_date < run_day
), streaks AS (
    SELECT run_no, user_id, count(*) AS days, max(activity_date) AS last_day
    FROM (
        SELECT *, activity_date
                  - (row_number() OVER (PARTITION BY run_no, user_id ORDER BY activity_date))::INT AS anchor
        FROM (SELECT DISTINCT run_no, user_id, activity_date FROM reports WHERE lessons_completed > 0))
    GROUP BY run_no, user_id, anchor
), calendars AS (
    SELECT run_no, user_id, sum(days) AS active_days, max(days) AS longest, max(last_day) AS last_day
    FROM streaks GROUP BY ALL
), points AS (
    SELECT run_no, user_id, sum(xp_gained) AS xp FROM reports GROUP BY ALL
), studied AS (
    SELECT run_no, user_id, count(*) AS session_count,
           avg(accuracy_percentage) FILTER (isfinite(accuracy_percentage)) AS mean_accuracy
    FROM sessions JOIN runs ON arrived_at <= taken_through AND session_start < run_day GROUP BY ALL
), sent AS (
    SELECT run_no, user_id, count(*) AS notification_count, avg(opened::INT) AS open_rate
    FROM notifications JOIN runs ON arrived_at <= taken_through AND sent_date < run_day GROUP BY ALL
)
SELECT run_no, user_id, coalesce(active_days, 0)::BIGINT AS active_days,
       coalesce(longest, 0)::INT AS longest_streak, (run_day - 1 - last_day)::INT AS recency_days,
       coalesce(xp, 0)::BIGINT AS total_xp, coalesce(session_count, 0) AS session_count, mean_accuracy,
       coalesce(notification_count, 0) AS notification_count, open_rate
FROM (SELECT run_no, run_day, user_id FROM runs, users)
LEFT JOIN calendars USING (run_no, user_id)
LEFT JOIN points USING (run_no, user_id)
LEFT JOIN studied USING (run_no, user_id)
LEFT JOIN sent USING (run_no, user_id)
