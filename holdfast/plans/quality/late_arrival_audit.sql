WITH events AS (
    SELECT 'daily_activity' AS source_table, activity_date AS day, arrived_at FROM daily_activity
    UNION ALL SELECT 'sessions', session_start::DATE, arrived_at FROM sessions
    UNION ALL SELECT 'notifications', sent_date::DATE, arrived_at FROM notifications
), delays AS (
    SELECT source_table, strftime(day, '%Y%m')::INT AS month_id, greatest(arrived_at::DATE - day, 0)::INT AS delay
    FROM events
)
SELECT source_table, month_id, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_rows,
       max(delay) AS max_delay_days, list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS lookback_days
FROM delays GROUP BY source_table, month_id
