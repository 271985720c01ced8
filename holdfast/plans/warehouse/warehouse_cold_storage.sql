WITH events (fact_table, source_id, happened, arrived_at) AS (
    SELECT 'fact_daily_activity', activity_id, activity_date, arrived_at
    FROM daily_activity SEMI JOIN users USING (user_id)
    UNION ALL SELECT 'fact_session', session_id, session_start::DATE, arrived_at FROM sessions
    UNION ALL SELECT 'fact_notification', notification_id, sent_date::DATE, arrived_at FROM notifications
), loaded AS (
    SELECT fact_table, source_id, (year(happened) * 100 + month(happened))::INT AS month_id,
           CASE WHEN arrived_at <= TIMESTAMP '2025-06-01 12:00:00' THEN 1 ELSE 2 END AS loaded_by
    FROM events
)
SELECT run_no, fact_table, month_id,
       CASE WHEN month_id < first_live_month THEN 'cold' ELSE 'live' END AS tier,
       count(*) AS row_count, count(DISTINCT source_id) AS source_ids,
       count(*) FILTER (loaded_by = run_no) AS rows_added
FROM loaded JOIN (VALUES (1, 202503), (2, 202506)) AS runs (run_no, first_live_month) ON loaded_by <= run_no
GROUP BY ALL
