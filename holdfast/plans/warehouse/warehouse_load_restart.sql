WITH known AS (
    SELECT user_id, min(run_no) AS known_from, row_number() OVER (ORDER BY min(run_no), user_id) AS user_sk
    FROM (SELECT user_id, 1 AS run_no FROM user_snapshots WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
          UNION ALL SELECT user_id, 2 FROM users)
    GROUP BY user_id
), events AS (
    SELECT 'daily_activity' AS source, 'fact_daily_activity' AS fact, user_id, arrived_at,
           activity_date >= DATE '2025-06-01' AS recent FROM daily_activity
    UNION ALL SELECT 'sessions', 'fact_session', user_id, arrived_at,
           session_start >= TIMESTAMP '2025-06-01 12:00:00' FROM sessions
    UNION ALL SELECT 'notifications', 'fact_notification', user_id, arrived_at,
           sent_date >= TIMESTAMP '2025-06-01 12:00:00' FROM notifications
), fates AS (
    SELECT source, fact, known_from,
           arrived_at <= TIMESTAMP '2025-06-01 12:00:00' AS taken_1,
           taken_1 AND (source <> 'daily_activity' OR known_from IS NOT DISTINCT FROM 1) AS loaded_1,
           recent AND NOT loaded_1 AS taken_2,
           taken_2 AND (source <> 'daily_activity' OR known_from IS NOT NULL) AS loaded_2
    FROM events LEFT JOIN known USING (user_id)
)
SELECT job_name, table_name, TIMESTAMP '2025-09-01 12:00:00' AS last_load_ts,
       count(*) FILTER (loaded_2) AS last_rows_processed,
       count(*) FILTER (loaded_1 OR loaded_2) AS fact_rows, fact_rows AS source_ids
FROM (VALUES ('load_fact_daily_activity', 'daily_activity'), ('load_fact_session', 'sessions'),
             ('load_fact_notification', 'notifications'), ('run_gold_load', 'run')) jobs (job_name, table_name)
LEFT JOIN fates ON source = table_name
GROUP BY job_name, table_name
