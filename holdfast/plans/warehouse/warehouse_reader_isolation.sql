WITH runs (run_no, run_at) AS (
    VALUES (1, TIMESTAMP '2025-06-01 12:00:00'), (2, TIMESTAMP '2025-09-01 12:00:00')
), profiles AS (
    SELECT DISTINCT run_no, user_id,
           concat(signup_date, '|', age, '|', gender, '|', country, '|', device_type, '|', referral_source,
                  '|', learning_motivation, '|', email_verified, '|', plus_subscribed) AS profile
    FROM (FROM user_snapshots UNION ALL SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM users)
    JOIN runs ON run_at = snapshot_at
), versions AS (
    SELECT user_id, min(run_no) AS opened_by FROM profiles GROUP BY user_id, profile
), events (place, source_id, user_id, arrived_at, recent) AS (
    SELECT 2, activity_id, user_id, arrived_at, activity_date >= DATE '2025-06-01'
    FROM daily_activity WHERE activity_date >= DATE '1900-01-01'
    UNION ALL SELECT 3, session_id, user_id, arrived_at, session_start >= TIMESTAMP '2025-06-01 12:00:00'
    FROM sessions WHERE session_start >= DATE '1900-01-01'
    UNION ALL SELECT 4, notification_id, user_id, arrived_at, sent_date >= TIMESTAMP '2025-06-01 12:00:00'
    FROM notifications WHERE sent_date >= DATE '1900-01-01'
), stored (place, source_id, loaded_by) AS (
    SELECT 1, user_id, opened_by FROM versions
    UNION ALL
    SELECT place, source_id, min(run_no)
    FROM events
    JOIN runs ON CASE run_no WHEN 1 THEN arrived_at <= run_at ELSE recent END
    LEFT JOIN (SELECT user_id, min(opened_by) AS known_since FROM versions GROUP BY ALL) USING (user_id)
    WHERE place <> 2 OR known_since <= run_no
    GROUP BY ALL
), shown AS (
    SELECT stop_no::INT AS stop_no, place, table_name, run_no, run_at
    FROM range(1, 6) AS stops (stop_no),
         (VALUES (1, 'dim_user'), (2, 'fact_daily_activity'), (3, 'fact_session'), (4, 'fact_notification'))
             AS committed (place, table_name),
         runs
    WHERE run_no = CASE WHEN place < stop_no THEN 2 ELSE 1 END
)
SELECT stop_no, table_name, count(source_id) AS row_count, count(DISTINCT source_id) AS id_count,
       CASE WHEN shown.place > 1 THEN run_at END AS last_load_ts,
       CASE WHEN shown.place > 1 THEN count(*) FILTER (loaded_by = run_no) END AS last_rows_processed
FROM shown LEFT JOIN stored ON stored.place = shown.place AND loaded_by <= run_no
GROUP BY stop_no, table_name, shown.place, run_at
