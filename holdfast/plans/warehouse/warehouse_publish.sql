WITH copies AS (
    SELECT DISTINCT * FROM user_snapshots WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
    UNION ALL SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM users
), hashed AS (
    SELECT *, sha256(concat_ws('|', user_id, coalesce(signup_date::VARCHAR, ''), coalesce(age::VARCHAR, ''),
               coalesce(gender, ''), coalesce(country, ''), coalesce(device_type, ''),
               coalesce(referral_source, ''), coalesce(learning_motivation, ''),
               coalesce(email_verified::INT::VARCHAR, ''), coalesce(plus_subscribed::INT::VARCHAR, '')))
           AS record_hash
    FROM copies
), changes AS (
    SELECT * FROM hashed
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY user_id ORDER BY snapshot_at)
), events (fact_table, source_id, user_id, user_course_id, happened, arrived_at, recent) AS (
    SELECT 'fact_daily_activity', activity_id, user_id, NULL, activity_date, arrived_at,
           activity_date >= DATE '2025-06-01' FROM daily_activity
    UNION ALL SELECT 'fact_session', session_id, user_id, user_course_id, session_start::DATE, arrived_at,
           session_start >= TIMESTAMP '2025-06-01 12:00:00' FROM sessions
    UNION ALL SELECT 'fact_notification', notification_id, user_id, NULL, sent_date::DATE, arrived_at,
           sent_date >= TIMESTAMP '2025-06-01 12:00:00' FROM notifications
), taken AS (
    SELECT *, 1 AS loaded_by, TIMESTAMP '2025-06-01 12:00:00' AS run_at FROM events WHERE arrived_at <= run_at
    UNION ALL SELECT *, 2, TIMESTAMP '2025-09-01 12:00:00' FROM events WHERE recent
), loaded AS (
    SELECT taken.*, snapshot_at AS user_version_from, plus_subscribed
    FROM taken ASOF LEFT JOIN changes ON changes.user_id = taken.user_id AND snapshot_at <= run_at
    WHERE fact_table <> 'fact_daily_activity' OR snapshot_at IS NOT NULL
    QUALIFY loaded_by = min(loaded_by) OVER (PARTITION BY fact_table, source_id)
)
SELECT run_no, if(year(happened) BETWEEN 2020 AND 2030, strftime(happened, '%Y%m')::INT, 0) AS month_id,
       CASE WHEN user_version_from IS NULL THEN 'unknown' WHEN plus_subscribed THEN 'plus' ELSE 'free' END AS plan,
       count(*) FILTER (fact_table = 'fact_daily_activity') AS activity_rows,
       count(*) FILTER (fact_table = 'fact_session') AS session_rows,
       count(*) FILTER (fact_table = 'fact_notification') AS notification_rows,
       count(DISTINCT user_id) FILTER (user_version_from IS NOT NULL) AS user_count
FROM loaded JOIN unnest([1, 2]) runs (run_no) ON loaded_by <= run_no GROUP BY ALL
