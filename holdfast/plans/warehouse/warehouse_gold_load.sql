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
), versions AS (
    SELECT user_id, snapshot_at AS user_version_from,
           row_number() OVER (ORDER BY snapshot_at, user_id) AS user_sk
    FROM changes
), known AS (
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
), types AS (
    SELECT notification_type, min(if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', 1, 2)) AS first_run,
           row_number() OVER (ORDER BY first_run, notification_type) AS notification_type_sk
    FROM notifications WHERE notification_type IS NOT NULL GROUP BY notification_type
), offered (table_name, member, run_no) AS (
    SELECT 'dim_date', range::VARCHAR, 1 FROM range(4018)
    UNION ALL SELECT 'dim_language', language_id::VARCHAR, 1 FROM language_snapshots
              WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
    UNION ALL SELECT 'dim_language', language_id::VARCHAR, 2 FROM languages
    UNION ALL SELECT 'dim_course', course_id::VARCHAR, 1 FROM course_snapshots
              WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
    UNION ALL SELECT 'dim_course', course_id::VARCHAR, 2 FROM courses
    UNION ALL SELECT 'dim_device', upper(device_type), if(snapshot_at < DATE '2025-09-01', 1, 2) FROM copies
    UNION ALL SELECT 'dim_user', user_sk::VARCHAR, if(user_version_from < DATE '2025-09-01', 1, 2) FROM versions
    UNION ALL SELECT 'dim_notification_type', notification_type, first_run FROM types
), taken (table_name, run_no, added, unknown_user) AS (
    SELECT table_name, min(run_no), true, false FROM offered WHERE member IS NOT NULL GROUP BY table_name, member
    UNION ALL SELECT fact, 1, loaded_1, known_from IS DISTINCT FROM 1 FROM fates WHERE taken_1
    UNION ALL SELECT fact, 2, loaded_2, known_from IS NULL FROM fates WHERE taken_2
)
SELECT run_no, table_name, count(*) FILTER (added) AS rows_added,
       sum(rows_added) OVER (PARTITION BY table_name ORDER BY run_no)::BIGINT AS rows_total,
       count(*) FILTER (unknown_user) AS unknown_user_rows
FROM unnest([1, 2]) runs (run_no)
CROSS JOIN unnest(['dim_date', 'dim_language', 'dim_course', 'dim_user', 'dim_device', 'dim_notification_type',
                   'fact_daily_activity', 'fact_session', 'fact_notification']) star (table_name)
LEFT JOIN taken USING (run_no, table_name)
GROUP BY run_no, table_name
