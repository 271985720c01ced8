WITH known AS (
    SELECT user_id, min(run_no) AS known_from, row_number() OVER (ORDER BY min(run_no), user_id) AS user_sk
    FROM (SELECT user_id, 1 AS run_no FROM user_snapshots WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
          UNION ALL SELECT user_id, 2 FROM users)
    GROUP BY user_id
), plans AS (
    SELECT user_id, plus_subscribed FROM users
    UNION
    SELECT user_id, plus_subscribed FROM user_snapshots ANTI JOIN users USING (user_id)
    WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
), events AS (
    SELECT *, if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', 1, 2) AS seen_in
    FROM (SELECT 'fact_daily_activity' AS fact_table, user_id, activity_date AS day, arrived_at FROM daily_activity
          UNION ALL SELECT 'fact_session', user_id, session_start::DATE, arrived_at FROM sessions
          UNION ALL SELECT 'fact_notification', user_id, sent_date::DATE, arrived_at FROM notifications)
), facts AS (
    SELECT fact_table, day, user_id FROM events JOIN known USING (user_id)
    WHERE fact_table = 'fact_daily_activity'
    QUALIFY rank() OVER (PARTITION BY user_id, day ORDER BY greatest(seen_in, known_from)) = 1
    UNION ALL
    SELECT fact_table, day, known.user_id
    FROM events LEFT JOIN known ON known.user_id = events.user_id AND known_from <= seen_in
    WHERE fact_table <> 'fact_daily_activity'
)
SELECT fact_table, strftime(day, '%Y%m')::INT AS month_id, count(*) AS row_count,
       count(*) - count(user_id) AS unknown_user_rows, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (plus_subscribed) AS plus_rows
FROM facts LEFT JOIN plans USING (user_id) GROUP BY 1, 2
