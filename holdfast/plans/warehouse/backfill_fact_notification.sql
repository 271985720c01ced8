WITH known AS (
    SELECT user_id, min(run_no) AS known_from, row_number() OVER (ORDER BY min(run_no), user_id) AS user_sk
    FROM (SELECT user_id, 1 AS run_no FROM user_snapshots WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
          UNION ALL SELECT user_id, 2 FROM users)
    GROUP BY user_id
), types AS (
    SELECT notification_type, min(if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', 1, 2)) AS first_run,
           row_number() OVER (ORDER BY first_run, notification_type) AS notification_type_sk
    FROM notifications WHERE notification_type IS NOT NULL GROUP BY notification_type
)
SELECT notification_id, strftime(sent_date, '%Y%m%d')::INT AS date_id, user_sk, known.user_id,
       notification_type_sk, notification_type, opened, clicked, response_time_seconds, channel, run_no
FROM (SELECT *, if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', 1, 2) AS run_no FROM notifications) taken
LEFT JOIN known ON known.user_id = taken.user_id AND known_from <= run_no
LEFT JOIN types USING (notification_type)
