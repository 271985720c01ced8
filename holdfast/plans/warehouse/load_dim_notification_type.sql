WITH types AS (
    SELECT notification_type, min(if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', 1, 2)) AS first_run,
           row_number() OVER (ORDER BY first_run, notification_type) AS notification_type_sk
    FROM notifications WHERE notification_type IS NOT NULL GROUP BY notification_type
)
SELECT notification_type, notification_type_sk, first_run FROM types
