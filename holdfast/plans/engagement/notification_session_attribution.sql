SELECT session_id, user_id, notification_id, notification_type, channel,
       date_diff('microsecond', sent_date, session_start) // 1000000 AS seconds_after
FROM sessions JOIN notifications USING (user_id)
WHERE sent_date BETWEEN session_start - INTERVAL 24 HOUR AND session_start
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY sent_date DESC, notification_id DESC) = 1
