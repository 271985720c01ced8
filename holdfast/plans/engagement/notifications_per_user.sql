SELECT user_id, count(*) AS notification_count, row_number() OVER (ORDER BY count(*) DESC, user_id) AS list_position
FROM notifications WHERE user_id IS NOT NULL GROUP BY user_id
