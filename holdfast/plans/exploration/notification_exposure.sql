WITH sent AS (
    SELECT user_id, gender, country, learning_motivation, churn_flag, retention_days,
           (SELECT count(channel) FROM notifications n WHERE n.user_id = users.user_id) AS notifications_sent
    FROM users JOIN churn_labels USING (user_id)
)
SELECT *, quantile_cont(notifications_sent, 0.5) OVER () AS median_sent,
       if(notifications_sent > median_sent, 'high', 'low') AS exposure
FROM sent
