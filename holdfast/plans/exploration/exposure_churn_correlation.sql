WITH sent AS (
    SELECT user_id, gender, country, learning_motivation, churn_flag, retention_days,
           (SELECT count(channel) FROM notifications n WHERE n.user_id = users.user_id) AS notifications_sent
    FROM users JOIN churn_labels USING (user_id)
)
SELECT count(churn_flag) AS n, nullif(corr(notifications_sent, churn_flag::INT), 'nan'::DOUBLE) AS pearson_r FROM sent
