SELECT count(retention_days) FILTER (plus_subscribed) AS plus_users,
       count(retention_days) FILTER (NOT plus_subscribed) AS free_users,
       avg(retention_days) FILTER (plus_subscribed) AS plus_mean_days,
       avg(retention_days) FILTER (NOT plus_subscribed) AS free_mean_days,
       plus_mean_days / nullif(free_mean_days, 0) - 1 AS lift
FROM users JOIN churn_labels USING (user_id)
