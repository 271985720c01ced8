SELECT daily_activity.*, churn_flag FROM daily_activity JOIN churn_labels USING (user_id)
