WITH judged AS (
    SELECT *, CASE WHEN retention_days < 31 THEN false ELSE churn_flag END AS flag
    FROM churn_labels JOIN users USING (user_id)
)
SELECT * FROM churn_labels WHERE user_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT user_id, flag, CASE WHEN retention_days < 31 THEN NULL ELSE churn_date END,
       CASE WHEN last_active_date < signup_date THEN signup_date
            WHEN flag IS NOT FALSE AND last_active_date > churn_date - 31 THEN churn_date - 31
            ELSE last_active_date END,
       churn_reason_category, (if(flag, churn_date, DATE '2025-08-31') - signup_date)::INT, reactivation_attempts
FROM judged
