WITH seen AS (
    SELECT u.user_id, u.signup_date, u.plus_subscribed, max(a.activity_date) AS last_active_date,
           coalesce(max(a.activity_date), u.signup_date) AS last_seen
    FROM users u
    LEFT JOIN daily_activity a ON a.user_id = u.user_id AND a.lessons_completed > 0
         AND a.activity_date BETWEEN u.signup_date AND DATE '2025-08-31'
    GROUP BY u.user_id, u.signup_date, u.plus_subscribed
)
SELECT user_id, last_seen + 31 <= DATE '2025-08-31' AND last_seen - signup_date >= 31 AS churn_flag,
       if(churn_flag, last_seen + 31, NULL) AS churn_date, last_active_date, NULL::VARCHAR AS churn_reason_category,
       (coalesce(churn_date, DATE '2025-08-31') - signup_date)::INT AS retention_days, 0 AS reactivation_attempts
FROM seen
