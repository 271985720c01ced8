WITH seen AS (
    SELECT u.user_id, u.signup_date, u.plus_subscribed, max(a.activity_date) AS last_active_date,
           coalesce(max(a.activity_date), u.signup_date) AS last_seen
    FROM users u
    LEFT JOIN daily_activity a ON a.user_id = u.user_id AND a.lessons_completed > 0
         AND a.activity_date BETWEEN u.signup_date AND DATE '2025-08-31'
    GROUP BY u.user_id, u.signup_date, u.plus_subscribed
), compared AS (
    SELECT seen.user_id, l.user_id IS NULL AS unlabelled, churn_flag AS stored_flag,
           (DATE '2025-08-31' - last_seen)::INT AS idle_days, idle_days > 30 AS observed_flag
    FROM seen LEFT JOIN churn_labels l ON l.user_id = seen.user_id
)
SELECT user_id, CASE WHEN unlabelled THEN 'no_label' WHEN stored_flag IS NULL THEN 'null_flag'
                     WHEN observed_flag THEN 'missed_churn' ELSE 'false_churn' END AS finding,
       stored_flag, observed_flag, idle_days
FROM compared WHERE stored_flag IS DISTINCT FROM observed_flag
