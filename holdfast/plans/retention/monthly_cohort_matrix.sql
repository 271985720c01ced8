WITH user_months AS (
    SELECT user_id, signup_date, unnest(range(date_diff('month', signup_date, DATE '2025-08-31') + 1))::INT AS month_no
    FROM users
)
SELECT date_trunc('month', signup_date)::DATE AS cohort_month, month_no, count(DISTINCT u.user_id) AS cohort_size,
       count(DISTINCT a.user_id) AS active_users, active_users / cohort_size AS active_share
FROM user_months u
LEFT JOIN daily_activity a ON a.user_id = u.user_id AND lessons_completed > 0
     AND activity_date BETWEEN signup_date AND DATE '2025-08-31'
     AND date_diff('month', signup_date, activity_date) = month_no
GROUP BY 1, 2
