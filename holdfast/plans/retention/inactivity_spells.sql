WITH marks AS (
    SELECT user_id, signup_date AS mark FROM users WHERE signup_date <= DATE '2025-08-31'
    UNION
    SELECT user_id, activity_date FROM users JOIN daily_activity USING (user_id)
    WHERE lessons_completed > 0 AND activity_date BETWEEN signup_date AND DATE '2025-08-31'
)
SELECT user_id, mark AS last_seen_date, mark + 31 AS churn_date,
       lead(mark) OVER (PARTITION BY user_id ORDER BY mark) AS return_date,
       coalesce(return_date - mark - 1, DATE '2025-08-31' - mark)::INT AS idle_days
FROM marks QUALIFY idle_days > 30
