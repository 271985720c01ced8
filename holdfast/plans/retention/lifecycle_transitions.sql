WITH marks AS (
    SELECT user_id, signup_date AS mark FROM users WHERE signup_date <= DATE '2025-08-31'
    UNION
    SELECT user_id, activity_date FROM users JOIN daily_activity USING (user_id)
    WHERE lessons_completed > 0 AND activity_date BETWEEN signup_date AND DATE '2025-08-31'
), states AS (
    SELECT user_id, month_end, CASE WHEN month_end - max(mark) <= 7 THEN 'active'
                                    WHEN month_end - max(mark) <= 30 THEN 'dormant' ELSE 'churned' END AS to_state
    FROM (SELECT last_day(m) AS month_end
          FROM generate_series(DATE '2023-08-01', DATE '2025-08-01', INTERVAL 1 MONTH) months (m))
    JOIN marks ON mark <= month_end GROUP BY user_id, month_end
)
SELECT month_end, from_state, to_state, count(*) AS user_count
FROM (SELECT *, lag(to_state, 1, 'new') OVER (PARTITION BY user_id ORDER BY month_end) AS from_state FROM states)
WHERE month_end >= DATE '2023-09-30' GROUP BY ALL
