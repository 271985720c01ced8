WITH active AS (
    SELECT DISTINCT user_id, activity_date FROM daily_activity
    WHERE lessons_completed > 0 AND user_id IS NOT NULL
)
SELECT date_trunc('month', signup_date)::DATE AS cohort_month, day_no, count(*) AS eligible_users,
       count(activity_date) AS retained_users, retained_users / eligible_users AS retention_rate
FROM (SELECT *, unnest([1, 30]) AS day_no FROM users) u
LEFT JOIN active ON active.user_id = u.user_id AND activity_date = signup_date + day_no
WHERE signup_date + day_no <= DATE '2025-08-31' GROUP BY 1, 2
