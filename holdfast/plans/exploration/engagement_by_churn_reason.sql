WITH labels AS (
    SELECT *, coalesce(churn_reason_category, '(none)') AS reason FROM churn_labels WHERE churn_flag IS NOT NULL
), sizes AS (
    SELECT churn_flag, reason, count(*) AS user_count, avg(reactivation_attempts) AS mean_reactivation_attempts
    FROM labels GROUP BY ALL
)
SELECT churn_flag, reason, user_count, mean_reactivation_attempts,
       coalesce(sum(lessons_completed), 0) / user_count AS lessons_per_user,
       coalesce(sum(xp_gained), 0) / user_count AS xp_per_user,
       coalesce(sum(time_spent_minutes) FILTER (isfinite(time_spent_minutes)), 0) / user_count AS minutes_per_user,
       avg(streak_days) AS mean_streak_days
FROM sizes JOIN labels USING (churn_flag, reason) LEFT JOIN daily_activity USING (user_id)
GROUP BY 1, 2, 3, 4
