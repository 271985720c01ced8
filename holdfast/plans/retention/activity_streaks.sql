WITH days AS (
    SELECT user_id, activity_date, bool_or(lessons_completed > 0) IS TRUE AS is_active
    FROM daily_activity WHERE user_id IS NOT NULL GROUP BY 1, 2
), runs AS (
    SELECT *, activity_date - row_number() OVER (PARTITION BY user_id, is_active ORDER BY activity_date)::INT AS run
    FROM days
)
SELECT user_id, activity_date, is_active,
       if(is_active, row_number() OVER (PARTITION BY user_id, is_active, run ORDER BY activity_date), 0)::INT AS streak
FROM runs
