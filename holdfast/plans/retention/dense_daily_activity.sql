WITH days AS (
    SELECT user_id, unnest(generate_series(signup_date, DATE '2025-08-31', INTERVAL 1 DAY))::DATE AS activity_date
    FROM users
), latest AS (
    FROM daily_activity QUALIFY activity_id = max(activity_id) OVER (PARTITION BY user_id, activity_date)
)
SELECT user_id, activity_date, true AS is_reported,
       lessons_completed, xp_gained, time_spent_minutes, daily_goal_met, leaderboard_rank
FROM days JOIN latest USING (user_id, activity_date)
UNION ALL
SELECT user_id, activity_date, false, 0, 0, 0, false, NULL FROM days ANTI JOIN latest USING (user_id, activity_date)
