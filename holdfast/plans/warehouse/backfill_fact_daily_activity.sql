WITH known AS (
    SELECT user_id, min(run_no) AS known_from, row_number() OVER (ORDER BY min(run_no), user_id) AS user_sk
    FROM (SELECT user_id, 1 AS run_no FROM user_snapshots WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
          UNION ALL SELECT user_id, 2 FROM users)
    GROUP BY user_id
)
SELECT activity_id, strftime(activity_date, '%Y%m%d')::INT AS date_id, user_id, user_sk,
       lessons_completed, xp_gained, time_spent_minutes, streak_days, daily_goal_met, plus_active, churn_flag,
       if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', known_from, 2) AS run_no
FROM daily_activity JOIN known USING (user_id) LEFT JOIN churn_labels USING (user_id)
QUALIFY run_no = min(run_no) OVER (PARTITION BY user_id, activity_date)
