WITH cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS('^age$')::DOUBLE FROM users)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'daily_activity' AS table_name, *
    FROM (SELECT COLUMNS('lessons_completed|xp_gained|time_spent_minutes|streak_days|leaderboard_rank')::DOUBLE FROM daily_activity)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'churn_labels' AS table_name, *
    FROM (SELECT COLUMNS('retention_days|reactivation_attempts')::DOUBLE FROM churn_labels)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'notifications' AS table_name, *
    FROM (SELECT COLUMNS('response_time_seconds')::DOUBLE FROM notifications)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'sessions' AS table_name, *
    FROM (SELECT COLUMNS('exercises_completed|accuracy_percentage|hearts_lost|gems_earned')::DOUBLE FROM sessions)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'courses' AS table_name, *
    FROM (SELECT COLUMNS('difficulty_level|total_lessons|avg_completion_time_days')::DOUBLE FROM courses)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'user_courses' AS table_name, *
    FROM (SELECT COLUMNS('current_level|total_xp|crown_count|coin_count')::DOUBLE FROM user_courses)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
)
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(v) THEN v END AS x FROM cells) GROUP BY table_name, column_name
