WITH cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS('signup_date|gender|country|device_type|referral_source|motivation|verified|subscribed')::VARCHAR FROM users)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'daily_activity' AS table_name, *
    FROM (SELECT COLUMNS('activity_date|daily_goal_met|plus_active')::VARCHAR FROM daily_activity)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'churn_labels' AS table_name, *
    FROM (SELECT COLUMNS('churn_flag|churn_date|last_active_date|churn_reason_category')::VARCHAR FROM churn_labels)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'notifications' AS table_name, *
    FROM (SELECT COLUMNS('notification_type|opened|clicked|channel')::VARCHAR FROM notifications)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'sessions' AS table_name, *
    FROM (SELECT COLUMNS('skill_practiced')::VARCHAR FROM sessions)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'courses' AS table_name, *
    FROM (SELECT COLUMNS('created_date')::VARCHAR FROM courses)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'user_courses' AS table_name, *
    FROM (SELECT COLUMNS('start_date')::VARCHAR FROM user_courses)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
), counts AS (
    SELECT table_name, column_name, v, count(v) AS frequency FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(frequency)::BIGINT AS n, count(v) AS distinct_count,
       first(v ORDER BY frequency DESC, v) AS top_value, max(frequency) AS top_count
FROM counts GROUP BY table_name, column_name
