WITH cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS('.*')::VARCHAR FROM users)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'daily_activity' AS table_name, *
    FROM (SELECT COLUMNS('.*')::VARCHAR FROM daily_activity)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'churn_labels' AS table_name, *
    FROM (SELECT COLUMNS('.*')::VARCHAR FROM churn_labels)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'notifications' AS table_name, *
    FROM (SELECT COLUMNS('.*')::VARCHAR FROM notifications)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'sessions' AS table_name, *
    FROM (SELECT COLUMNS('.*')::VARCHAR FROM sessions)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'courses' AS table_name, *
    FROM (SELECT COLUMNS('.*')::VARCHAR FROM courses)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'user_courses' AS table_name, *
    FROM (SELECT COLUMNS('.*')::VARCHAR FROM user_courses)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
), declared AS (
    SELECT 'users' AS table_name, column_name, column_type FROM (DESCRIBE users)
    UNION ALL
    SELECT 'daily_activity' AS table_name, column_name, column_type FROM (DESCRIBE daily_activity)
    UNION ALL
    SELECT 'churn_labels' AS table_name, column_name, column_type FROM (DESCRIBE churn_labels)
    UNION ALL
    SELECT 'notifications' AS table_name, column_name, column_type FROM (DESCRIBE notifications)
    UNION ALL
    SELECT 'sessions' AS table_name, column_name, column_type FROM (DESCRIBE sessions)
    UNION ALL
    SELECT 'courses' AS table_name, column_name, column_type FROM (DESCRIBE courses)
    UNION ALL
    SELECT 'user_courses' AS table_name, column_name, column_type FROM (DESCRIBE user_courses)
)
SELECT table_name, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
       count(cells.column_name) AS row_count,
       count(v) FILTER (column_type <> 'DOUBLE' OR v NOT LIKE '%nan') AS non_null_count,
       row_count - non_null_count AS null_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
