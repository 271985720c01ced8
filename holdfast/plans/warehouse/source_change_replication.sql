WITH cells AS (
    FROM (SELECT 'users' AS table_name, snapshot_at, user_id AS row_id, COLUMNS(* EXCLUDE (snapshot_at))::VARCHAR
          FROM (FROM user_snapshots UNION SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM users))
    UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (table_name, snapshot_at, row_id))))
    UNION ALL
    FROM (SELECT 'languages' AS table_name, snapshot_at, language_id AS row_id, COLUMNS(* EXCLUDE (snapshot_at))::VARCHAR
          FROM (FROM language_snapshots UNION SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM languages))
    UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (table_name, snapshot_at, row_id))))
    UNION ALL
    FROM (SELECT 'courses' AS table_name, snapshot_at, course_id AS row_id, COLUMNS(* EXCLUDE (snapshot_at))::VARCHAR
          FROM (FROM course_snapshots UNION SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM courses))
    UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (table_name, snapshot_at, row_id))))
    UNION ALL
    FROM (SELECT 'user_courses' AS table_name, snapshot_at, user_course_id AS row_id, COLUMNS(* EXCLUDE (snapshot_at))::VARCHAR
          FROM (FROM user_course_snapshots UNION SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM user_courses))
    UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (table_name, snapshot_at, row_id))))
    UNION ALL
    FROM (SELECT 'churn_labels' AS table_name, snapshot_at, user_id AS row_id, COLUMNS(* EXCLUDE (snapshot_at))::VARCHAR
          FROM (FROM churn_label_snapshots UNION SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM churn_labels))
    UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (table_name, snapshot_at, row_id))))
), steps AS (
    SELECT table_name, snapshot_at,
           lead(snapshot_at, 1, TIMESTAMP '2025-09-01 12:00:00') OVER (PARTITION BY table_name ORDER BY snapshot_at)
           AS captured_at
    FROM (SELECT DISTINCT table_name, snapshot_at FROM cells WHERE snapshot_at < TIMESTAMP '2025-09-01 12:00:00')
), compared AS (
    SELECT table_name, captured_at, row_id, column_name, earlier.content AS was, later.content AS becomes,
           column_name IN ('popularity_score', 'avg_completion_time_days') AS is_double,
           CASE WHEN count(earlier.content) OVER own_row = 0 THEN 'insert'
                WHEN count(later.content) OVER own_row = 0 THEN 'delete' ELSE 'update' END AS operation
    FROM (FROM cells JOIN steps USING (table_name, snapshot_at)) earlier
    FULL JOIN (SELECT *, snapshot_at AS captured_at FROM cells) later
    USING (table_name, captured_at, row_id, column_name)
    WINDOW own_row AS (PARTITION BY table_name, captured_at, row_id)
)
SELECT table_name, captured_at, row_id, column_name, operation,
       if(is_double, NULL, becomes) AS new_text, if(is_double, becomes, NULL)::DOUBLE AS new_double
FROM compared
WHERE new_text IS DISTINCT FROM if(is_double, NULL, was) OR new_double IS DISTINCT FROM if(is_double, was, NULL)::DOUBLE
