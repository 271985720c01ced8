WITH earlier AS (
    SELECT DISTINCT 'languages' AS table_name, language_id AS row_id, * EXCLUDE (language_id, snapshot_at)
    FROM language_snapshots QUALIFY snapshot_at = max(snapshot_at) OVER ()
    UNION ALL BY NAME
    SELECT DISTINCT 'courses' AS table_name, course_id AS row_id, * EXCLUDE (course_id, snapshot_at)
    FROM course_snapshots QUALIFY snapshot_at = max(snapshot_at) OVER ()
), present AS (
    SELECT 'languages' AS table_name, language_id AS row_id, * EXCLUDE (language_id) FROM languages
    UNION ALL BY NAME SELECT 'courses' AS table_name, course_id AS row_id, * EXCLUDE (course_id) FROM courses
), changes AS (
    SELECT 'insert' AS operation, * FROM present ANTI JOIN earlier USING (table_name, row_id)
    UNION ALL SELECT 'delete', * FROM earlier ANTI JOIN present USING (table_name, row_id)
    UNION ALL SELECT 'update', * FROM (FROM present EXCEPT FROM earlier) SEMI JOIN earlier USING (table_name, row_id)
)
SELECT table_name, row_id, * EXCLUDE (table_name, row_id) FROM changes
