WITH known AS (
    SELECT language_id, min(snapshot_at) AS since
    FROM (FROM language_snapshots UNION ALL SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM languages)
    GROUP BY language_id
), latest AS (
    SELECT *, min(snapshot_at) OVER (PARTITION BY course_id) AS first_seen
    FROM (SELECT DISTINCT * FROM course_snapshots
          UNION ALL SELECT *, TIMESTAMP '2025-09-01 12:00:00' FROM courses)
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY course_id)
)
SELECT course_id, row_number() OVER (ORDER BY first_seen, course_id) AS course_sk,
       t.language_id AS target_language_id, b.language_id AS base_language_id,
       difficulty_level, total_lessons, avg_completion_time_days, created_date
FROM latest
LEFT JOIN known t ON t.language_id = latest.target_language_id AND t.since <= snapshot_at
LEFT JOIN known b ON b.language_id = latest.base_language_id AND b.since <= snapshot_at
