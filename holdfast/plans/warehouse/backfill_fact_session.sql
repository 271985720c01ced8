WITH known AS (
    SELECT user_id, min(run_no) AS known_from, row_number() OVER (ORDER BY min(run_no), user_id) AS user_sk
    FROM (SELECT user_id, 1 AS run_no FROM user_snapshots WHERE snapshot_at = TIMESTAMP '2025-06-01 12:00:00'
          UNION ALL SELECT user_id, 2 FROM users)
    GROUP BY user_id
)
SELECT session_id, strftime(session_start, '%Y%m%d')::INT AS date_id, user_sk, known.user_id,
       user_courses.user_course_id AS user_course_sk,
       session_start, session_end, exercises_completed, accuracy_percentage, skill_practiced,
       hearts_lost, gems_earned, run_no
FROM (SELECT *, if(arrived_at <= TIMESTAMP '2025-06-01 12:00:00', 1, 2) AS run_no FROM sessions) taken
LEFT JOIN known ON known.user_id = taken.user_id AND known_from <= run_no
LEFT JOIN user_courses ON user_courses.user_course_id = taken.user_course_id
