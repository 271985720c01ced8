WITH chosen AS (
    SELECT user_id, row_number() OVER (ORDER BY md5('42:' || user_id), user_id) AS sample_rank
    FROM users QUALIFY sample_rank <= ceil(count(*) OVER () / 100)
)
SELECT user_id, sample_rank,
       (SELECT count(*) FROM user_courses t WHERE t.user_id = chosen.user_id) AS enrolment_rows,
       (SELECT count(*) FROM daily_activity t WHERE t.user_id = chosen.user_id) AS activity_rows,
       (SELECT count(*) FROM sessions t WHERE t.user_id = chosen.user_id) AS session_rows,
       (SELECT count(*) FROM notifications t WHERE t.user_id = chosen.user_id) AS notification_rows,
       (SELECT count(*) FROM churn_labels t WHERE t.user_id = chosen.user_id) AS label_rows
FROM chosen
