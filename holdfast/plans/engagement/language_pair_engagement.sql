WITH enrolled AS (
    FROM courses LEFT JOIN user_courses USING (course_id)
    WHERE target_language_id IS NOT NULL AND base_language_id IS NOT NULL
), study AS (
    SELECT target_language_id, base_language_id, count(DISTINCT user_course_id) AS enrolments,
           count(session_id) AS session_count,
           avg(accuracy_percentage) FILTER (isfinite(accuracy_percentage)) AS mean_accuracy
    FROM enrolled LEFT JOIN sessions USING (user_course_id) GROUP BY 1, 2
), people AS (
    SELECT target_language_id, base_language_id, count(user_id) AS learners, avg(churn_flag::INT) AS churn_rate
    FROM (SELECT DISTINCT target_language_id, base_language_id, user_id FROM enrolled)
    LEFT JOIN churn_labels USING (user_id) GROUP BY 1, 2
)
SELECT target_language_id, base_language_id, t.language_name AS target_name, b.language_name AS base_name,
       enrolments, learners, churn_rate, session_count, mean_accuracy
FROM study JOIN people USING (target_language_id, base_language_id)
LEFT JOIN languages t ON t.language_id = target_language_id
LEFT JOIN languages b ON b.language_id = base_language_id
