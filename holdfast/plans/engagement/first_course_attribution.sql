SELECT session_id, user_id, e.user_course_id AS first_user_course_id, e.course_id AS first_course_id
FROM sessions
LEFT JOIN (FROM user_courses QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_course_id) = 1) e
     USING (user_id)
